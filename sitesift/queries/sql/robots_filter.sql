-- Whether the longest matching rule allows each frontier URL.
-- uses: next_frontier, robots_rules
WITH paths AS (
    SELECT host, url, regexp_replace(url, '^https?://[^/?#]*/?', '/') AS path FROM next_frontier
), expressions AS (
    SELECT
        *,
        '(?s)^' || replace(regexp_escape(regexp_replace(pattern, '\$$', '')), '\*', '.*')
        || if(ends_with(pattern, '$'), '$', '') AS expression
    FROM robots_rules
)
SELECT
    paths.host,
    url,
    coalesce(first(allow ORDER BY length(pattern) DESC, allow DESC), true) AS allowed
FROM paths
LEFT JOIN expressions ON paths.host = expressions.host AND regexp_matches(path, expression)
GROUP BY ALL
