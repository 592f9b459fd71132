-- The web links that stay on their source's host.
SELECT src_host AS host, src_url, dst_url, count(*) AS n_links
FROM page_links
WHERE dst_host = src_host AND regexp_matches(dst_url, '^https?://')
GROUP BY ALL
