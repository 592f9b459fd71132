-- When each recrawled page first held all terms of each saved query.
WITH asked AS (
    SELECT DISTINCT query_id, lower(run) AS term
    FROM saved_queries, unnest(regexp_extract_all(text, '[\p{L}\p{N}]+')) AS runs(run)
    WHERE strlen(run) < 40
), held AS (
    SELECT DISTINCT change_id, doc_id, crawled_at, lower(run) AS term
    FROM recrawl_records,
        unnest(regexp_extract_all(concat(title, ' ', body), '[\p{L}\p{N}]+')) AS runs(run)
    WHERE NOT gone AND strlen(run) < 40
), fired AS (
    SELECT query_id, doc_id, crawled_at
    FROM (SELECT *, count(*) OVER (PARTITION BY query_id) AS n_terms FROM asked)
    JOIN held USING (term)
    GROUP BY query_id, n_terms, change_id, doc_id, crawled_at
    HAVING count(*) = n_terms
)
SELECT query_id, doc_id, min(crawled_at) AS first_seen FROM fired GROUP BY ALL
