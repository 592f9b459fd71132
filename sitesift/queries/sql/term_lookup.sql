-- The postings and statistics of each query's terms.
-- uses: build_postings, term_stats
WITH runs AS (
    SELECT query_id, unnest(regexp_extract_all(text, '[\p{L}\p{N}]+')) AS run FROM saved_queries
), asked AS (
    SELECT query_id, lower(run) AS term, count(*)::INT AS query_tf
    FROM runs
    WHERE strlen(run) < 40
    GROUP BY ALL
)
SELECT query_id, term, field, doc_id, tf, dl, df, query_tf
FROM asked JOIN build_postings USING (term) JOIN term_stats USING (field, term)
