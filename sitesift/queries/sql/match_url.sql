-- The pages with each clause's URL, scored by its rarity.
WITH found AS (
    SELECT clause_id, doc_id, count(*) OVER (PARTITION BY clause_id) AS df
    FROM query_clauses JOIN page_records ON url = text
    WHERE kind = 'url'
)
SELECT
    clause_id,
    doc_id,
    ln(1 + ((SELECT count(*) FROM page_records) - df + 0.5) / (df + 0.5)) AS score
FROM found
