-- The pages with a listed term or URL.
-- uses: tokenize_fields
WITH held AS (
    SELECT doc_id, field, term FROM tokenize_fields
    UNION
    SELECT doc_id, 'url', url FROM page_records
), listed AS (
    SELECT clause_id, field, unnest(terms) AS term FROM query_clauses WHERE kind = 'set'
)
SELECT DISTINCT clause_id, doc_id, 1.0::DOUBLE AS score
FROM listed JOIN held USING (term)
WHERE coalesce(listed.field = held.field, held.field <> 'url')
