-- The pages with a term or URL between two bounds.
-- uses: tokenize_fields
WITH held AS (
    SELECT doc_id, field, term FROM tokenize_fields
    UNION
    SELECT doc_id, 'url', url FROM page_records
), ranges AS (
    SELECT * EXCLUDE (field), unnest(if(field IS NULL, ['title', 'body'], [field])) AS field
    FROM query_clauses
    WHERE kind = 'range'
)
SELECT DISTINCT clause_id, doc_id, 1.0::DOUBLE AS score
FROM ranges JOIN held USING (field)
WHERE coalesce(if(lo_inc IS FALSE, term > lo, term >= lo), true)
    AND coalesce(if(hi_inc IS FALSE, term < hi, term <= hi), true)
