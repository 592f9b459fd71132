-- The positional inverted index.
-- uses: tokenize_fields
SELECT
    field,
    term,
    doc_id,
    count(*)::INT AS tf,
    (sum(count(*)) OVER (PARTITION BY field, doc_id))::INT AS dl,
    list(pos ORDER BY pos) AS positions
FROM tokenize_fields
GROUP BY field, term, doc_id
