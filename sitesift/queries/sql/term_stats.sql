-- The dictionary.
-- uses: tokenize_fields
SELECT field, term, count(DISTINCT doc_id) AS df, count(*) AS total_tf
FROM tokenize_fields
GROUP BY ALL
