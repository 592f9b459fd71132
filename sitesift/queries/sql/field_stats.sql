-- The size of the corpus and the mean length of each field.
-- uses: tokenize_fields
SELECT
    field,
    (SELECT count(*) FROM page_records) AS n_docs,
    count(term) AS total_tokens,
    count(term) / (SELECT greatest(count(*), 1) FROM page_records) AS avgdl
FROM (VALUES ('title'), ('body')) AS fields(field) LEFT JOIN tokenize_fields USING (field)
GROUP BY field
