-- Every token. Letters stand in for the Alphabetic property, which DuckDB's patterns lack, so
-- this differs from the library for vowel signs, and for dotted capital I.
WITH texts AS (
    SELECT doc_id, 'title' AS field, title AS text FROM page_records
    UNION ALL
    SELECT doc_id, 'body', body FROM page_records
), runs AS (
    SELECT doc_id, field, unnest(found) AS run, generate_subscripts(found, 1) - 1 AS pos
    FROM (SELECT *, regexp_extract_all(text, '[\p{L}\p{N}]+') AS found FROM texts)
)
SELECT doc_id, field, pos::INT AS pos, lower(run) AS term FROM runs WHERE strlen(run) < 40
