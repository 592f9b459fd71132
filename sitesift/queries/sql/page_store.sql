-- The pages, numbered within their host.
SELECT
    doc_id,
    host,
    row_number() OVER (PARTITION BY host ORDER BY doc_id) - 1 AS page_no,
    url,
    coalesce(title, '') AS title,
    coalesce(body, '') AS body
FROM page_records
