-- The pages after each one's latest change.
WITH latest AS (
    SELECT * FROM recrawl_records
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY crawled_at DESC, change_id DESC) = 1
)
SELECT doc_id, host, url, title, body, NULL::BIGINT AS change_id, 'kept' AS outcome
FROM page_records ANTI JOIN latest USING (doc_id)
UNION ALL
SELECT
    doc_id, latest.host, latest.url, latest.title, latest.body, change_id,
    CASE
        WHEN stored.url IS NULL THEN 'added'
        WHEN stored.host = latest.host AND stored.url = latest.url
            AND stored.title IS NOT DISTINCT FROM latest.title
            AND stored.body IS NOT DISTINCT FROM latest.body THEN 'same'
        ELSE 'updated'
    END
FROM latest LEFT JOIN page_records AS stored USING (doc_id)
WHERE NOT gone
