-- Each host's first pages, for the full index and for a trial one.
-- uses: page_store
SELECT max_pages, doc_id, host, url, (page_no + 1)::INT AS place
FROM (SELECT *, unnest([10000, 10]) AS max_pages FROM page_store)
WHERE page_no < max_pages
