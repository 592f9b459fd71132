-- Same-host link targets that are not stored.
-- uses: same_host_links
SELECT host, dst_url AS url, count(*) AS n_sources
FROM same_host_links
WHERE dst_url NOT IN (SELECT stored.url FROM page_records AS stored)
GROUP BY ALL
