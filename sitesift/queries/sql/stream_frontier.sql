-- The fetch queue once all links are in.
-- uses: robots_filter
SELECT host, url FROM robots_filter WHERE allowed
