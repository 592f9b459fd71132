-- The page store once all changes are in.
-- uses: recrawl_merge
SELECT * EXCLUDE (outcome) FROM recrawl_merge
