-- BM25 per field and in total, with field lengths at the precision of one byte.
-- uses: term_lookup, field_stats
WITH matches AS (
    SELECT
        *,
        length(bin(greatest(dl, 39) - 24)) - 4 AS dropped,
        if(dl < 40, dl, 24 + ((dl - 24) >> dropped << dropped)) AS coarse_dl,
        ln(1 + (n_docs - df + 0.5) / (df + 0.5)) AS idf,
        query_tf * idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * coarse_dl / avgdl)) AS share
    FROM term_lookup JOIN field_stats USING (field)
)
SELECT
    query_id,
    doc_id,
    sum(if(field = 'title', share, 0)) AS title_score,
    sum(if(field = 'body', share, 0)) AS body_score,
    sum(share) AS score
FROM matches
GROUP BY query_id, doc_id
