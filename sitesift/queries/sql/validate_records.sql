-- Each file against its header: little-endian lengths of 2, 2 and 4 bytes.
WITH files AS (
    SELECT
        path,
        regexp_full_match(path, '[^/]+/[^/]+') AS in_place,
        octet_length(content) AS actual_size,
        [('0x' || pair)::BIGINT FOR pair IN regexp_extract_all(left(hex(content), 16), '..')] AS b
    FROM record_files
), sized AS (
    SELECT
        *,
        8 + b[1] + b[3] + b[5] + 256 * (b[2] + b[4] + b[6]) + (b[7] << 16) + (b[8] << 24) AS stated
    FROM files
)
SELECT
    path,
    if(in_place, split_part(path, '/', 1), NULL) AS domain,
    CASE
        WHEN NOT in_place THEN 'stray'
        WHEN actual_size < 8 THEN 'no_header'
        WHEN actual_size <> stated THEN 'wrong_size'
        ELSE 'valid'
    END AS verdict,
    if(in_place, stated, NULL) AS expected_size,
    actual_size
FROM sized
