-- Each response's size and verdict. Bytes outside ASCII are rendered as \xNN.
SELECT DISTINCT
    fetch_id,
    coalesce(octet_length(html), 0) AS n_bytes,
    CASE
        WHEN n_bytes < 512 THEN 'too_short'
        WHEN regexp_matches(
            unhex(left(hex(html), 1024))::VARCHAR,
            '(?i)^(\\x0[9ACD]| )*<(!DOCTYPE HTML|HTML|HEAD|SCRIPT|IFRAME|H1|DIV|FONT|TABLE|A|STYLE'
            || '|TITLE|B|BODY|BR|P|!--)[ >]'
        ) THEN 'html'
        ELSE 'not_html'
    END AS verdict
FROM fetches
