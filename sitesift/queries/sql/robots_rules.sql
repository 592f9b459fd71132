-- The rules of the groups that address this crawler most closely.
WITH lines AS (
    SELECT host, line_no, split_part(line, '#', 1) AS line
    FROM robots_files,
        unnest(regexp_split_to_array(robots_txt, '\r\n|\r|\n')) WITH ORDINALITY AS l(line, line_no)
), directives AS (
    SELECT
        host,
        line_no,
        lower(trim(split_part(line, ':', 1), ' ' || chr(9))) AS name,
        trim(substr(line, strpos(line, ':') + 1), ' ' || chr(9)) AS value
    FROM lines
    WHERE contains(line, ':') AND name IN ('user-agent', 'allow', 'disallow')
), openings AS (
    SELECT *, name = 'user-agent' AND lag(name, 1, '') OVER in_file <> name AS opens
    FROM directives
    WINDOW in_file AS (PARTITION BY host ORDER BY line_no)
), grouped AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY host ORDER BY line_no) AS group_no FROM openings
), binding AS (
    SELECT host, group_no
    FROM grouped
    WHERE name = 'user-agent' AND value <> ''
        AND (value = '*' OR starts_with('examplebot', lower(value)))
    QUALIFY rank() OVER (PARTITION BY host ORDER BY value = '*', length(value) DESC) = 1
)
SELECT DISTINCT host, name = 'allow' AS allow, value AS pattern
FROM grouped JOIN binding USING (host, group_no)
WHERE name <> 'user-agent' AND value <> ''
