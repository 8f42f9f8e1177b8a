WITH texts AS (
    SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM dump_lines
),
records AS (
    SELECT
        *,
        line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM texts
),
headers AS (
    SELECT file_name, [if(field = 'data_source', 'data', field) FOR field IN fields] AS names
    FROM records
    WHERE is_header
),
needed AS (SELECT ['bssid', 'data', 'id', 'lat', 'lon', 'updated'] AS wanted)
SELECT
    file_name, line_no,
    TRY_CAST(fields[list_position(names, 'id')] AS BIGINT) AS id,
    nullif(fields[list_position(names, 'bssid')], '') AS bssid,
    nullif(fields[list_position(names, 'lat')], '') AS lat,
    nullif(fields[list_position(names, 'lon')], '') AS lon,
    nullif(fields[list_position(names, 'updated')], '') AS updated,
    nullif(fields[list_position(names, 'data')], '') AS data
FROM records JOIN headers USING (file_name), needed
WHERE NOT is_header
    AND list_sort([name FOR name IN names IF list_contains(wanted, name)]) = wanted
    AND len(fields) = len(names)
    AND regexp_full_match(fields[list_position(names, 'id')], '[0-9]{1,18}')
