SELECT
    year, bssid, count(*) AS row_count, count(DISTINCT id) AS id_count,
    count(DISTINCT (x, y)) FILTER (x IS NOT NULL AND y IS NOT NULL) AS position_count,
    min(id) AS first_id
FROM parsed_rows
WHERE bssid != ''
GROUP BY year, bssid
HAVING id_count > 1 OR position_count > 1
