SELECT
    year, y AS lat, x AS lon, count(DISTINCT bssid) AS address_count, count(*) AS row_count, in_city
FROM parsed_rows
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY year, x, y, in_city
HAVING address_count >= 5
