WITH moved AS (
    SELECT
        a.year AS year_before, a.commune AS from_commune, b.commune AS to_commune,
        (a.commune, a.zone, a.block) != (b.commune, b.zone, b.block) AS other_block,
        2 * 6371000 * asin(sqrt(
            sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
        )) AS metres
    FROM located_networks a JOIN located_networks b ON a.bssid = b.bssid AND b.year = a.year + 1
    WHERE a.lat != b.lat OR a.lon != b.lon
)
SELECT
    year_before, from_commune, to_commune,
    count(*) AS moves, count(*) FILTER (other_block) AS block_changes,
    avg(metres) AS mean_m, median(metres) AS median_m, max(metres) AS max_m
FROM moved
GROUP BY ALL
