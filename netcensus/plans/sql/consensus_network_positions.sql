WITH seen AS (
    SELECT bssid, x, y, updated FROM parsed_rows WHERE well_formed
    UNION
    SELECT bssid, x, y, updated FROM parsed_reports WHERE well_formed
),
placed AS (FROM seen WHERE abs(y) <= 90 AND abs(x) <= 180 AND (x != 0 OR y != 0)),
medians AS (
    SELECT
        bssid,
        count(*) AS sightings,
        list(y ORDER BY y)[(sightings + 1) // 2] AS lat,
        list(x ORDER BY x)[(sightings + 1) // 2] AS lon
    FROM placed
    GROUP BY bssid
)
SELECT
    bssid, sightings, lat, lon,
    count(*) FILTER (2 * 6371000 * asin(least(1, sqrt(
        sin(radians(y - lat) / 2) ^ 2
        + cos(radians(y)) * cos(radians(lat)) * sin(radians(x - lon) / 2) ^ 2
    ))) <= 100) AS near_sightings,
    2 * near_sightings > sightings AS stationary
FROM medians JOIN placed USING (bssid)
GROUP BY bssid, sightings, lat, lon
