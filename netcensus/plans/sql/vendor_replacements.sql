WITH once AS (
    SELECT *
    FROM located_networks
    WHERE year IN (2018, 2019)
    QUALIFY count(*) OVER (PARTITION BY bssid) = 1
),
pairs AS (
    SELECT
        a.bssid, b.bssid AS partner, b.vendor AS new_vendor,
        2 * 6371000 * asin(sqrt(
            sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
        )) AS metres
    FROM once a JOIN once b ON b.lat BETWEEN a.lat - 0.0003 AND a.lat + 0.0003
    WHERE a.year = 2018 AND b.year = 2019
),
partners AS (
    SELECT bssid, first(new_vendor ORDER BY metres, partner) AS new_vendor
    FROM pairs
    WHERE metres <= 25
    GROUP BY bssid
)
SELECT
    vendor AS old_vendor, new_vendor, count(*) AS networks,
    count(*) / sum(count(*)) OVER (PARTITION BY vendor) AS share
FROM once LEFT JOIN partners USING (bssid)
WHERE year = 2018
GROUP BY vendor, new_vendor
