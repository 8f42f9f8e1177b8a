WITH radios AS (
    SELECT *, TRY_CAST('0x' || bssid AS BIGINT) AS address
    FROM located_networks
    WHERE year = 2019 AND regexp_full_match(bssid, '[0-9A-F]{12}')
),
chained AS (
    SELECT b.*, count(*) FILTER (a.address IS NULL) OVER (ORDER BY b.address) AS chain
    FROM radios b LEFT JOIN radios a
        ON a.oui = b.oui AND a.address = b.address - 1 AND 25 >= 2 * 6371000 * asin(sqrt(
            sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
        ))
)
SELECT
    min(bssid) AS first_bssid, max(bssid) AS last_bssid, count(*) AS radios,
    arg_min(vendor, address) AS vendor, arg_min(commune, address) AS commune
FROM chained
GROUP BY chain
HAVING count(*) > 1
