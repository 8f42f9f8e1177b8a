SELECT
    bssid, (row_number() OVER (PARTITION BY bssid ORDER BY min(year)))::INT AS version,
    vendor, commune, zone, block,
    min(year) AS first_year, max(year) AS last_year, max(year) = 2019 AS is_current
FROM (
    SELECT
        *,
        year - row_number() OVER (PARTITION BY bssid, commune, zone, block ORDER BY year) AS run
    FROM located_networks
)
GROUP BY bssid, vendor, commune, zone, block, run
