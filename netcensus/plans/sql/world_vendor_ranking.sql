SELECT
    *,
    world_addresses / sum(world_addresses) OVER (PARTITION BY year) AS world_share,
    city_addresses / nullif(sum(city_addresses) OVER (PARTITION BY year), 0) AS city_share,
    rank() OVER (PARTITION BY year ORDER BY world_addresses DESC) AS world_rank
FROM (
    SELECT
        year, coalesce(vendor, '') AS vendor,
        count(DISTINCT bssid) AS world_addresses,
        count(DISTINCT bssid) FILTER (in_city) AS city_addresses
    FROM parsed_rows JOIN vendor_registry USING (oui)
    GROUP BY ALL
)
