WITH members AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY year, level, commune, zone, block, vendor)
            / count(*) OVER (PARTITION BY year, level, commune, zone, block) AS share,
        CASE level
            WHEN 'commune' THEN count(*) OVER (PARTITION BY year, level)
            WHEN 'zone' THEN count(*) OVER (PARTITION BY year, level, commune)
            WHEN 'block' THEN count(*) OVER (PARTITION BY year, level, commune, zone)
        END AS parent_networks,
        lat - min(lat) OVER (PARTITION BY year, level, commune, zone, block) AS north,
        lon - min(lon) OVER (PARTITION BY year, level, commune, zone, block) AS east,
        vendor IN (SELECT vendor FROM tracked_vendors) AS tracked
    FROM area_members
)
-- A sum over vendors, weighted by their shares, is a mean over networks.
SELECT
    year, level, commune, zone, block,
    count(*) AS networks,
    count(DISTINCT vendor) AS vendor_count,
    count(DISTINCT oui) AS prefix_count,
    count(DISTINCT (lat, lon)) AS location_count,
    favg(share) AS herfindahl,
    favg(ln(1 / share)) AS entropy,
    max(share) AS top_share,
    count_if(tracked) / count(*) AS tracked_share,
    count(*) / max(parent_networks) AS parent_share,
    favg(lat) AS mean_lat,
    favg(lon) AS mean_lon,
    sqrt(var_pop(north) + var_pop(east)) AS spread
FROM members
GROUP BY year, level, commune, zone, block
