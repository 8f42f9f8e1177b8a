SELECT year, level, commune, zone, block, vendor, count(*) AS networks
FROM area_members
GROUP BY ALL
