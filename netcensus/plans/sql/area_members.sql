-- Each located network once for every level, with the path of its area at that level.
SELECT * EXCLUDE (depth) REPLACE (
    if(depth >= 1, commune, NULL) AS commune,
    if(depth >= 2, zone, NULL) AS zone,
    if(depth >= 3, block, NULL) AS block
)
FROM located_networks,
    (VALUES ('city', 0), ('commune', 1), ('zone', 2), ('block', 3)) AS levels(level, depth)
