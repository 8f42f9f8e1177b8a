WITH areas AS (
    SELECT
        fid,
        abs(sum((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0)) / 2) AS planar,
        if(planar < 1e-12, 0, planar) * 111.195e0 ^ 2 * cos(radians((min(y1) + max(y1)) / 2))
            AS area_km2
    FROM block_edges
    GROUP BY fid
)
SELECT
    fid, area_km2, count(*) FILTER (year = 2019) AS networks,
    networks / nullif(area_km2, 0) AS networks_per_km2
FROM census_blocks LEFT JOIN areas USING (fid) LEFT JOIN located_networks USING (fid)
GROUP BY fid, area_km2
