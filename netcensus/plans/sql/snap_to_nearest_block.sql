WITH stray AS (
    SELECT x, y, count(*) AS row_count
    FROM parsed_rows ANTI JOIN contained_positions USING (x, y)
    WHERE year = 2019 AND in_city
    GROUP BY ALL
),
projected AS (
    SELECT
        x, y, fid, x2 - x1 AS dx, y2 - y1 AS dy,
        if(dx = 0 AND dy = 0, 0, ((x - x1) * dx + (y - y1) * dy) / (dx ^ 2 + dy ^ 2)) AS along,
        least(1, greatest(0, along)) AS t,
        sqrt((x - x1 - t * dx) ^ 2 + (y - y1 - t * dy) ^ 2) AS distance
    FROM stray
    JOIN block_bounds
        ON x BETWEEN west - 4e-4 AND east + 4e-4 AND y BETWEEN south - 4e-4 AND north + 4e-4
    JOIN block_edges USING (fid)
),
tied AS (
    SELECT x, y, fid, if(min(distance) < 1e-12, 0, min(distance)) AS gap
    FROM projected
    WHERE distance <= 3e-4 + 1e-12
    GROUP BY x, y, fid
    QUALIFY gap <= min(gap) OVER (PARTITION BY x, y) + 1e-12
)
SELECT y AS lat, x AS lon, row_count, min(fid) AS fid, arg_min(gap, fid) AS distance_deg
FROM stray LEFT JOIN tied USING (x, y)
GROUP BY ALL
