WITH candidates AS MATERIALIZED (
    SELECT p.fid, q.fid AS other, q.west, q.east, q.south, q.north
    FROM block_bounds p
    JOIN block_bounds q
        ON p.west - 4e-4 <= q.east AND q.west <= p.east + 4e-4
        AND p.south - 4e-4 <= q.north AND q.south <= p.north + 4e-4 AND p.fid != q.fid
),
facing AS MATERIALIZED (
    SELECT *
    FROM candidates JOIN block_edges USING (fid)
    WHERE greatest(
        west - greatest(x1, x2), least(x1, x2) - east,
        south - greatest(y1, y2), least(y1, y2) - north
    ) <= 4e-4
),
edge_pairs AS (
    SELECT
        a.fid, b.fid AS other, a.x2 - a.x1 AS dx, a.y2 - a.y1 AS dy,
        sign(dx * (b.y1 - a.y1) - dy * (b.x1 - a.x1))
                * sign(dx * (b.y2 - a.y1) - dy * (b.x2 - a.x1)) < 0
            AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
                * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) < 0
            AS crossing,
        if(dx = 0 AND dy = 0, 0, ((b.x1 - a.x1) * dx + (b.y1 - a.y1) * dy) / (dx ^ 2 + dy ^ 2))
            AS along,
        least(1, greatest(0, along)) AS t,
        sqrt((b.x1 - a.x1 - t * dx) ^ 2 + (b.y1 - a.y1 - t * dy) ^ 2) AS to_vertex
    FROM facing a JOIN block_edges b ON b.fid = a.other
),
gaps AS (
    SELECT
        least(fid, other) AS a, greatest(fid, other) AS b,
        min(if(crossing OR to_vertex < 1e-12, 0, to_vertex)) AS gap_deg
    FROM edge_pairs
    GROUP BY ALL
)
SELECT unnest([a, b]) AS fid, unnest([b, a]) AS neighbour_fid, gap_deg
FROM gaps
WHERE gap_deg <= 3e-4
