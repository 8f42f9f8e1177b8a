-- The edges of every census record, open rings closed.
SELECT fid, ring_no, p.x AS x1, p.y AS y1, q.x AS x2, q.y AS y2, start.x AS x0, start.y AS y0
FROM (
    SELECT fid, ring_no, ring[1] AS start, unnest(ring) AS p, unnest(ring[2:] || ring[:1]) AS q
    FROM (
        SELECT fid, generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring
        FROM census_blocks
    )
)
