WITH RECURSIVE latest AS (
    SELECT fid, (vendor = 'Cisco Systems, Inc')::INT AS own FROM located_networks WHERE year = 2019
),
starts AS MATERIALIZED (
    SELECT fid, coalesce(avg(own), (SELECT avg(own) FROM latest), 0) AS start_share
    FROM census_blocks LEFT JOIN latest USING (fid)
    GROUP BY fid
),
steps AS (
    SELECT 0 AS step, fid, start_share, start_share AS smoothed_share FROM starts
    UNION ALL
    SELECT
        a.step + 1, a.fid, a.start_share,
        coalesce(a.start_share / 2 + avg(b.smoothed_share) / 2, a.start_share)
    FROM steps a
    LEFT JOIN block_neighbours link ON link.fid = a.fid
    LEFT JOIN steps b ON b.fid = neighbour_fid
    WHERE a.step < 10
    GROUP BY a.step, a.fid, a.start_share
)
SELECT fid, start_share, smoothed_share FROM steps WHERE step = 10
