WITH units AS (
    SELECT *, share - avg(share) OVER (PARTITION BY year, vendor) AS z
    FROM (
        SELECT year, t.vendor, fid, count_if(n.vendor = t.vendor) / count(*) AS share
        FROM located_networks n CROSS JOIN tracked_vendors t
        GROUP BY ALL
    )
),
spreads AS (
    SELECT
        year, vendor, count(*) AS blocks, if(min(share) < max(share), sum(z * z), NULL) AS squares
    FROM units
    GROUP BY ALL
),
linked AS (
    SELECT a.year, a.vendor, count(*) AS links, sum(a.z * b.z) AS products
    FROM units a
    JOIN block_neighbours USING (fid)
    JOIN units b ON b.fid = neighbour_fid AND b.year = a.year AND b.vendor = a.vendor
    GROUP BY ALL
)
SELECT
    year, vendor, coalesce(blocks, 0) AS block_count, coalesce(links, 0) AS link_count,
    blocks / links * products / squares AS morans_i
FROM (SELECT unnest([2017, 2018, 2019]) AS year, vendor FROM tracked_vendors)
LEFT JOIN spreads USING (year, vendor)
LEFT JOIN linked USING (year, vendor)
