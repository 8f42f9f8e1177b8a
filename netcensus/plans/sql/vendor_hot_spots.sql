WITH units AS (
    SELECT t.vendor, fid, count_if(n.vendor = t.vendor) / count(*) AS share
    FROM located_networks n, tracked_vendors t
    WHERE year = 2019
    GROUP BY ALL
),
overall AS (
    SELECT
        vendor, count(*) AS n, avg(share) AS mean,
        if(min(share) < max(share), stddev_pop(share), NULL) AS deviation
    FROM units
    GROUP BY vendor
),
reach AS (SELECT fid, neighbour_fid FROM block_neighbours UNION SELECT fid, fid FROM units)
SELECT
    vendor, reach.fid, count(*) AS records, avg(share) AS local_share,
    (sum(share) - mean * records)
        / (deviation * sqrt(nullif(n * records - records ^ 2, 0) / (n - 1))) AS z_score,
    CASE WHEN z_score >= 1.96 THEN 'hot' WHEN z_score <= -1.96 THEN 'cold' END AS spot
FROM reach JOIN units ON units.fid = neighbour_fid JOIN overall USING (vendor)
WHERE reach.fid IN (SELECT fid FROM units)
GROUP BY vendor, reach.fid, n, mean, deviation
