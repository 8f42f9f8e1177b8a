WITH own AS (
    SELECT fid, t.vendor, count(*) FILTER (n.vendor = t.vendor) AS networks, count(bssid) AS total
    FROM census_blocks
    LEFT JOIN (SELECT * FROM located_networks WHERE year = 2019) n USING (fid)
    CROSS JOIN tracked_vendors t
    GROUP BY ALL
)
SELECT
    own.fid, own.vendor, own.networks AS own_networks,
    coalesce(sum(other.networks), 0)::BIGINT AS around_networks,
    coalesce(sum(other.total), 0)::BIGINT AS around_total,
    around_networks / nullif(around_total, 0) AS around_share
FROM own
LEFT JOIN block_neighbours link ON link.fid = own.fid
LEFT JOIN own other ON other.fid = neighbour_fid AND other.vendor = own.vendor
GROUP BY own.fid, own.vendor, own.networks
