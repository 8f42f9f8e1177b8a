WITH RECURSIVE leaders AS (
    SELECT fid, vendor, count(*) AS networks
    FROM located_networks
    WHERE year = 2019
    GROUP BY fid, vendor
    QUALIFY row_number() OVER (PARTITION BY fid ORDER BY count(*) DESC, vendor) = 1
),
links AS MATERIALIZED (
    SELECT a.fid, b.fid AS other
    FROM leaders a
    JOIN block_neighbours USING (fid)
    JOIN leaders b ON b.fid = neighbour_fid AND b.vendor = a.vendor
),
-- Names spread from the records that have no smaller neighbour.
reached AS (
    SELECT fid, fid AS source
    FROM leaders
    WHERE fid NOT IN (SELECT fid FROM links WHERE other < fid)
    UNION
    SELECT other, source FROM reached JOIN links USING (fid) WHERE other > source
)
SELECT
    fid, vendor, territory,
    count(*) OVER (PARTITION BY territory) AS territory_blocks,
    (sum(networks) OVER (PARTITION BY territory))::BIGINT AS territory_networks
FROM leaders JOIN (SELECT fid, min(source) AS territory FROM reached GROUP BY fid) USING (fid)
