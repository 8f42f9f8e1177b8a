WITH crossed AS (
    SELECT fid
    FROM block_edges a JOIN block_edges b USING (fid)
    WHERE sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
            * sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) < 0
        AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
            * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) < 0
)
SELECT
    fid,
    coalesce(len(rings), 0) = 0 AS missing,
    NOT missing AND len([ring FOR ring IN rings IF ring[1] != ring[-1]]) > 0 AS open_ring,
    NOT missing AND len([ring FOR ring IN rings IF list_unique(ring) < 3]) > 0 AS short_ring,
    fid IN (SELECT fid FROM crossed) AS crossing,
    count(*) OVER (PARTITION BY des_comu, cod_zon, cod_ent) > 1 AS shared_path,
    if(missing, NULL, nullif(min(fid) OVER (PARTITION BY rings), fid)) AS duplicate_of
FROM census_blocks
