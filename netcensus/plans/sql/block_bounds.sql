-- The area and the bounding box of every census record that has vertices.
SELECT
    fid, des_comu AS commune, cod_zon AS zone, cod_ent AS block,
    min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north
FROM census_blocks JOIN block_edges USING (fid)
GROUP BY ALL
