SELECT
    a.fid AS fid_a, b.fid AS fid_b, count(*) AS row_count, count(DISTINCT (x, y)) AS position_count,
    (a.commune, a.zone, a.block) = (b.commune, b.zone, b.block) AS same_path
FROM parsed_rows
JOIN contained_positions a USING (x, y)
JOIN contained_positions b USING (x, y)
WHERE a.fid < b.fid
GROUP BY ALL
