-- Each position of the dumps, as given or swapped, with every census record of the city around it.
WITH candidates AS MATERIALIZED (
    SELECT *
    FROM (SELECT x, y FROM parsed_rows UNION SELECT y, x FROM parsed_rows)
    JOIN block_bounds ON x BETWEEN west AND east AND y BETWEEN south AND north
    WHERE y BETWEEN -33.65e0 AND -33.28e0 AND x BETWEEN -70.81e0 AND -70.5e0
)
SELECT x, y, fid, commune, zone, block
FROM (
    SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS turn
    FROM candidates JOIN block_edges USING (fid)
    WHERE y BETWEEN least(y1, y2) AND greatest(y1, y2)
)
GROUP BY ALL
HAVING count_if((y1 > y) != (y2 > y) AND (turn > 0) = (y2 > y1)) % 2 = 1
    AND NOT bool_or(turn = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
