WITH RECURSIVE taken AS (
    SELECT bssid, x, y, [floor(x * 256), floor(y * 256)]::BIGINT[] AS cell
    FROM parsed_rows
    WHERE year = 2019 AND on_earth AND bssid IS NOT NULL
),
dense AS (SELECT cell FROM taken GROUP BY cell HAVING count(DISTINCT bssid) >= 3),
links AS MATERIALIZED (
    SELECT cell, [cell[1] + dx, cell[2] + dy] AS other
    FROM dense, range(-1, 2) AS across(dx), range(-1, 2) AS up(dy)
    WHERE other IN (SELECT cell FROM dense)
),
-- Names spread from the cells that have no smaller neighbour.
reached AS (
    SELECT cell, cell AS source FROM links GROUP BY cell HAVING cell = min(other)
    UNION
    SELECT other, source FROM reached JOIN links USING (cell) WHERE other > source
)
SELECT
    region[1] AS cell_x, region[2] AS cell_y,
    count(DISTINCT cell) AS cells, count(DISTINCT bssid) AS address_count,
    min(x) AS min_lon, min(y) AS min_lat, max(x) AS max_lon, max(y) AS max_lat
FROM taken JOIN (SELECT cell, min(source) AS region FROM reached GROUP BY cell) USING (cell)
GROUP BY region
