-- The networks of each dump among the raw dated files.
WITH dated AS (
    SELECT DISTINCT
        regexp_extract(file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS dump_date,
        id, bssid, coalesce(vendor, '') AS vendor,
        TRY_CAST(lon AS DOUBLE) AS x, TRY_CAST(lat AS DOUBLE) AS y
    FROM parse_dump_files
    JOIN vendor_registry ON oui = left(bssid, greatest(length(bssid) - 6, 0))
    WHERE dump_date != ''
        AND regexp_full_match(lat, '[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t]*')
        AND regexp_full_match(lon, '[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t]*')
        AND y BETWEEN -33.65e0 AND -33.28e0 AND x BETWEEN -70.81e0 AND -70.5e0
),
contained AS (
    SELECT dump_date, id, bssid, vendor, x, y, fid, commune, zone, block
    FROM (
        SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS turn
        FROM dated
        JOIN block_bounds ON x BETWEEN west AND east AND y BETWEEN south AND north
        JOIN block_edges USING (fid)
        WHERE y BETWEEN least(y1, y2) AND greatest(y1, y2)
    )
    GROUP BY ALL
    HAVING count_if((y1 > y) != (y2 > y) AND (turn > 0) = (y2 > y1)) % 2 = 1
        AND NOT bool_or(turn = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
)
SELECT dump_date AS seen, vendor, commune, zone, block
FROM contained
QUALIFY row_number() OVER (PARTITION BY dump_date, bssid ORDER BY id, y, x, fid) = 1
