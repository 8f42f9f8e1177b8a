-- Dump rows with their numeric position (x, y) and the parts of their address.
SELECT
    * REPLACE (if(isfinite(x), x + 0e0, NULL) AS x, if(isfinite(y), y + 0e0, NULL) AS y),
    coalesce(abs(y) <= 90 AND abs(x) <= 180, false) AS on_earth,
    coalesce(y BETWEEN -33.65e0 AND -33.28e0 AND x BETWEEN -70.81e0 AND -70.5e0, false) AS in_city,
    left(bssid, greatest(length(bssid) - 6, 0)) AS oui,
    substring(bssid, 7) AS device,
    regexp_full_match(bssid, '[0-9A-F]{12}') AS well_formed
FROM (
    SELECT
        *,
        TRY_CAST(regexp_extract(lon, '^[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t]*$')
            AS DOUBLE) AS x,
        TRY_CAST(regexp_extract(lat, '^[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t]*$')
            AS DOUBLE) AS y
    FROM dump_rows
)
