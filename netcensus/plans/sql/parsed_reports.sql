-- Each report once, with its numeric position (x, y), time of sighting and prefix.
SELECT DISTINCT
    * REPLACE (if(isfinite(x), x + 0e0, NULL) AS x, if(isfinite(y), y + 0e0, NULL) AS y),
    CASE WHEN regexp_full_match(updated, '[0-9]{1,10}') THEN updated::BIGINT END AS seconds,
    left(bssid, greatest(length(bssid) - 6, 0)) AS oui,
    regexp_full_match(bssid, '[0-9A-F]{12}') AS well_formed
FROM (
    SELECT
        *,
        TRY_CAST(regexp_extract(lon, '^[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t]*$')
            AS DOUBLE) AS x,
        TRY_CAST(regexp_extract(lat, '^[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t]*$')
            AS DOUBLE) AS y
    FROM wifi_updates
)
