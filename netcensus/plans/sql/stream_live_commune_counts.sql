WITH starting AS (SELECT bssid, commune, vendor FROM located_networks WHERE year = 2019),
reported AS (
    SELECT bssid, commune, vendor
    FROM stream_georeference JOIN parsed_reports USING (update_id, bssid)
    WHERE seconds >= 1577836800
    QUALIFY row_number() OVER (PARTITION BY bssid ORDER BY seconds DESC, update_id DESC, fid) = 1
),
states AS (
    SELECT *, false AS at_end FROM starting
    UNION ALL
    SELECT *, true FROM starting ANTI JOIN reported USING (bssid)
    UNION ALL
    SELECT *, true FROM reported
)
SELECT
    commune, vendor, count(*) FILTER (at_end) AS networks,
    networks - count(*) FILTER (NOT at_end) AS count_change
FROM states
GROUP BY commune, vendor
