WITH mended AS (
    SELECT
        year, id, NOT in_city AS swapped,
        translate(regexp_replace(bssid, '[-:. ]', '', 'g'), 'abcdef', 'ABCDEF') AS plain,
        NOT well_formed AND regexp_full_match(plain, '[0-9A-F]{12}') AS rewritten,
        if(rewritten, plain, bssid) AS address,
        if(in_city, y, x) AS lat, if(in_city, x, y) AS lon
    FROM parsed_rows
)
SELECT
    year, address AS bssid, id, oui, coalesce(vendor, '') AS vendor, lat, lon,
    fid, commune, zone, block,
    concat_ws('+', if(rewritten, 'address', NULL), if(swapped, 'position', NULL)) AS repair
FROM mended
JOIN vendor_registry ON oui = left(address, greatest(length(address) - 6, 0))
JOIN contained_positions ON x = lon AND y = lat
QUALIFY repair != '' AND 1 = row_number() OVER (
    PARTITION BY year, address ORDER BY swapped, rewritten, id, lat, lon, fid
)
