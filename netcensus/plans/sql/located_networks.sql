SELECT
    year, bssid, id, oui, coalesce(vendor, '') AS vendor, y AS lat, x AS lon,
    fid, commune, zone, block
FROM parsed_rows
JOIN vendor_registry USING (oui)
JOIN contained_positions USING (x, y)
QUALIFY row_number() OVER (PARTITION BY year, bssid ORDER BY id, y, x, fid) = 1
