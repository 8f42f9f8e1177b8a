SELECT
    line_no, oui, entry.vendor AS old_vendor, winner.vendor AS new_vendor,
    count(DISTINCT bssid) AS address_count
FROM registry_entries entry
JOIN vendor_registry winner USING (oui)
LEFT JOIN (SELECT oui, bssid FROM parsed_rows WHERE year = 2019) USING (oui)
WHERE entry.vendor IS DISTINCT FROM winner.vendor
GROUP BY ALL
