SELECT bssid, update_id, received, y AS lat, x AS lon, vendor
FROM parsed_reports
ANTI JOIN wifi_2019 USING (bssid)
LEFT JOIN vendor_registry USING (oui)
WHERE well_formed
QUALIFY row_number() OVER (PARTITION BY bssid ORDER BY received, update_id) = 1
