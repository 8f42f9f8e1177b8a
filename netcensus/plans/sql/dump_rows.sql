-- The rows of all yearly dumps in the current layout.
SELECT 2017 AS year, id, bssid, lat, lon, updated, data_source AS data FROM wifi_2017
UNION ALL
SELECT 2018, id, bssid, lat, lon, updated, data FROM wifi_2018
UNION ALL
SELECT 2019, id, bssid, lat, lon, updated, data FROM wifi_2019
