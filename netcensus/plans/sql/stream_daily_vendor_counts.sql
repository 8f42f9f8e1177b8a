SELECT
    DATE '1970-01-01' + (seconds // 86400)::INT AS day,
    coalesce(vendor, '') AS vendor,
    count(*) FILTER (NOT late) AS reports,
    count(DISTINCT bssid) FILTER (NOT late) AS addresses,
    count(*) FILTER (late) AS late_reports
FROM (SELECT *, epoch_us(received) > (seconds + 86400) * 1000000 AS late FROM parsed_reports)
JOIN vendor_registry USING (oui)
WHERE seconds > 0
GROUP BY ALL
