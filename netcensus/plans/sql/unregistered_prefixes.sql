SELECT
    oui, count(*) AS row_count, count(DISTINCT bssid) AS address_count,
    min(year) AS first_year, max(year) AS last_year
FROM parsed_rows ANTI JOIN vendor_registry USING (oui)
WHERE well_formed
GROUP BY oui
