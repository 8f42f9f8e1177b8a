SELECT
    year, commune,
    (row_number() OVER (PARTITION BY year, commune ORDER BY networks DESC, vendor))::INT
        AS position,
    vendor, networks,
    networks / sum(networks) OVER (PARTITION BY year, commune) AS share,
    vendor IN (SELECT vendor FROM tracked_vendors) AS tracked
FROM area_vendor_counts
WHERE level = 'commune'
QUALIFY position <= 3
