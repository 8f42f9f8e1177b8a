WITH leaders AS (
    SELECT *, networks / sum(networks) OVER (PARTITION BY year, commune, zone) AS share
    FROM area_vendor_counts
    WHERE level = 'zone'
    QUALIFY row_number() OVER (PARTITION BY year, commune, zone ORDER BY networks DESC, vendor) = 1
)
SELECT
    a.year AS year_before, commune, zone,
    a.vendor AS leader_before, b.vendor AS leader_after,
    a.share AS share_before, b.share AS share_after
FROM leaders a JOIN leaders b USING (commune, zone)
WHERE b.year = a.year + 1 AND a.vendor != b.vendor
