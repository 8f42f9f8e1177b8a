WITH weighted AS (
    SELECT
        *,
        (vendor IN (SELECT vendor FROM tracked_vendors))::BIGINT AS q
    FROM located_networks
),
earlier AS (SELECT *, if(q = 1, 1 / sum(q) OVER (), 0) AS p FROM weighted WHERE year = 2018),
later AS (SELECT *, if(q = 1, 1 / sum(q) OVER (), 0) AS p FROM weighted WHERE year = 2019)
SELECT
    bssid,
    CASE WHEN a.year IS NULL THEN 'added' WHEN b.year IS NULL THEN 'removed' ELSE 'kept' END
        AS status,
    coalesce(a.lat != b.lat OR a.lon != b.lon, false) AS moved,
    coalesce(b.vendor, a.vendor) AS vendor,
    coalesce(b.commune, a.commune) AS commune,
    coalesce(b.zone, a.zone) AS zone,
    coalesce(b.block, a.block) AS block,
    coalesce(b.q, 0) - coalesce(a.q, 0) AS difq,
    coalesce(b.p, 0) - coalesce(a.p, 0) AS difp
FROM earlier a FULL JOIN later b USING (bssid)
