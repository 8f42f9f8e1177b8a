WITH names AS (
    SELECT
        vendor,
        regexp_replace(
            translate(vendor, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^a-z0-9\x{80}-\x{10FFFF}]', '', 'g'
        ) AS group_key,
        count(*) AS prefix_count
    FROM vendor_registry
    GROUP BY vendor
),
counted AS (
    SELECT vendor, group_key, prefix_count, count(*) FILTER (year = 2019) AS networks
    FROM names LEFT JOIN located_networks USING (vendor)
    WHERE group_key != ''
    GROUP BY ALL
)
SELECT
    *,
    (sum(networks) OVER (PARTITION BY group_key))::BIGINT AS group_networks,
    first_value(vendor) OVER (PARTITION BY group_key ORDER BY networks DESC, vendor) AS main_vendor
FROM counted
QUALIFY count(*) OVER (PARTITION BY group_key) > 1
