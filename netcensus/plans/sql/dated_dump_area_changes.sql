WITH dates AS (SELECT DISTINCT seen FROM dated_networks),
counts AS (
    SELECT
        a.seen AS date_before, b.seen AS date_after, level,
        if(depth >= 1, n.commune, NULL) AS commune,
        if(depth >= 2, n.zone, NULL) AS zone,
        if(depth >= 3, n.block, NULL) AS block,
        vendor,
        count(*) FILTER (n.seen = a.seen) AS count_before,
        count(*) FILTER (n.seen = b.seen) AS count_after
    FROM dates a
    JOIN dates b ON a.seen < b.seen
    JOIN dated_networks n ON n.seen IN (a.seen, b.seen),
        (VALUES ('city', 0), ('commune', 1), ('zone', 2), ('block', 3)) AS levels(level, depth)
    GROUP BY ALL
)
SELECT
    *,
    count_after - count_before AS count_change,
    count_before / greatest(sum(count_before) OVER area, 1) AS share_before,
    count_after / greatest(sum(count_after) OVER area, 1) AS share_after,
    share_after - share_before AS share_change
FROM counts
WINDOW area AS (PARTITION BY date_before, date_after, level, commune, zone, block)
