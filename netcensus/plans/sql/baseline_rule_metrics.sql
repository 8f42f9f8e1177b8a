WITH cases AS (
    SELECT vendor, latest.changed AS label, coalesce(earlier.changed, 0) AS prediction, block
    FROM (SELECT * FROM block_change_labels WHERE year_before = 2018) latest
    LEFT JOIN (SELECT * FROM block_change_labels WHERE year_before = 2017) earlier
        USING (commune, zone, block, vendor)
),
matrix AS (
    SELECT vendor, label, prediction, count(block) AS n
    FROM (
        SELECT vendor, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction
        FROM tracked_vendors
    )
    LEFT JOIN cases USING (vendor, label, prediction)
    GROUP BY ALL
)
SELECT
    *,
    (sum(n * prediction) OVER w)::BIGINT AS predicted_positives,
    sum(if(label = prediction, n, 0)) OVER w / nullif(sum(n) OVER w, 0) AS accuracy,
    greatest(sum(n * label) OVER w, sum(n * (1 - label)) OVER w) / nullif(sum(n) OVER w, 0)
        AS majority_rate
FROM matrix
WINDOW w AS (PARTITION BY vendor)
