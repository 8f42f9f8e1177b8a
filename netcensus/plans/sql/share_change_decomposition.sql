WITH zones AS (
    SELECT
        year_before, t.vendor,
        avg((n.vendor = t.vendor)::INT) FILTER (year = year_before) AS old_share,
        avg((n.vendor = t.vendor)::INT) FILTER (year > year_before) AS new_share,
        count(*) FILTER (year = year_before) AS old_size,
        count(*) FILTER (year > year_before) AS new_size
    FROM located_networks n
    JOIN (SELECT vendor, unnest([2017, 2018]) AS year_before FROM tracked_vendors) t
        ON year - year_before IN (0, 1)
    GROUP BY year_before, t.vendor, commune, zone
),
weighted AS (
    SELECT
        *,
        old_size / nullif(sum(old_size) OVER (PARTITION BY year_before, vendor), 0) AS old_weight,
        new_size / nullif(sum(new_size) OVER (PARTITION BY year_before, vendor), 0) AS new_weight,
        coalesce(old_share, new_share) AS earlier, coalesce(new_share, old_share) AS later
    FROM zones
)
SELECT
    year_before, vendor,
    sum(old_weight * earlier) AS share_before, sum(new_weight * later) AS share_after,
    sum((old_weight + new_weight) / 2 * (later - earlier)) AS within_zones,
    sum((earlier + later) / 2 * (new_weight - old_weight)) AS between_zones
FROM weighted
GROUP BY ALL
