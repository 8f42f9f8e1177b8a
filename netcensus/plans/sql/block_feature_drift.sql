WITH cells AS (
    SELECT year, feature, value::FLOAT AS value
    FROM (
        SELECT year, COLUMNS(* EXCLUDE (year, level, commune, zone, block))::DOUBLE
        FROM area_profile_features
        WHERE level = 'block'
    )
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (year))))
),
distributions AS (
    SELECT
        year_before, feature,
        count(*) FILTER (year = year_before) OVER whole AS size_before,
        count(*) FILTER (year > year_before) OVER whole AS size_after,
        count(*) FILTER (year = year_before) OVER up_to / nullif(size_before, 0) AS earlier,
        count(*) FILTER (year > year_before) OVER up_to / nullif(size_after, 0) AS later
    FROM cells JOIN (SELECT unnest([2017, 2018]) AS year_before) ON year - year_before IN (0, 1)
    WINDOW whole AS (PARTITION BY year_before, feature),
        up_to AS (PARTITION BY year_before, feature ORDER BY value)
)
SELECT year_before, feature, size_before, size_after, max(abs(earlier - later)) AS ks_distance
FROM distributions
GROUP BY ALL
