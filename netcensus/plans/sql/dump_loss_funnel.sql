WITH checked AS (
    SELECT
        year,
        CASE
            WHEN NOT on_earth THEN 'bad_position'
            WHEN NOT in_city THEN 'outside_city'
            WHEN oui IS NULL OR oui NOT IN (SELECT oui FROM vendor_registry) THEN 'unknown_prefix'
            WHEN blocks IS NULL THEN 'no_block'
            WHEN blocks > 1 THEN 'several_blocks'
            ELSE 'one_block'
        END AS outcome,
        id
    FROM parsed_rows
    LEFT JOIN (SELECT x, y, count(*) AS blocks FROM contained_positions GROUP BY ALL) USING (x, y)
),
cells AS (
    SELECT year, unnest([
        'bad_position', 'outside_city', 'unknown_prefix', 'no_block', 'several_blocks', 'one_block'
    ]) AS outcome
    FROM (SELECT unnest([2017, 2018, 2019]) AS year)
)
SELECT
    year, outcome, count(id) AS row_count,
    count(id) / nullif(sum(count(id)) OVER (PARTITION BY year), 0) AS share
FROM cells LEFT JOIN checked USING (year, outcome)
GROUP BY year, outcome
