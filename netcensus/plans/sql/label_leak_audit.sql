WITH cells AS (
    SELECT *
    FROM (
        SELECT row_number() OVER () AS row_no, * RENAME (difq_cisco_scaled AS label)
        FROM scaled_model_table
    )
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('.*_scaled')))
),
labelled AS (
    SELECT
        a.feature AS feature_a, b.feature AS feature_b, a.value AS value_a, b.value AS value_b,
        a.label, count(*) AS n
    FROM cells a JOIN cells b ON a.row_no = b.row_no AND a.feature <= b.feature
    GROUP BY ALL
),
lookups AS (
    SELECT feature_a, feature_b, max(n) AS correct, sum(n) AS n, count(*) AS labels
    FROM labelled
    GROUP BY feature_a, feature_b, value_a, value_b
),
overall AS (
    SELECT max(n) / sum(n) AS majority_rate, count(*) > 1 AS varies
    FROM (SELECT count(*) AS n FROM scaled_model_table GROUP BY difq_cisco_scaled)
),
features AS (
    SELECT feature
    FROM (SELECT count(COLUMNS('.*_scaled')) FROM scaled_model_table)
    UNPIVOT (filled FOR feature IN (COLUMNS(*)))
    WHERE feature != 'difq_cisco_scaled'
)
SELECT
    feature_a, feature_b, count(n) AS combinations, sum(correct) / sum(n) AS lookup_accuracy,
    majority_rate, bool_and(varies AND labels = 1) AS reveals_label
FROM features AS a(feature_a)
JOIN features AS b(feature_b) ON feature_a <= feature_b
LEFT JOIN lookups USING (feature_a, feature_b), overall
GROUP BY ALL
