WITH fates AS (
    SELECT a.year, a.oui, b.bssid IS NULL AS lost
    FROM located_networks a
    LEFT JOIN located_networks b ON b.bssid = a.bssid AND b.year = a.year + 1
),
rates AS (SELECT oui, count_if(lost) / count(*) AS rate FROM fates WHERE year = 2017 GROUP BY oui),
overall AS (SELECT count_if(lost) / nullif(count(*), 0) AS rate FROM fates WHERE year = 2017),
scores AS (
    SELECT
        coalesce(rates.rate, overall.rate, 0) AS threshold,
        count(*) FILTER (lost) AS positives, count(*) FILTER (NOT lost) AS negatives
    FROM fates LEFT JOIN rates USING (oui), overall
    WHERE year = 2018
    GROUP BY ALL
)
SELECT
    row_number() OVER w AS position, threshold,
    (sum(positives) OVER w)::BIGINT AS true_positives,
    (sum(negatives) OVER w)::BIGINT AS false_positives,
    true_positives / (true_positives + false_positives) AS "precision",
    true_positives / nullif(sum(positives) OVER (), 0) AS recall,
    false_positives / nullif(sum(negatives) OVER (), 0) AS false_positive_rate
FROM scores
WINDOW w AS (ORDER BY threshold DESC)
