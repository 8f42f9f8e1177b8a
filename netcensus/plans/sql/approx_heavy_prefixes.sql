SELECT oui, count(*) AS row_count
FROM parsed_rows
WHERE well_formed
GROUP BY oui
QUALIFY 200 * count(*) >= sum(count(*)) OVER ()
