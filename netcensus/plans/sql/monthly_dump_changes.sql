WITH series AS (
    SELECT seen AS dump_date, lag(seen) OVER (ORDER BY seen) AS previous
    FROM dated_networks
    GROUP BY seen
)
SELECT
    dump_date, commune, vendor,
    count(*) FILTER (seen = dump_date) AS networks,
    if(previous IS NULL, NULL, networks - count(*) FILTER (seen = previous)) AS count_change
FROM dated_networks JOIN series ON seen IN (dump_date, previous)
GROUP BY dump_date, previous, commune, vendor
