SELECT
    vendor, cohort_year, year,
    count(*) AS cohort_size,
    count(*) FILTER (list_contains(seen, year)) AS present,
    count(*) FILTER (
        year > cohort_year AND list_contains(seen, year) AND NOT list_contains(seen, year - 1)
    ) AS returned,
    present / cohort_size AS retention
FROM (
    SELECT vendor, min(year) AS cohort_year, list(year) AS seen
    FROM located_networks
    GROUP BY bssid, vendor
)
JOIN (SELECT unnest([2017, 2018, 2019]) AS year) ON year >= cohort_year
GROUP BY vendor, cohort_year, year
