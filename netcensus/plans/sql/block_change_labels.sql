SELECT
    year_before, commune, zone, block, t.vendor,
    count(*) FILTER (n.vendor = t.vendor AND year = year_before) AS count_before,
    count(*) FILTER (n.vendor = t.vendor AND year = year_before + 1) AS count_after,
    (count_after != count_before)::INT AS changed,
    (count_after > count_before)::INT AS grew,
    (count_after < count_before)::INT AS fell
FROM located_networks n, (SELECT vendor, unnest([2017, 2018]) AS year_before FROM tracked_vendors) t
GROUP BY year_before, commune, zone, block, t.vendor
HAVING bool_or(year = year_before)
