SELECT
    year_before, year_after, level, commune, zone, block, vendor,
    count(*) FILTER (year = year_before) AS count_before,
    count(*) FILTER (year = year_after) AS count_after,
    count_after - count_before AS count_change
FROM area_members
JOIN (VALUES (2017, 2018), (2018, 2019), (2017, 2019)) AS pairs(year_before, year_after)
    ON year IN (year_before, year_after)
GROUP BY year_before, year_after, level, commune, zone, block, vendor
