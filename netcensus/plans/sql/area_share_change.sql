SELECT
    year_before, year_after, level, commune, zone, block, vendor,
    max(if(year = year_before, share, 0)) AS share_before,
    max(if(year = year_after, share, 0)) AS share_after,
    share_after - share_before AS share_change
FROM area_vendor_shares
JOIN (VALUES (2017, 2018), (2018, 2019), (2017, 2019)) AS pairs(year_before, year_after)
    ON year IN (year_before, year_after)
GROUP BY year_before, year_after, level, commune, zone, block, vendor
