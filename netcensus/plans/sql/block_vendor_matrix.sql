WITH blocks AS (
    SELECT DISTINCT des_comu AS commune, cod_zon AS zone, cod_ent AS block FROM census_blocks
)
SELECT * EXCLUDE (total2018, total2019)
FROM (
    SELECT
        commune, zone, block,
        greatest(count(*) FILTER (year = 2018), 1) AS total2018,
        greatest(count(*) FILTER (year = 2019), 1) AS total2019,
        count(*) FILTER (year = 2018 AND vendor = 'ARRIS Group, Inc.') AS count2018_arris,
        count(*) FILTER (year = 2019 AND vendor = 'ARRIS Group, Inc.') AS count2019_arris,
        count2019_arris - count2018_arris AS count_change_arris,
        count2018_arris / total2018 AS share2018_arris,
        count2019_arris / total2019 AS share2019_arris,
        share2019_arris - share2018_arris AS share_change_arris,
        count(*) FILTER (year = 2018 AND vendor = 'Cisco Systems, Inc') AS count2018_cisco,
        count(*) FILTER (year = 2019 AND vendor = 'Cisco Systems, Inc') AS count2019_cisco,
        count2019_cisco - count2018_cisco AS count_change_cisco,
        count2018_cisco / total2018 AS share2018_cisco,
        count2019_cisco / total2019 AS share2019_cisco,
        share2019_cisco - share2018_cisco AS share_change_cisco,
        count(*) FILTER (year = 2018 AND vendor = 'Technicolor CH USA Inc.')
            AS count2018_technicolor,
        count(*) FILTER (year = 2019 AND vendor = 'Technicolor CH USA Inc.')
            AS count2019_technicolor,
        count2019_technicolor - count2018_technicolor AS count_change_technicolor,
        count2018_technicolor / total2018 AS share2018_technicolor,
        count2019_technicolor / total2019 AS share2019_technicolor,
        share2019_technicolor - share2018_technicolor AS share_change_technicolor
    FROM blocks LEFT JOIN located_networks USING (commune, zone, block)
    GROUP BY commune, zone, block
)
