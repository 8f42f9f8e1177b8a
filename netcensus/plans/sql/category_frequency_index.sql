WITH cells AS (
    SELECT
        year, bssid, unnest(['commune', 'oui', 'point']) AS feature,
        unnest([commune, oui, printf('POINT (%.8f %.8f)', lon, lat)]) AS value
    FROM located_networks
),
fitted AS (
    SELECT
        feature, value,
        row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) - 1 AS number
    FROM cells
    WHERE year = 2018
    GROUP BY feature, value
),
sizes AS (SELECT feature, count(*) AS size FROM fitted GROUP BY feature)
SELECT
    bssid,
    max(coalesce(number, size, 0)) FILTER (feature = 'commune') AS commune_index,
    max(coalesce(number, size, 0)) FILTER (feature = 'oui') AS oui_index,
    max(coalesce(number, size, 0)) FILTER (feature = 'point') AS point_index
FROM cells LEFT JOIN fitted USING (feature, value) LEFT JOIN sizes USING (feature)
WHERE year = 2019
GROUP BY bssid
