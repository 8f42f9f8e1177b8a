WITH steps AS (SELECT unnest([2017, 2018]) AS year_before),
presence AS (
    SELECT
        year_before, {level: level, commune: commune, zone: zone, block: block} AS area, bssid,
        bool_or(year = year_before) AS earlier, bool_or(year > year_before) AS later
    FROM area_members JOIN steps ON year - year_before IN (0, 1)
    GROUP BY ALL
),
turnover AS (
    SELECT
        year_before, area,
        count(*) FILTER (NOT earlier) AS added,
        count(*) FILTER (NOT later) AS removed,
        count(*) FILTER (earlier AND later) AS kept
    FROM presence
    GROUP BY ALL
),
mixes AS (
    SELECT
        year, {level: level, commune: commune, zone: zone, block: block} AS area,
        count(*) AS vendors, sum(networks * networks) / (sum(networks) * sum(networks)) AS squares
    FROM area_vendor_counts
    GROUP BY ALL
)
SELECT
    year_before, unnest(t.area), added, removed, kept,
    added - removed AS total_change,
    (added - removed) / nullif(removed + kept, 0) AS growth_rate,
    (added + removed) / (added + removed + kept) AS churn_rate,
    coalesce(b.vendors, 0) - coalesce(a.vendors, 0) AS vendor_count_change,
    coalesce(b.squares, 0) - coalesce(a.squares, 0) AS herfindahl_change
FROM turnover t
LEFT JOIN mixes a ON a.area = t.area AND a.year = year_before
LEFT JOIN mixes b ON b.area = t.area AND b.year = year_before + 1
