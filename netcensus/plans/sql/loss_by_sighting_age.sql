WITH listed AS (
    SELECT
        year, bssid,
        epoch(make_date(year + 1, 1, 1)) - max(
            CASE WHEN regexp_full_match(updated, '[0-9]{1,10}') THEN nullif(updated::BIGINT, 0) END
        ) AS seconds
    FROM parsed_rows
    WHERE well_formed
    GROUP BY year, bssid
)
SELECT
    a.year, if(a.seconds < 0, 0, a.seconds::BIGINT // (90 * 86400) * 90) AS days_unseen,
    count(*) AS addresses, count(*) - count(b.bssid) AS lost, lost / addresses AS loss_rate
FROM listed a LEFT JOIN listed b ON b.bssid = a.bssid AND b.year = a.year + 1
WHERE a.year < 2019
GROUP BY a.year, days_unseen
