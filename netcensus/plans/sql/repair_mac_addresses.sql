WITH malformed AS (
    SELECT
        bssid, count(*) AS row_count,
        translate(regexp_replace(bssid, '[-:. ]', '', 'g'), 'abcdef', 'ABCDEF') AS plain,
        if(regexp_full_match(plain, '[0-9A-F]{12}'), plain, NULL) AS repaired
    FROM parsed_rows
    WHERE NOT well_formed
    GROUP BY bssid
)
SELECT
    bssid, row_count, repaired, vendor,
    coalesce(repaired IN (SELECT bssid FROM dump_rows), false) AS already_known
FROM malformed LEFT JOIN vendor_registry ON oui = left(repaired, 6)
