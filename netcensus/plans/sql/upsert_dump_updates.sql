SELECT *
FROM (
    SELECT id, bssid, lat, lon, updated, data, update_id FROM wifi_updates
    UNION ALL
    SELECT id, bssid, lat, lon, updated, data, NULL FROM wifi_2019
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY
        CASE WHEN regexp_full_match(updated, '[0-9]{1,10}') THEN updated::BIGINT ELSE 0 END DESC,
        update_id DESC NULLS LAST, bssid DESC NULLS LAST, lat DESC NULLS LAST,
        lon DESC NULLS LAST, updated DESC NULLS LAST, data DESC NULLS LAST
)
