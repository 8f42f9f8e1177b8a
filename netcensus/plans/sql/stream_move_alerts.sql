SELECT
    update_id, bssid, received, previous.update_id AS previous_update_id,
    2 * 6371000 * asin(least(1, sqrt(
        sin(radians(y - previous.y) / 2) ^ 2
        + cos(radians(previous.y)) * cos(radians(y)) * sin(radians(x - previous.x) / 2) ^ 2
    ))) AS distance_m
FROM (
    SELECT
        *,
        lag({update_id: update_id, x: x, y: y})
            OVER (PARTITION BY bssid ORDER BY received, update_id) AS previous
    FROM parsed_reports
    WHERE well_formed AND abs(y) <= 90 AND abs(x) <= 180
)
WHERE previous IS NOT NULL AND distance_m > 500
