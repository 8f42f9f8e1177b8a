SELECT
    year, cells_per_degree,
    floor(x * cells_per_degree)::BIGINT AS cell_x, floor(y * cells_per_degree)::BIGINT AS cell_y,
    count(*) AS row_count, count(DISTINCT bssid) AS address_count
FROM parsed_rows, (SELECT unnest([1, 16, 256]) AS cells_per_degree)
WHERE on_earth AND bssid IS NOT NULL
GROUP BY ALL
