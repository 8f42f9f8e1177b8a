WITH RECURSIVE uses AS (SELECT DISTINCT id, bssid FROM parsed_rows WHERE well_formed),
links AS MATERIALIZED (
    SELECT unnest([id, first_id]) AS id, unnest([first_id, id]) AS other
    FROM (SELECT id, min(id) OVER (PARTITION BY bssid) AS first_id FROM uses)
),
-- Names spread from the ids that have no smaller neighbour.
reached AS (
    SELECT id, id AS source FROM links GROUP BY id HAVING id = min(other)
    UNION
    SELECT other, source FROM reached JOIN links USING (id) WHERE other > source
)
SELECT DISTINCT
    id, group_id,
    count(DISTINCT id) OVER (PARTITION BY group_id) AS id_count,
    count(DISTINCT bssid) OVER (PARTITION BY group_id) AS address_count
FROM uses JOIN (SELECT id, min(source) AS group_id FROM reached GROUP BY id) USING (id)
