WITH marked AS (
    SELECT *, precio IS DISTINCT FROM lag(precio) OVER sightings
        OR estatus IS DISTINCT FROM lag(estatus) OVER sightings AS is_start
    FROM {{accepted_observations}}
    WINDOW sightings AS (PARTITION BY p_id ORDER BY fetched_at, page_url, card_pos)
), numbered AS (
    SELECT *, sum(is_start::INT) OVER sightings::INT AS version_no
    FROM marked
    WINDOW sightings AS (PARTITION BY p_id ORDER BY fetched_at, page_url, card_pos)
)
SELECT p_id, version_no, precio, estatus, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY p_id ORDER BY version_no) AS valid_to,
    count(*) AS observations
FROM numbered
GROUP BY p_id, version_no, precio, estatus
