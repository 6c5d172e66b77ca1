SELECT from_status, estatus AS to_status, count(*) AS transitions, count(DISTINCT p_id) AS listings,
    median(precio / price_before) FILTER (precio > 0 AND price_before > 0) AS median_price_ratio
FROM (
    SELECT *, lag(estatus) OVER sightings AS from_status, lag(precio) OVER sightings AS price_before
    FROM {{accepted_observations}}
    WINDOW sightings AS (PARTITION BY p_id ORDER BY fetched_at, page_url, card_pos)
)
WHERE from_status <> estatus
GROUP BY ALL
