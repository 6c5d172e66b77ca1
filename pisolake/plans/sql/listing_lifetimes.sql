WITH lives AS (
    SELECT p_id,
        last(municipio_id ORDER BY place) AS municipio_id,
        last({{town_key}} ORDER BY place) AS town_key,
        last(estatus ORDER BY place) AS estatus,
        min(fetched_at)::DATE AS first_seen,
        max(fetched_at)::DATE AS last_seen,
        (last_seen - first_seen)::INT AS days_listed,
        count(DISTINCT crawl_id) AS runs,
        first(precio ORDER BY place) FILTER (precio IS NOT NULL) AS first_price,
        last(precio ORDER BY place) FILTER (precio IS NOT NULL) AS last_price
    FROM (
        SELECT *, row_number() OVER (ORDER BY fetched_at, page_url, card_pos) AS place
        FROM {{accepted_observations}}
    )
    GROUP BY p_id
)
SELECT *, EXISTS (
    SELECT 1 FROM cards
    WHERE cards.municipio_id = lives.municipio_id AND fetched_at::DATE > last_seen
) AS is_delisted
FROM lives
