SELECT p_id, max(precio) AS peak_price,
    last(precio ORDER BY fetched_at, page_url, card_pos) AS current_price,
    peak_price - current_price AS cut,
    cut / peak_price AS cut_share,
    max(fetched_at) AS last_seen_at
FROM {{accepted_observations}}
WHERE precio > 0
GROUP BY p_id
HAVING current_price < peak_price
