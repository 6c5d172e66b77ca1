SELECT row_number() OVER (ORDER BY fecha_crawl DESC NULLS FIRST, p_id DESC)::INT AS board_rank,
    (board_rank + 19) // 20 AS page,
    p_id, nombre, fecha_crawl, precio, metros, poblacion, url, estatus,
    format('{:,} €', precio) AS price_label,
    round_even(r_bruta * 100 * 10, 0)::BIGINT / 10 AS yield_pct,
    count(*) OVER () AS total_listings,
    (total_listings + 19) // 20 AS total_pages
FROM propiedades
JOIN (SELECT p_id, r_bruta FROM {{score_listings}}) USING (p_id)
QUALIFY board_rank <= 100
