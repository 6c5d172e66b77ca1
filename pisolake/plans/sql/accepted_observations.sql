SELECT DISTINCT page_url, fetched_at, card_pos, crawl_id, municipio_id, p_id, nombre, fecha_crawl,
    precio::INT AS precio, metros::INT AS metros, habitaciones::INT AS habitaciones,
    planta::INT AS planta, ascensor, poblacion, url, descripcion, estatus
FROM {{checked_cards}}
WHERE reject_reason IS NULL
