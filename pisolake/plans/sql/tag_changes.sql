SELECT p_id,
    CASE WHEN known.p_id IS NULL THEN 'insert' ELSE 'update' END AS change_type,
    seen.fecha_crawl, seen.precio, known.precio AS stored_precio,
    coalesce(known.fecha_crawl > seen.fecha_crawl, false) AS is_stale,
    count(*) OVER (PARTITION BY p_id) AS observations
FROM {{accepted_observations}} AS seen
LEFT JOIN propiedades AS known USING (p_id)
QUALIFY row_number() OVER (
    PARTITION BY p_id ORDER BY fetched_at DESC, page_url DESC, card_pos DESC
) = 1
