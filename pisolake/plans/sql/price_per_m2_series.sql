SELECT p_id, poblacion, series_pos, month_label, precio_m2
FROM {{price_per_m2}}
JOIN (
    SELECT p_id, row_number() OVER (ORDER BY fecha_crawl NULLS LAST, p_id) - 1 AS series_pos
    FROM propiedades
) USING (p_id)
WHERE poblacion IN ('Mataró', 'Granollers', 'Cabrera de Mar')
