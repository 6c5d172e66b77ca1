SELECT p_id, poblacion, strftime(fecha_crawl, '%Y-%m') AS month_label, precio, metros,
    precio / metros AS precio_m2
FROM propiedades
WHERE metros > 0
