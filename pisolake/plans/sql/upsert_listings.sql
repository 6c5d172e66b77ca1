SELECT p_id, nombre, fecha_crawl, precio, metros, habitaciones, planta, ascensor, poblacion, url,
    descripcion, estatus
FROM (
    SELECT *, 0 AS is_incoming FROM propiedades
    UNION ALL BY NAME
    SELECT *, 1 AS is_incoming FROM {{latest_observations}}
)
QUALIFY row_number() OVER (
    PARTITION BY p_id ORDER BY fecha_crawl DESC NULLS LAST, is_incoming DESC
) = 1
