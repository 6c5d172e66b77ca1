SELECT p_id, nombre, fecha_crawl, precio, metros, habitaciones, planta, ascensor, poblacion, url,
    descripcion, estatus
FROM propiedades
