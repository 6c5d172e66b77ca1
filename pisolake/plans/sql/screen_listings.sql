SELECT p_id, {{town_key}} AS town_key, nombre, poblacion, precio, metros, habitaciones, planta,
    estatus, url
FROM propiedades
WHERE {{meets_criteria}}
