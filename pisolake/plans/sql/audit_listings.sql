SELECT *, CASE
    WHEN planta > 3 AND coalesce(ascensor, 0) = 0 THEN 'walk_up'
    WHEN try_cast(p_id AS INT) IS NULL THEN 'out_of_range'
    WHEN greatest(length(nombre), length(poblacion), length(url), length(estatus)) > 255
        OR length(descripcion) > 4000 THEN 'too_long'
END AS reject_reason
FROM propiedades
WHERE reject_reason IS NOT NULL
