SELECT p_id, nombre, precio, metros, poblacion, url
FROM propiedades
WHERE p_id IN (SELECT p_id FROM calculator_requests WHERE http_method = 'GET')
