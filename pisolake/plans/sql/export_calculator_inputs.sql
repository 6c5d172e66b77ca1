SELECT p_id, nombre, url, precio::BIGINT AS p_compra, trunc(precio * 0.1e0)::BIGINT AS itp,
    6000::BIGINT AS reforma, 1000::BIGINT AS notaria, 0::BIGINT AS registro, 0::BIGINT AS agencia,
    200::BIGINT AS tasacion, 450::BIGINT AS ibi, 0::BIGINT AS basuras, 400::BIGINT AS comunidad,
    400::BIGINT AS seguros, 0::BIGINT AS otros_gastos, alquiler, 0.8e0 AS financiado,
    30::BIGINT AS plazo, 0.025e0 AS intereses_anuales
FROM propiedades
JOIN {{estimate_rents}} USING (p_id)
WHERE precio IS NOT NULL AND alquiler IS NOT NULL
