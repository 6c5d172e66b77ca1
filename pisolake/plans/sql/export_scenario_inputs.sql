WITH edited AS (
    SELECT p_id, nombre, url, s,
        coalesce(s.p_compra, precio) AS p_compra,
        coalesce(s.alquiler, homes.alquiler) AS alquiler
    FROM (
        SELECT p_id, nombre, url, precio, alquiler,
            unnest((SELECT list(scenarios) FROM scenarios)) AS s
        FROM propiedades
        JOIN {{estimate_rents}} USING (p_id)
    ) AS homes
)
SELECT p_id, s.scenario_id, nombre, url, p_compra, trunc(p_compra * 0.1e0)::BIGINT AS itp,
    coalesce(s.reforma, 6000) AS reforma,
    coalesce(s.notaria, 1000) AS notaria,
    coalesce(s.registro, 0) AS registro,
    coalesce(s.agencia, 0) AS agencia,
    coalesce(s.tasacion, 200) AS tasacion,
    coalesce(s.ibi, 450) AS ibi,
    coalesce(s.basuras, 0) AS basuras,
    coalesce(s.comunidad, 400) AS comunidad,
    coalesce(s.seguros, 400) AS seguros,
    0::BIGINT AS otros_gastos,
    alquiler,
    coalesce(s.financiado, 80) / 100 AS financiado,
    coalesce(s.plazo, 30) AS plazo,
    coalesce(s.intereses_anuales, 2.5) / 100 AS intereses_anuales
FROM edited
WHERE p_compra IS NOT NULL AND alquiler IS NOT NULL
