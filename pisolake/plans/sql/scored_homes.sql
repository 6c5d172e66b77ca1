-- The rows of an enclosing table expression named homes, scored with the default assumptions.
SELECT *,
    trunc(precio * 0.1e0)::BIGINT AS itp,
    precio + itp + 7200 AS total_compra,
    1250::BIGINT AS total_gastos,
    trunc(metros * rent_m2)::BIGINT AS alquiler,
    trunc(0.8e0 * precio)::BIGINT AS hipoteca,
    total_compra - hipoteca AS a_aportar,
    0.025e0 / 12 AS r,
    pow(1 + r, 360) AS g,
    hipoteca * g / ((g - 1) / r) AS cuota,
    (cuota * 360 - hipoteca) / 360 AS cuota_intereses,
    cuota - cuota_intereses AS cuota_amortizacion,
    alquiler * 12 / nullif(total_compra, 0) AS r_bruta,
    (alquiler * 12 - total_gastos - cuota_intereses * 12) / nullif(total_compra, 0) AS r_neta,
    alquiler - cuota - total_gastos / 12 AS c_flow,
    c_flow * 12 / nullif(a_aportar, 0) AS c_oncash,
    12 * (c_flow + cuota_amortizacion) / nullif(a_aportar, 0) AS roce,
    CASE
        WHEN precio IS NULL THEN 'no_price'
        WHEN metros IS NULL THEN 'no_area'
        WHEN rent_m2 IS NULL THEN 'no_rate'
        ELSE 'ok'
    END AS score_status
FROM (SELECT *, {{town_key}} AS town_key FROM homes)
LEFT JOIN rent_rates USING (town_key)
