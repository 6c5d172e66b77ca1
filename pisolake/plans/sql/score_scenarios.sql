WITH inputs AS (
    SELECT p_id, s.scenario_id,
        coalesce(s.p_compra, precio) AS p_compra,
        coalesce(s.alquiler, homes.alquiler) AS alquiler,
        coalesce(s.reforma, 6000) + coalesce(s.notaria, 1000) + coalesce(s.registro, 0)
            + coalesce(s.agencia, 0) + coalesce(s.tasacion, 200) AS one_off,
        coalesce(s.ibi, 450) + coalesce(s.basuras, 0) + coalesce(s.comunidad, 400)
            + coalesce(s.seguros, 400) AS total_gastos,
        coalesce(s.financiado, 80) AS financiado,
        coalesce(s.intereses_anuales, 2.5) / 12 / 100 AS r,
        nullif(coalesce(s.plazo, 30) * 12, 0) AS n
    FROM (
        SELECT p_id, precio, alquiler, unnest((SELECT list(scenarios) FROM scenarios)) AS s
        FROM {{score_listings}}
    ) AS homes
), amounts AS (
    SELECT *,
        p_compra + trunc(p_compra * 0.1e0)::BIGINT + one_off AS total_compra,
        try_cast(trunc(financiado / 100 * p_compra) AS BIGINT) AS hipoteca,
        total_compra - hipoteca AS a_aportar,
        pow(1 + r, n) AS g,
        try_cast(trunc(
            CASE WHEN r = 0 THEN hipoteca / n ELSE hipoteca * (g * r / nullif(g - 1, 0)) END
        ) AS BIGINT) AS cuota,
        trunc((cuota * n - hipoteca) / n)::BIGINT AS cuota_intereses,
        cuota - cuota_intereses AS cuota_amortizacion,
        trunc(alquiler - cuota - total_gastos / 12)::BIGINT AS c_flow
    FROM inputs
)
SELECT p_id, scenario_id, p_compra, alquiler, total_compra, total_gastos, hipoteca, a_aportar,
    cuota, cuota_intereses, cuota_amortizacion, c_flow,
    round(alquiler * 12 / nullif(total_compra, 0) * 100 * 10)::BIGINT / 10 AS r_bruta,
    round(
        (alquiler * 12 - total_gastos - cuota_intereses * 12) / nullif(total_compra, 0) * 100 * 10
    )::BIGINT / 10 AS r_neta,
    round(c_flow * 12 / nullif(a_aportar, 0) * 100 * 10)::BIGINT / 10 AS c_oncash,
    round(12 * (c_flow + cuota_amortizacion) / nullif(a_aportar, 0) * 100 * 10)::BIGINT / 10 AS roce
FROM amounts
