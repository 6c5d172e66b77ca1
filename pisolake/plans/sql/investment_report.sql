SELECT p_id, nombre, url, alquiler, hipoteca, a_aportar, 2.5e0 AS interest_pct,
    trunc(cuota)::BIGINT AS cuota,
    trunc(cuota_intereses)::BIGINT AS cuota_intereses,
    hipoteca // 360 AS cuota_amortizacion,
    round_even(c_flow, 0)::BIGINT AS c_flow,
    round_even(r_bruta * 100 * 10, 0)::BIGINT / 10 AS r_bruta_pct,
    round_even(r_neta * 100 * 10, 0)::BIGINT / 10 AS r_neta_pct,
    round_even(c_oncash * 100 * 10, 0)::BIGINT / 10 AS c_oncash_pct,
    round_even(roce * 100 * 10, 0)::BIGINT / 10 AS roce_pct
FROM {{score_listings}}
JOIN propiedades USING (p_id)
WHERE score_status = 'ok'
