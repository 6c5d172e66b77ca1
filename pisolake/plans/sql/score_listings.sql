WITH homes AS (SELECT * FROM propiedades)
SELECT p_id, precio, metros, town_key, itp, total_compra, total_gastos, alquiler, hipoteca,
    a_aportar, cuota, cuota_intereses, cuota_amortizacion, r_bruta, r_neta, c_flow, c_oncash, roce,
    score_status
FROM {{scored_homes}}
