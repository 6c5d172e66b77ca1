SELECT town_key,
    row_number() OVER (PARTITION BY town_key ORDER BY r_bruta DESC, p_id)::INT AS deal_rank,
    p_id, precio, metros, alquiler, a_aportar, r_bruta, r_neta, c_flow
FROM {{score_listings}}
WHERE score_status = 'ok' AND precio >= 10000
    AND p_id IN (SELECT p_id FROM {{screen_listings}} WHERE coalesce(estatus, '') = '')
QUALIFY deal_rank <= 10
