WITH homes AS {{accepted_observations}}
SELECT p_id, fetched_at, town_key, precio, metros, r_bruta, c_flow
FROM {{scored_homes}}
WHERE {{meets_criteria}} AND c_flow > 0 AND p_id NOT IN (SELECT p_id FROM propiedades)
QUALIFY row_number() OVER (PARTITION BY p_id ORDER BY fetched_at, page_url, card_pos) = 1
