SELECT p_id, town_key, rent_m2, trunc(metros * rent_m2)::BIGINT AS alquiler
FROM (SELECT *, {{town_key}} AS town_key FROM propiedades)
LEFT JOIN rent_rates USING (town_key)
