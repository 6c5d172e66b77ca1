WITH homes AS (SELECT * FROM {{priced_homes}} WHERE habitaciones IS NOT NULL)
SELECT home.p_id, home.town_key,
    count(other.p_id) AS comparables,
    avg(other.precio_m2) AS comparable_m2,
    comparable_m2 * home.metros AS estimated_value,
    home.precio / estimated_value AS price_ratio
FROM homes AS home
LEFT JOIN homes AS other
    ON other.town_key = home.town_key AND other.habitaciones = home.habitaciones
    AND other.p_id <> home.p_id AND 10 * abs(other.metros::BIGINT - home.metros) <= home.metros
GROUP BY home.p_id, home.town_key, home.metros, home.precio
