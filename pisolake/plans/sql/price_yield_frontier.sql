WITH candidates AS (
    SELECT p_id, town_key, precio, metros, r_bruta
    FROM {{score_listings}}
    WHERE score_status = 'ok' AND precio >= 10000
)
SELECT * FROM candidates AS home
WHERE NOT EXISTS (
    SELECT 1 FROM candidates AS other
    WHERE other.town_key = home.town_key
        AND other.precio <= home.precio AND other.r_bruta >= home.r_bruta
        AND (other.precio < home.precio OR other.r_bruta > home.r_bruta)
)
