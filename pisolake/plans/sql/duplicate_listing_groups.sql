WITH RECURSIVE homes AS (SELECT * FROM {{priced_homes}} WHERE nombre <> ''), matches AS (
    SELECT a.p_id, b.p_id AS other
    FROM homes AS a
    JOIN homes AS b USING (town_key, nombre, planta, habitaciones)
    WHERE abs(a.metros - b.metros) <= 2
        AND 20 * abs(a.precio::BIGINT - b.precio) <= least(a.precio, b.precio)
), chains AS (
    SELECT * FROM matches
    UNION
    SELECT chains.p_id, matches.other FROM chains JOIN matches ON matches.p_id = chains.other
)
SELECT p_id, min(other) AS group_id, count(*) AS group_size
FROM chains
GROUP BY p_id
HAVING count(*) > 1
