WITH homes AS {{priced_homes}}, quartiles AS (
    SELECT town_key,
        list(precio_m2 ORDER BY precio_m2)[(count(*) + 3) // 4] AS q1,
        list(precio_m2 ORDER BY precio_m2)[(3 * count(*) + 3) // 4] AS q3
    FROM homes
    GROUP BY town_key
    HAVING count(*) >= 8
)
SELECT p_id, town_key, precio_m2, q1, q3,
    CASE WHEN precio_m2 < q1 THEN 'low' ELSE 'high' END AS side
FROM homes
JOIN quartiles USING (town_key)
WHERE precio_m2 NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
