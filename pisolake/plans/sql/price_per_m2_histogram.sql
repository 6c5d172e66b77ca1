WITH ranged AS (
    SELECT poblacion, precio_m2, min(precio_m2) OVER town AS lo, max(precio_m2) OVER town AS hi
    FROM {{price_per_m2}}
    WHERE poblacion IS NOT NULL AND precio IS NOT NULL
    WINDOW town AS (PARTITION BY poblacion)
), binned AS (
    SELECT *,
        CASE
            WHEN lo = hi THEN 1
            ELSE least(floor(30 * (precio_m2 - lo) / (hi - lo)) + 1, 30)
        END::INT AS bin
    FROM ranged
)
SELECT poblacion, bin,
    lo + (hi - lo) * (bin - 1) / 30 AS bin_from,
    lo + (hi - lo) * bin / 30 AS bin_to,
    count(*) AS listings
FROM binned
GROUP BY ALL
