-- Tries every price within ten euros of the unrounded solution.
SELECT p_id, precio, alquiler,
    list_max([
        price FOR price IN range(solution - 10, solution + 10)
        IF price >= 0 AND alquiler - trunc(0.8e0 * price) * g / ((g - 1) / r) - 1250 / 12 >= 0
    ]) AS max_price,
    max_price - precio AS headroom
FROM (
    SELECT *, 0.025e0 / 12 AS r, pow(1 + r, 360) AS g,
        ((alquiler - 1250 / 12) * (g - 1) / (g * r) / 0.8)::BIGINT AS solution
    FROM {{score_listings}}
    WHERE alquiler IS NOT NULL
)
