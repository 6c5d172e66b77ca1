-- Pays the loan off month by month.
WITH RECURSIVE months AS (
    SELECT p_id, hipoteca, cuota, 0 AS paid, 0e0 AS interest, hipoteca::DOUBLE AS debt
    FROM {{score_listings}}
    WHERE hipoteca > 0 AND p_id IN (SELECT p_id FROM {{screen_listings}})
    UNION ALL
    SELECT p_id, hipoteca, cuota, paid + 1, debt * 0.025 / 12, debt + debt * 0.025 / 12 - cuota
    FROM months
    WHERE paid < 360
)
SELECT p_id, (paid + 11) // 12 AS loan_year, hipoteca,
    sum(interest) AS interest,
    sum(cuota - interest) AS principal,
    CASE WHEN max(paid) = 360 THEN 0 ELSE min(debt) END AS balance
FROM months
WHERE paid > 0
GROUP BY ALL
