WITH lives AS {{listing_lifetimes}}, steps AS (
    SELECT estatus, days_listed,
        (
            SELECT count(*) FROM lives AS other
            WHERE other.estatus = lives.estatus AND other.days_listed >= lives.days_listed
        ) AS at_risk,
        count(*) FILTER (is_delisted) AS delisted,
        count(*) FILTER (NOT is_delisted) AS still_listed
    FROM lives
    GROUP BY estatus, days_listed
)
SELECT *,
    product(1 - delisted / at_risk) OVER (PARTITION BY estatus ORDER BY days_listed) AS survival
FROM steps
