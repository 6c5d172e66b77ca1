WITH visits AS (
    SELECT municipio_id, fetched_at::DATE AS visit_date, list(DISTINCT p_id) AS shown
    FROM {{accepted_observations}}
    GROUP BY ALL
), compared AS (
    SELECT *, lag(visit_date) OVER earlier AS previous_date,
        coalesce(lag(shown) OVER earlier, []) AS shown_before,
        len(list_intersect(shown, shown_before)) AS stayed
    FROM visits
    WINDOW earlier AS (PARTITION BY municipio_id ORDER BY visit_date)
)
SELECT municipio_id, visit_date, previous_date, len(shown) AS listings,
    len(shown) - stayed AS arrived, stayed, len(shown_before) - stayed AS departed
FROM compared
