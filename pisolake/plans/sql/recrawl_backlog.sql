WITH visits AS {{market_turnover}}, revisits AS (
    SELECT municipio_id, sum(arrived + departed) AS changes,
        sum((stayed + departed) * (visit_date - previous_date)) AS exposure
    FROM visits
    WHERE previous_date IS NOT NULL
    GROUP BY ALL
), overall AS (
    SELECT sum(changes) / sum(exposure) AS rate FROM revisits
), searches AS (
    SELECT municipio_id, count(*) OVER (PARTITION BY municipio_id) AS visits,
        visit_date AS last_visit, listings,
        (max(visit_date) OVER () - visit_date)::INT AS idle_days,
        listings * (coalesce(changes, 0) + 100 * (SELECT rate FROM overall))
            / (coalesce(exposure, 0) + 100) AS changes_per_day
    FROM visits
    LEFT JOIN revisits USING (municipio_id)
    QUALIFY visit_date = max(visit_date) OVER (PARTITION BY municipio_id)
)
SELECT *, changes_per_day * idle_days AS expected_changes FROM searches
