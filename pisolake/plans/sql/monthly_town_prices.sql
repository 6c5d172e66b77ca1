WITH kept AS (
    SELECT {{town_key}} AS town_key, date_trunc('month', fetched_at) AS month_start,
        precio / metros AS precio_m2
    FROM {{accepted_observations}}
    WHERE precio > 0 AND metros > 0
    QUALIFY row_number() OVER (
        PARTITION BY p_id, month_start ORDER BY fetched_at DESC, page_url DESC, card_pos DESC
    ) = 1
), months AS (
    SELECT town_key, month_start, count(*) AS listings, avg(precio_m2) AS mean_m2,
        median(precio_m2) AS median_m2
    FROM kept
    GROUP BY ALL
)
SELECT later.town_key, strftime(later.month_start, '%Y-%m') AS month_label, later.listings,
    later.mean_m2, later.median_m2, later.median_m2 / earlier.median_m2 AS ratio_to_previous
FROM months AS later
LEFT JOIN months AS earlier
    ON earlier.town_key = later.town_key
    AND earlier.month_start + INTERVAL 1 MONTH = later.month_start
