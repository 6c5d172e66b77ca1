WITH kept AS (
    SELECT p_id, precio, {{town_key}} AS town_key, date_trunc('month', fetched_at) AS month_start
    FROM {{accepted_observations}}
    WHERE precio > 0
    QUALIFY row_number() OVER (
        PARTITION BY p_id, month_start ORDER BY fetched_at DESC, page_url DESC, card_pos DESC
    ) = 1
), links AS (
    SELECT later.town_key, strftime(later.month_start, '%Y-%m') AS month_label, count(*) AS pairs,
        geomean(later.precio / earlier.precio) AS monthly_link
    FROM kept AS later
    JOIN kept AS earlier
        ON earlier.p_id = later.p_id AND earlier.month_start + INTERVAL 1 MONTH = later.month_start
    GROUP BY ALL
)
SELECT *,
    100 * product(monthly_link) OVER (PARTITION BY town_key ORDER BY month_label) AS price_index
FROM links
