WITH medians AS (
    SELECT town_key, coalesce(estatus, '') AS estatus, count(*) AS listings,
        median(precio_m2) AS median_m2
    FROM {{priced_homes}}
    GROUP BY 1, 2
)
SELECT taken.*, coalesce(vacant.listings, 0) AS free_listings, vacant.median_m2 AS free_median_m2,
    taken.median_m2 / vacant.median_m2 AS price_ratio
FROM medians AS taken
LEFT JOIN medians AS vacant ON vacant.town_key = taken.town_key AND vacant.estatus = ''
WHERE taken.estatus <> ''
