SELECT (3 - grouping(town_key) - grouping(month_label) - grouping(habitaciones))::INT AS depth,
    town_key, month_label, habitaciones,
    count(*) AS listings,
    count(*) FILTER (is_priced) AS priced,
    avg(precio) FILTER (is_priced) AS mean_price,
    sum(precio) FILTER (is_priced) / sum(metros) FILTER (is_priced) AS price_m2
FROM (
    SELECT *, {{town_key}} AS town_key, strftime(fecha_crawl, '%Y-%m') AS month_label,
        precio > 0 AND metros > 0 AS is_priced
    FROM propiedades
)
GROUP BY ROLLUP (town_key, month_label, habitaciones)
HAVING count(*) > 0
