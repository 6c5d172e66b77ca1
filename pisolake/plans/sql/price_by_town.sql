SELECT poblacion, count(*) AS listings, count(precio) AS priced, sum(precio)::BIGINT AS total_price
FROM propiedades
GROUP BY ALL
