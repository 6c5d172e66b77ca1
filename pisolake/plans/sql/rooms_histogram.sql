SELECT habitaciones, count(*) AS listings, count(*) / sum(count(*)) OVER () AS share
FROM propiedades
WHERE habitaciones IS NOT NULL
GROUP BY habitaciones
