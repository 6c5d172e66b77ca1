SELECT *, {{town_key}} AS town_key, precio / metros AS precio_m2
FROM propiedades
WHERE precio > 0 AND metros > 0 AND poblacion IS NOT NULL
