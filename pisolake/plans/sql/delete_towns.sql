SELECT 'municipios' AS table_name, id, id AS municipio_id, spider_name
FROM municipios
WHERE nombre IS NOT NULL
UNION ALL
SELECT 'start_urls', id, municipio_id, spider_name
FROM start_urls
WHERE municipio_id NOT IN (SELECT id FROM municipios WHERE nombre IS NULL)
