SELECT start_urls.id AS start_url_id, municipio_id, start_urls.spider_name, url
FROM start_urls
JOIN municipios ON municipios.id = municipio_id
