SELECT id AS municipio_id, url,
    count(DISTINCT crawl_id) AS runs_fetched,
    (SELECT count(DISTINCT crawl_id) FROM result_pages) - runs_fetched AS runs_missed,
    max(fetched_at) AS last_fetched_at
FROM municipios
LEFT JOIN result_pages USING (url)
WHERE id IN (SELECT municipio_id FROM start_urls)
GROUP BY id, url
