SELECT {{town_key}} AS town_key, requested_at::DATE - days_back::INT AS window_start,
    count(DISTINCT request_id) AS requests, count(DISTINCT p_id) AS listings
FROM (SELECT *, unnest(range(7)) AS days_back FROM calculator_requests WHERE http_method = 'GET')
JOIN propiedades USING (p_id)
WHERE poblacion IS NOT NULL
GROUP BY ALL
