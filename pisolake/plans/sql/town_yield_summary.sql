SELECT town_key, count(*) AS listings,
    count(*) FILTER (counts) AS scored,
    median(r_bruta) FILTER (counts) AS median_r_bruta,
    median(r_neta) FILTER (counts) AS median_r_neta,
    avg((c_flow > 0)::INT) FILTER (counts) AS positive_share
FROM (SELECT *, score_status = 'ok' AND precio > 0 AND metros > 0 AS counts FROM {{score_listings}})
WHERE town_key IS NOT NULL
GROUP BY ALL
