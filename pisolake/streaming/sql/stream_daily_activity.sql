SELECT municipio_id, fetched_at::DATE AS fetch_date,
    count(DISTINCT (page_url, fetched_at)) AS fetches,
    count(*) AS cards,
    count(*) - count(reject_reason) AS accepted,
    count(reject_reason) AS refused
FROM (SELECT DISTINCT * FROM {{checked_cards}})
GROUP BY ALL
