SELECT town_key, first_seen + age::INT AS market_date, count(*) AS listings,
    count(*) FILTER (age = 0) AS entered,
    count(*) FILTER (age = days_listed) AS last_day
FROM (SELECT *, unnest(range(days_listed + 1)) AS age FROM {{listing_lifetimes}})
GROUP BY ALL
