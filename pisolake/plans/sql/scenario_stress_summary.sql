SELECT scenario_id, town_key, count(*) AS listings,
    count(*) FILTER (c_flow < 0) AS losing,
    sum(greatest(-c_flow, 0))::BIGINT AS monthly_shortfall,
    median(c_flow::DOUBLE) AS median_c_flow
FROM {{score_scenarios}}
JOIN {{estimate_rents}} USING (p_id)
WHERE c_flow IS NOT NULL AND town_key IS NOT NULL
GROUP BY ALL
