SELECT page_url, fetched_at, card_pos, CASE
    WHEN contains(array_to_string(details, '|'), 'con ascensor') THEN 1
    WHEN contains(array_to_string(details, '|'), 'sin ascensor') THEN 0
    WHEN contains(description, 'con ascensor') THEN 1
    WHEN contains(description, 'sin ascensor') THEN 0
    ELSE 2
END AS lift
FROM cards
