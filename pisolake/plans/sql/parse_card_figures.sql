SELECT page_url, fetched_at, card_pos, precio, metros, habitaciones, planta, ascensor
FROM {{checked_cards}}
