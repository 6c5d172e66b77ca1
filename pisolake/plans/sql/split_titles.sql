SELECT page_url, fetched_at, card_pos, nombre, poblacion
FROM {{checked_cards}}
