SELECT page_url, fetched_at, card_pos, descripcion, estatus
FROM {{checked_cards}}
