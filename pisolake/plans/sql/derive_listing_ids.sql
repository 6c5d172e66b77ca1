SELECT page_url, fetched_at, card_pos, url, p_id, alt_p_id
FROM {{checked_cards}}
