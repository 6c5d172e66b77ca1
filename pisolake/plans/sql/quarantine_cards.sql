SELECT DISTINCT page_url, fetched_at, card_pos, crawl_id, href, p_id, reject_reason
FROM {{checked_cards}}
WHERE reject_reason IS NOT NULL
