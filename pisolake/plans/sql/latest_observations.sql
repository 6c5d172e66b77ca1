SELECT *
FROM {{accepted_observations}}
QUALIFY row_number() OVER (
    PARTITION BY p_id ORDER BY fetched_at DESC, page_url DESC, card_pos DESC
) = 1
