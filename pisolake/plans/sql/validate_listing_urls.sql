SELECT DISTINCT request_id, url,
    coalesce(regexp_full_match(
        url, 'https://listings\.example/inmueble/[0-9]{9}/[^\n\r\x{2028}\x{2029}]*'
    ), false) AS is_valid,
    CASE WHEN is_valid THEN string_split(url, '/')[5]::BIGINT END AS listing_id
FROM calculator_requests
WHERE http_method = 'POST'
