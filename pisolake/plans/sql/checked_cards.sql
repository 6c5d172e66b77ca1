-- Every row of cards with its cleaned values and its reject_reason.
WITH prepared AS (
    SELECT *,
        regexp_replace(coalesce(title, ''), {{outer_space_pattern}}, '', 'g') AS bare_title,
        list_transform(details, lambda detail: {'text': detail, 'slot': CASE
            WHEN contains(detail, 'm²') THEN 'area'
            WHEN contains(detail, 'hab.') THEN 'rooms'
            WHEN contains(lower(detail), 'planta') THEN 'floor'
            WHEN contains(lower(detail), 'con ascensor') THEN 'lift'
        END}) AS routed,
        trim(regexp_replace(
            replace(coalesce(description, ''), chr(10), ''), '[\s\v\x{85}\pZ]+', ' ', 'g'
        ), ' ') AS descripcion
    FROM cards
), divided AS (
    SELECT *,
        regexp_extract(bare_title, '(?s)^(.*),(.*)$', ['name', 'town']) AS at_comma,
        regexp_extract(
            bare_title, '(?is)^(|.*?[^\pL\pM\p{Nd}_])en[\s\v\x{85}\pZ]+([^\n]+)$', ['name', 'town']
        ) AS at_en,
        regexp_extract(
            bare_title, '(?is)^(|.*?[^\pL\pM\p{Nd}_])de[\s\v\x{85}\pZ]+([^\n]+)$', ['name', 'town']
        ) AS at_de,
        CASE
            WHEN contains(bare_title, ',') THEN at_comma
            WHEN at_en['town'] <> '' THEN at_en
            WHEN at_de['town'] <> '' THEN at_de
            ELSE {'name': bare_title, 'town': ''}
        END AS parts
    FROM prepared
), named AS (
    SELECT *,
        regexp_replace(parts.name, {{outer_space_pattern}}, '', 'g') AS raw_name,
        upper(raw_name[:1]) || lower(raw_name[2:]) AS cased_name,
        regexp_extract(cased_name, '(?s)en venta en (.*)', 1) AS address,
        string_split(rtrim(href, '/'), '/')[-1] AS last_segment,
        string_split(href, '/')[-2] AS second_last_segment,
        translate(price_text, '$.', '') AS bare_price,
        replace([r.text FOR r IN routed IF r.slot = 'area'][-1], 'm²', '') AS bare_area,
        replace([r.text FOR r IN routed IF r.slot = 'rooms'][-1], 'hab.', '') AS bare_rooms,
        [r.text FOR r IN routed IF r.slot = 'floor'][-1] AS floor_text,
        lower(descripcion) AS wording
    FROM divided
), cleaned AS (
    SELECT page_url, fetched_at, card_pos, crawl_id, municipio_id, href, href AS url, descripcion,
        date_trunc('second', fetched_at) AS fecha_crawl,
        try_cast(regexp_extract(last_segment, {{integer_pattern}}, 1) AS BIGINT) AS p_id,
        try_cast(regexp_extract(second_last_segment, {{integer_pattern}}, 1) AS BIGINT) AS alt_p_id,
        CASE
            WHEN contains(raw_name, 'en venta en ') AND contains(cased_name, 'en venta en ')
            THEN upper(address[:1]) || lower(address[2:])
            ELSE cased_name
        END AS nombre,
        coalesce(
            nullif(regexp_replace(parts.town, {{outer_space_pattern}}, '', 'g'), ''),
            'Ubicación no especificada'
        ) AS poblacion,
        try_cast(regexp_extract(bare_price, {{integer_pattern}}, 1) AS BIGINT) AS precio,
        try_cast(regexp_extract(bare_area, {{integer_pattern}}, 1) AS BIGINT) AS metros,
        try_cast(regexp_extract(bare_rooms, {{integer_pattern}}, 1) AS BIGINT) AS habitaciones,
        coalesce(try_cast(regexp_extract(floor_text, '[0-9]+') AS BIGINT), 0) AS planta,
        coalesce(list_contains([r.slot FOR r IN routed], 'lift'), false)::INT AS ascensor,
        CASE
            WHEN regexp_matches(wording, 'ocupado por persona|inmueble sin posesi|ocupada por')
            THEN 'Ocupado'
            WHEN contains(wording, 'subasta') THEN 'Subasta'
            WHEN contains(wording, 'arrendado a tercero') THEN 'Arrendado'
            ELSE ''
        END AS estatus
    FROM named
)
SELECT *, CASE
    WHEN p_id IS NULL THEN 'no_id'
    WHEN planta > 3 AND ascensor = 0 THEN 'walk_up'
    WHEN greatest(p_id, precio, metros, habitaciones, planta) > 2147483647
        OR least(p_id, precio, metros, habitaciones, planta) < -2147483648 THEN 'out_of_range'
    WHEN greatest(length(nombre), length(poblacion), length(url)) > 255
        OR length(descripcion) > 4000 THEN 'too_long'
END AS reject_reason
FROM cleaned
