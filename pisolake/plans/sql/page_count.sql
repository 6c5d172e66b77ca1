SELECT count(*) AS total_listings, ceil(count(*) / 20)::BIGINT AS total_pages
FROM propiedades
