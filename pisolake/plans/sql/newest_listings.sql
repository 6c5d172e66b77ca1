SELECT * FROM propiedades
QUALIFY row_number() OVER (ORDER BY fecha_crawl DESC NULLS FIRST, p_id DESC) <= 100
