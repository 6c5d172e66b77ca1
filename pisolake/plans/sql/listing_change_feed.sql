WITH winners AS (
    SELECT *, fetched_at::DATE AS run_date
    FROM {{accepted_observations}}
    QUALIFY row_number() OVER (
        PARTITION BY p_id, fetched_at::DATE ORDER BY fetched_at DESC, page_url DESC, card_pos DESC
    ) = 1
),
versions AS (
    SELECT *, row_number() OVER (PARTITION BY p_id ORDER BY run_date NULLS FIRST) AS version_no
    FROM (
        SELECT * FROM propiedades
        UNION ALL BY NAME
        SELECT * FROM winners
        WHERE NOT EXISTS (
            SELECT 1 FROM propiedades
            WHERE propiedades.p_id = winners.p_id AND propiedades.fecha_crawl > winners.fecha_crawl
        )
    )
),
compared AS (
    SELECT later.*, earlier.p_id IS NULL AS is_new,
        concat_ws(
            ',',
            CASE WHEN later.nombre IS DISTINCT FROM earlier.nombre THEN 'nombre' END,
            CASE WHEN later.fecha_crawl IS DISTINCT FROM earlier.fecha_crawl THEN 'fecha_crawl' END,
            CASE WHEN later.precio IS DISTINCT FROM earlier.precio THEN 'precio' END,
            CASE WHEN later.metros IS DISTINCT FROM earlier.metros THEN 'metros' END,
            CASE
                WHEN later.habitaciones IS DISTINCT FROM earlier.habitaciones THEN 'habitaciones'
            END,
            CASE WHEN later.planta IS DISTINCT FROM earlier.planta THEN 'planta' END,
            CASE WHEN later.ascensor IS DISTINCT FROM earlier.ascensor THEN 'ascensor' END,
            CASE WHEN later.poblacion IS DISTINCT FROM earlier.poblacion THEN 'poblacion' END,
            CASE WHEN later.url IS DISTINCT FROM earlier.url THEN 'url' END,
            CASE WHEN later.descripcion IS DISTINCT FROM earlier.descripcion THEN 'descripcion' END,
            CASE WHEN later.estatus IS DISTINCT FROM earlier.estatus THEN 'estatus' END
        ) AS differing
    FROM versions AS later
    LEFT JOIN versions AS earlier
        ON earlier.p_id = later.p_id AND earlier.version_no = later.version_no - 1
    WHERE later.run_date IS NOT NULL
)
SELECT run_date, p_id,
    CASE WHEN is_new THEN 'insert' WHEN differing = 'fecha_crawl' THEN 'seen' ELSE 'update' END
        AS change_type,
    CASE WHEN is_new THEN []::VARCHAR[] ELSE string_split(differing, ',') END AS changed_columns,
    nombre, fecha_crawl, precio, metros, habitaciones, planta, ascensor, poblacion, url,
    descripcion, estatus
FROM compared
WHERE is_new OR differing <> ''
