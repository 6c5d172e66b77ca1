"""Builders for small test tables. All listings, pages and addresses are synthetic, and many are
deliberately malformed."""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from html import escape
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pisolake.sources import tables
from pisolake.sources.tables import Table

SITE_URL = "https://listings.example"
START_TIME = datetime(2025, 1, 10, 7)
# This local time doesn't exist in Madrid because of the daylight saving transition.
DST_GAP_TIMESTAMP = datetime(2025, 3, 30, 2, 30, 1, 750000)

INPUT_TABLES = (
    tables.CARDS,
    tables.RESULT_PAGES,
    tables.DETAIL_PAGES,
    tables.LISTINGS,
    tables.TOWNS,
    tables.ACTIVATIONS,
    tables.TOWN_REQUESTS,
    tables.ACTIVATION_REQUESTS,
    tables.DISCOVERED_URLS,
    tables.CALCULATOR_REQUESTS,
    tables.STATUS_CHECKS,
    tables.RENT_RATES,
    tables.SCENARIOS,
)
RATES = [
    {"town_key": key, "rent_m2": rate}
    for key, rate in [
        ("mataro", 11.2),
        ("granollers", 11.1),
        ("premiademar", 12.0),
        ("caldesdestrac", 29.0),
        ("alella", 9.5),
        ("calella", 8.25),
    ]
]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "  padded  ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "line\nfeed",
    "carriage\rreturn",
    "both\r\nends\r\n",
    "\n",
    "null",
    "NULL",
    "\\N",
    "#comment",
    "tab\tnul\0end",
    "\ufeffmark",
    "casa 🏡 Тихий\u2028\x85",
    None,
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_TOWNS = [
    *["Mataró"] * 8,
    "MATARÓ",
    "Mataro\u0301",
    "Centre, Mataró",
    "Matarróo",
    *["Granollers"] * 3,
    "Premià de Mar",
    "Premià\xa0de Mar",
    "Caldes d'Estrac",
    "Caldes d’Estrac",
    "Cabrera de Mar",
    "Balella",
    "Alel🏡a",
    "",
]
_DESCRIPTIONS = [
    "Piso  luminoso\ncon balcón",
    "Vivienda OCUPADA POR terceros, en subasta",
    "Sale a Subasta.\r\nEdificio con ascensor",
    "arrendado a tercero\xa0\u2003sin ascensor\u200b",
    "ocupada\npor nadie",
    "",
    None,
]


def make_arrow_table(table: Table, rows: Sequence[dict]) -> pa.Table:
    columns = map(str.split, table.schema.split(","))
    return pa.Table.from_pylist(
        rows, pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in columns)
    )


def write_lake(lake_path: Path, rows_by_table: Mapping[Table, Sequence[dict]]) -> str:
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])),
            lake_path / f"{table.name}.parquet",
        )
    return str(lake_path)


def read_rows(lake_path: str, table: Table) -> list[dict]:
    return pq.read_table(f"{lake_path}/{table.name}.parquet").to_pylist()


def read_distinct_fetches(lake_path: str, table: Table) -> list[dict]:
    pages = {
        (page["url"], page["fetched_at"]): page for page in read_rows(lake_path, table)
    }
    return list(pages.values())


def listing_url(p_id: object) -> str:
    return f"{SITE_URL}/inmueble/{p_id}/"


def make_listing(p_id: int, **overrides) -> dict:
    return {
        "p_id": p_id,
        "nombre": "Calle mayor, 3",
        "fecha_crawl": START_TIME,
        "precio": 100_000,
        "metros": 70,
        "habitaciones": 3,
        "planta": 2,
        "ascensor": 0,
        "poblacion": "Mataró",
        "url": listing_url(p_id),
        "descripcion": "",
        "estatus": "",
    } | overrides


def make_card(p_id: object = 1, **overrides) -> dict:
    return {
        "page_url": f"{SITE_URL}/venta/mataro/",
        "fetched_at": START_TIME,
        "card_pos": 0,
        "href": listing_url(p_id),
        "title": "Piso en venta en calle Mayor, 3, Mataró",
        "price_text": "100.000",
        "details": ["3 hab.", "70 m²", "Planta 2ª"],
        "description": "",
        "crawl_id": "first",
        "municipio_id": 1,
    } | overrides


def make_result_page(
    url: str, cards: Sequence[dict] = (), next_href: str | None = None, **overrides
) -> dict:
    def render_tag(
        name: str, css_class: str, text: str | None, attributes: str = ""
    ) -> str:
        return f'<{name} class="{css_class}"{attributes}>{escape(text or "")}</{name}>'

    parts = ["<html><body>"]
    for card in cards:
        parts += [
            '<div class="item-info-container">',
            render_tag(
                "a", "item-link", card["title"], f' href="{escape(card["href"] or "")}"'
            ),
            render_tag("span", "item-price", card["price_text"]),
            *(
                render_tag("span", "item-detail", detail)
                for detail in card["details"] or []
            ),
            render_tag("p", "ellipsis", card["description"]),
            "</div>",
        ]
    if next_href is not None:
        parts.append(
            render_tag(
                "a", "icon-arrow-right-after", "Siguiente", f' href="{next_href}"'
            )
        )
    return {
        "url": url,
        "html": "".join(parts),
        "fetched_at": START_TIME,
        "crawl_id": "first",
    } | overrides


def make_detail_page(
    url: str,
    price: str = "100.000",
    area: str = "70",
    place: str = "Centre, Mataró",
    note: str = "Anuncio actualizado el 5 de marzo",
    **overrides,
) -> dict:
    html = (
        '<span class="main-info__title-main">Piso en <em>calle</em> Mayor</span>'
        f'<span class="muted main-info__title-minor">{place}</span>'
        f'<span class="info-data-price"><span>{price}</span> €</span>'
        f'<div class="info-features"><span><span>{area}</span> m²</span><span>3 hab.</span></div>'
        f'<p class="update-note">{note}</p>'
    )
    return {"url": url, "html": html, "fetched_at": START_TIME} | overrides


def make_edge_case_tables(seed: int = 7) -> dict[Table, list[dict]]:
    """Generate the source tables with many nulls, ties, duplicates and extreme values.

    The data is skewed: one listing has over a third of the cards, and one town over a third of the listings.
    """
    rng = random.Random(seed)
    cards = _make_edge_case_cards(rng)
    towns = [
        {
            "id": 3 * i + 1,
            "nombre": rng.choice([None, "", "Mataró"]),
            "url": f"{SITE_URL}/venta/zona-{i}/",
            "spider_name": "propiedades",
            "created_at": rng.choice([None, DST_GAP_TIMESTAMP]),
        }
        for i in range(12)
    ]
    activations = [(town["id"], "propiedades") for town in towns[:9]] + [
        (1, "alquileres")
    ]
    urls = [town["url"] for town in towns[:4]] + [
        "",
        "u" * 500,
        "u" * 501,
        f"{SITE_URL}/VENTA/",
        " ",
    ]
    return {
        tables.CARDS: cards,
        tables.RESULT_PAGES: _make_edge_case_result_pages(rng, towns, cards),
        tables.DETAIL_PAGES: _make_edge_case_detail_pages(rng),
        tables.LISTINGS: _make_edge_case_listings(rng),
        tables.TOWNS: towns,
        tables.ACTIVATIONS: [
            {"id": 2 * i, "municipio_id": town_id, "spider_name": spider}
            for i, (town_id, spider) in enumerate(activations)
        ],
        tables.TOWN_REQUESTS: [
            {
                "seq": seq,
                "nombre": rng.choice(["", f"Zona {seq}", "🏡" * 255, "n" * 256]),
                "url": rng.choice(urls),
            }
            for seq in rng.sample(range(-20, 20), 40)
        ],
        tables.ACTIVATION_REQUESTS: [
            {
                "municipio_id": rng.choice([1, 2, 4, 34, -1]),
                "spider_name": rng.choice(
                    [None, "", "propiedades", "s" * 100, "s" * 101]
                ),
            }
            for _ in range(60)
        ],
        tables.DISCOVERED_URLS: [{"url": rng.choice([*urls, None])} for _ in range(40)],
        tables.CALCULATOR_REQUESTS: _make_edge_case_requests(rng),
        tables.RENT_RATES: RATES,
        tables.SCENARIOS: [
            {"scenario_id": "defaults"},
            {"scenario_id": "interest free", "intereses_anuales": 0.0, "plazo": 20},
            {"scenario_id": "no term", "plazo": 0},
            {"scenario_id": "no loan", "financiado": 0.0, "alquiler": 0},
            {"scenario_id": "no cash", "p_compra": 72_000, "financiado": 120.0},
            {
                "scenario_id": "dear",
                "reforma": 30_000,
                "ibi": 777,
                "intereses_anuales": 5.4,
            },
            {"scenario_id": "endless", "plazo": 10**6},
            {"scenario_id": "not a number", "financiado": float("nan")},
        ],
    }


def _random_timestamp(rng: random.Random) -> datetime:
    day_offset = timedelta(days=rng.choice([0, 1, 7, 25, 26, 55, 120, 121]))
    time_offset = timedelta(
        seconds=rng.choice([0, 0.25, 0.5, 59, 60, 3600, 61199.999999])
    )
    return (
        DST_GAP_TIMESTAMP
        if rng.random() < 0.03
        else START_TIME + day_offset + time_offset
    )


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _make_edge_case_cards(rng: random.Random) -> list[dict]:
    def fuzz(default: object, *edge_cases: object) -> object:
        return default if rng.random() < 0.9 else rng.choice(edge_cases)

    cards = []
    for position in range(4000):
        p_id = (
            100_000_001
            if rng.random() < 0.4
            else 100_000_000 + rng.randrange(2, 700, 2)
        )
        town_id = rng.choice([1, 1, 4, 7, 10])
        town_name = rng.choice(_TOWNS)
        fetched_at = _random_timestamp(rng)
        price = f"{rng.choice([60, 60, 60, 85, 119, 150])}.000"
        details = [
            fuzz("3 hab.", "1 hab.", "dos hab.", "2 hab. 50 m²", "3 HAB.", None),
            fuzz(
                f"{rng.choice([45, 70, 90])} m²",
                "0 m²",
                "1.200 m²",
                "\n85\xa0m²\n",
                "-5 m²",
            ),
            fuzz(
                "Planta 2ª",
                "PLANTA 4ª",
                "Planta -1",
                "Planta 5ª con ascensor",
                "Entreplanta",
            ),
            fuzz(
                "Garaje", " CON ASCENSOR", "sin ascensor", "planta " + "9" * 20, "x m²"
            ),
        ]
        cards.append(
            make_card(
                page_url=f"{SITE_URL}/venta/{town_id}/{rng.choice(['', 'ñ', '🏡', 'ｚ'])}",
                fetched_at=fetched_at,
                card_pos=position,
                href=fuzz(
                    listing_url(p_id),
                    *(
                        listing_url(edge_case_id)
                        for edge_case_id in (2**31 - 1, 2**31, "9" * 25, " +07 ", "1e3")
                    ),
                    listing_url(p_id) + "?x=1",
                    listing_url(p_id)[:-1],
                    f"{SITE_URL}/{'x' * 250}/{p_id}//",
                    "",
                    None,
                ),
                title=fuzz(
                    f"Piso en venta en calle MAYOR, 3, {town_name}",
                    f"Piso en venta en {town_name}",
                    f" ático EN\xa0{town_name}\n",
                    f"Casa en la\nplaya de {town_name}",
                    "en venta en Centro, Mataró",
                    "Piso En Venta En Centro,",
                    "Buen estudio",
                    "🏡" * 255 + ", Mataró",
                    "n" * 256,
                    None,
                ),
                price_text=fuzz(
                    price,
                    "A consultar",
                    "$1.250.000",
                    "95.000 €",
                    "0",
                    "-1",
                    "3.000.000.000",
                    None,
                ),
                details=fuzz(details, [], None, details[::-1]),
                description=fuzz(
                    fuzz("Con vistas", *_DESCRIPTIONS),
                    *_DESCRIPTIONS,
                    "é" * 4001,
                    "é  " * 2000,
                ),
                crawl_id=f"{fetched_at:%Y-%m-%d}",
                municipio_id=town_id,
            )
        )
    return _add_duplicates(rng, cards)


def _make_edge_case_listings(rng: random.Random) -> list[dict]:
    def fuzz(default: object, *edge_cases: object) -> object:
        return default if rng.random() < 0.85 else rng.choice(edge_cases)

    return [
        make_listing(
            100_000_000 + id_offset,
            nombre=fuzz(rng.choice(["Piso", "Calle sol"]), *EDGE_CASE_TEXTS),
            fecha_crawl=fuzz(
                _random_timestamp(rng).replace(microsecond=0), None, DST_GAP_TIMESTAMP
            ),
            precio=fuzz(
                rng.randrange(60_000, 130_000, 1_500), None, 0, -6545, 1, 2**31 - 1
            ),
            metros=fuzz(rng.randrange(44, 72), None, 0, -1, 1, 4095, 4200, 2**31 - 1),
            habitaciones=fuzz(rng.choice([2, 3]), None, 0, -2, 2**31 - 1),
            planta=fuzz(1, None, 0, 7),
            ascensor=rng.choice([0, 1, 2, None]),
            poblacion=rng.choice([*_TOWNS, None]),
            descripcion=fuzz("Con vistas", "🏡" * 4000, *EDGE_CASE_TEXTS),
            estatus=rng.choice(["", "", "", None, "Ocupado", "Subasta", "ocupado"]),
        )
        for id_offset in rng.sample(range(1, 1000), 700)
    ]


def _make_edge_case_result_pages(
    rng: random.Random, towns: list[dict], cards: list[dict]
) -> list[dict]:
    pages = []
    for crawl_index in range(2):
        for town in towns:
            page_count = 19 if town is towns[0] else rng.choice([0, 1, 3, 4])
            for page_index in [
                *range(page_count),
                *rng.sample(range(page_count), page_count // 3),
            ]:
                edge_case_hrefs = [
                    "./",
                    "",
                    f"../zona-0/pagina-{page_index + 6}.htm",
                    "https://M.Listings.example/venta/",
                    "https://mislistings.example/venta/",
                    "ftp://listings.example/",
                    "http://[broken/",
                ]
                next_href = f"pagina-{page_index + 1}.htm"
                pages.append(
                    make_result_page(
                        town["url"]
                        + (f"pagina-{page_index}.htm" if page_index else ""),
                        rng.sample(cards, rng.randrange(6)),
                        (
                            next_href
                            if town is towns[0]
                            else rng.choice([next_href] * 9 + edge_case_hrefs)
                        ),
                        fetched_at=START_TIME
                        + timedelta(days=25 * crawl_index, seconds=len(pages) / 4),
                        crawl_id=f"run {crawl_index}",
                    )
                )
    pages.append(
        make_result_page(
            towns[1]["url"], html=None, fetched_at=DST_GAP_TIMESTAMP, crawl_id="blocked"
        )
    )
    return _add_duplicates(rng, pages)


def _random_request_url(rng: random.Random) -> str:
    url = listing_url(100_000_000 + rng.choice([1, 1, 1, 2, 4, 6, 7]))
    edge_case_urls = [
        url + "?x=1",
        url + "\n",
        url + "\u2028",
        url[:-1],
        url.upper(),
        listing_url(12),
        "",
    ]
    return rng.choice([url] * 12 + edge_case_urls)


def _make_edge_case_detail_pages(rng: random.Random) -> list[dict]:
    fetches = sorted(
        {(_random_request_url(rng), _random_timestamp(rng)) for _ in range(90)}
    )
    pages = [
        make_detail_page(
            url,
            price=rng.choice(
                ["60.000", "85.000", "€ 85.000", "A consultar", "9&nbsp;", "9" * 20]
            ),
            area=rng.choice(["45", "\n70", "1.200", "3000000000", ""]),
            place=rng.choice(_TOWNS),
            note=rng.choice(
                [
                    "\n Anuncio actualizado el 05 DE\xa0Marzo ",
                    "31 de diciembre",
                    "29 de febrero",
                    "0 de mayo",
                    "5 de setiembre",
                    "anuncio actualizado el 5 de marzo",
                    "5 de marzo de 2024",
                    "",
                ]
            ),
            fetched_at=fetched_at,
            **rng.choice([{}] * 8 + [{"html": None}, {"html": "<p>Acceso denegado"}]),
        )
        for url, fetched_at in fetches
    ]
    return _add_duplicates(rng, pages)


def _make_edge_case_requests(rng: random.Random) -> list[dict]:
    requests = [
        {
            "request_id": request_id,
            "requested_at": _random_timestamp(rng),
            "http_method": rng.choice(["GET", "POST", "POST", "POST", "get"]),
            "p_id": rng.choice([None, 100_000_001, 100_000_000 + rng.randrange(60)]),
            "url": _random_request_url(rng) if request_id % 30 else None,
        }
        for request_id in range(7000)
    ]
    return _add_duplicates(rng, requests)
