"""Example-based tests for the cleansing rules. All advert text is synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from pisolake.functions.adverts import display_name
from pisolake.functions.towns import town_key
from pisolake.operators import cleansing
from pisolake.sources import tables
from tests.samples import (
    DST_GAP_TIMESTAMP,
    SITE_URL,
    make_arrow_table,
    make_card,
    listing_url,
)

UNKNOWN_LOCATION = "Ubicación no especificada"

# Each entry is (input column, output columns, [(input value, expected output values), ...]).
EXAMPLES = {
    "ids": (
        "href",
        ["p_id", "alt_p_id", "reject_reason"],
        [
            (listing_url(12), (12, 12, None)),
            (f"{SITE_URL}/inmueble/12", (12, None, None)),
            (f"{SITE_URL}/inmueble/12/?x=1", (None, 12, "no_id")),
            (f"{SITE_URL}/obra-nueva/promo/", (None, None, "no_id")),
            (listing_url(2**31 - 1), (2**31 - 1, 2**31 - 1, None)),
            (listing_url(2**31), (2**31, 2**31, "out_of_range")),
            (listing_url(2**63), (None, None, "no_id")),
            ("12", (12, None, None)),
            (None, (None, None, "no_id")),
        ],
    ),
    "titles": (
        "title",
        ["nombre", "poblacion"],
        [
            ("Piso en venta en calle MAYOR, 3, Mataró", ("Calle mayor, 3", "Mataró")),
            ("Piso En Venta En Centro,", ("Piso en venta en centro", UNKNOWN_LOCATION)),
            ("en venta en Centro, Alella", ("En venta en centro", "Alella")),
            ("Piso en venta en Mataró", ("Piso", "venta en Mataró")),
            ("\xa0ático DÚPLEX EN Premià de Mar\n", ("Ático dúplex", "Premià de Mar")),
            ("Ático Premià de Mar", ("Ático premià", "Mar")),
            ("Casa en la\nplaya en Alella", ("Casa en la\nplaya", "Alella")),
            ("Buen estudio", ("Buen estudio", UNKNOWN_LOCATION)),
            ("Cañen Alella", ("Cañen alella", UNKNOWN_LOCATION)),
            (None, ("", UNKNOWN_LOCATION)),
        ],
    ),
    "prices": (
        "price_text",
        ["precio", "reject_reason"],
        [
            ("$1.250.000", (1_250_000, None)),
            ("\n +99.5\xa0", (995, None)),
            ("-1", (-1, None)),
            ("3.000.000.000", (None, "out_of_range")),
            *(
                (text, (None, None))
                for text in ("95.000 €", "95,000", "1e3", "١٢", "", None)
            ),
        ],
    ),
    "details": (
        "details",
        ["metros", "habitaciones", "planta", "ascensor", "lift", "reject_reason"],
        [
            (["60 m²", "\n70\xa0m²", "3 hab."], (70, 3, 0, 0, 2, None)),
            (["60 m²", "1.200 m²", "tres hab."], (None, None, 0, 0, 2, None)),
            (["2 hab. 50 m²", "3 HAB."], (None, None, 0, 0, 2, None)),
            (["Planta 5ª con ascensor"], (None, None, 5, 0, 1, "walk_up")),
            (["PLANTA 5ª", None, "CON ASCENSOR"], (None, None, 5, 1, 2, None)),
            (["Planta 3ª", "sin ascensor"], (None, None, 3, 0, 0, None)),
            (["Planta -1"], (None, None, 1, 0, 2, None)),
            (["Planta 9ª", "Entreplanta"], (None, None, 0, 0, 2, None)),
            (None, (None, None, 0, 0, 2, None)),
        ],
    ),
    "descriptions": (
        "description",
        ["descripcion", "estatus", "reject_reason"],
        [
            ("  a \t b\xa0c\u200b ", ("a b c\u200b", "", None)),
            ("luz\nsol\r\nmar", ("luzsol mar", "", None)),
            (
                "Subasta, OCUPADA POR otros",
                ("Subasta, OCUPADA POR otros", "Ocupado", None),
            ),
            ("desocupada por obras", ("desocupada por obras", "Ocupado", None)),
            (
                "arrendado a tercero, subasta",
                ("arrendado a tercero, subasta", "Subasta", None),
            ),
            ("Arrendado  a terceros", ("Arrendado a terceros", "Arrendado", None)),
            ("ocupada\npor otros", ("ocupadapor otros", "", None)),
            ("🏡" * 4000 + "  \n", ("🏡" * 4000, "", None)),
            ("x" * 4001 + "subasta", ("x" * 4001 + "subasta", "Subasta", "too_long")),
            (None, ("", "", None)),
        ],
    ),
    "times": (
        "fetched_at",
        ["fecha_crawl"],
        [(DST_GAP_TIMESTAMP, (DST_GAP_TIMESTAMP.replace(microsecond=0),))],
    ),
}


@pytest.mark.parametrize(
    ("raw", "cleaned", "examples"), EXAMPLES.values(), ids=EXAMPLES
)
def test_cleansing_rules(spark, raw, cleaned, examples):
    rows = [
        make_card(card_pos=index, **{raw: value})
        for index, (value, _) in enumerate(examples)
    ]
    cards_df = spark.createDataFrame(
        make_arrow_table(tables.CARDS, rows), tables.CARDS.schema
    )
    validated_df = cleansing.check_cards(cleansing.infer_lifts(cards_df)).orderBy(
        "card_pos"
    )
    assert validated_df.select(cleaned).collect() == [
        expected for _, expected in examples
    ]


def test_card_verdicts_match_full_validation_at_boundary_values(spark):
    cases = [
        ({"title": None, "price_text": None, "description": None}, None),
        ({"title": "", "price_text": "", "description": ""}, None),
        ({"title": "x" * 255}, None),
        ({"title": "x" * 256}, "too_long"),
        ({"title": "ß" + "x" * 254}, "too_long"),
        ({"title": "," + "ñ" * 255}, None),
        ({"title": "," + "x" * 256}, "too_long"),
        ({"price_text": "2147483647"}, None),
        ({"price_text": "2147483648"}, "out_of_range"),
        ({"price_text": "-2.147.483.649"}, "out_of_range"),
        ({"description": "x" * 4000}, None),
        ({"description": "x" * 4001}, "too_long"),
        ({"details": ["2147483648 m²"]}, "out_of_range"),
        ({"details": ["Planta 4ª"]}, "walk_up"),
        ({"details": None}, None),
        ({"href": None}, "no_id"),
    ]
    rows = [
        make_card(card_pos=index, **overrides)
        for index, (overrides, _) in enumerate(cases)
    ]
    cards_df = spark.createDataFrame(
        make_arrow_table(tables.CARDS, rows * 2), tables.CARDS.schema
    )
    expected = sorted([(index, reason) for index, (_, reason) in enumerate(cases)] * 2)
    for validate in (cleansing.check_cards, cleansing.card_verdicts):
        assert (
            sorted(validate(cards_df).select("card_pos", "reject_reason").collect())
            == expected
        )


def test_town_key_normalization(spark):
    expected = {
        "Centre, Mataró": "mataro",
        "Centre,Mataro\u0301": "centre,mataro",
        "PREMIÁ de Mar": "premiademar",
        "Premià\xa0de Mar": "premia demar",
        "Caldes d'Estrac": "caldesdestrac",
        "Caldes d’Estrac": "caldesd'estrac",
        "São 🏡": "são🏡",
        "": "",
        None: None,
    }
    towns_df = spark.createDataFrame([(town,) for town in expected], "town string")
    assert dict(towns_df.select("town", town_key(col("town"))).collect()) == expected


def test_null_name_gets_placeholder(spark):
    name = display_name(lit(None).cast("string"))
    assert spark.range(1).select(name).first()[0] == "Propiedad sin título"


def test_is_walk_up_treats_null_as_zero_and_unknown_lift_as_present(spark):
    rows = [(4, 0), (4, None), (3, 0), (4, 1), (4, 2), (None, 0)]
    walk_ups_df = spark.createDataFrame(rows, "floor int, lift int").filter(
        cleansing.is_walk_up(col("floor"), col("lift"))
    )
    assert walk_ups_df.collect() == rows[:2]
