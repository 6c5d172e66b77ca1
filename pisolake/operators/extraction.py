"""Extract raw cards, next-page links and listing details from fetched pages, without a shuffle."""

from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    posexplode,
    posexplode_outer,
    udf,
    year,
)

from pisolake.functions.adverts import AREA_MARKER
from pisolake.functions.dates import parse_update_date
from pisolake.functions.text import remove_substrings, strip, to_integer
from pisolake.functions.towns import town_key
from pisolake.operators import markup

# Serialize `markup` by value with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(markup)

_RESULT_PAGE_SCHEMA = (
    "cards array<struct<href string, title string, price_text string, details array<string>, "
    "description string>>, next_url string"
)
_DETAIL_PAGE_SCHEMA = (
    "title string, place string, price_text string, area_text string, note string"
)


def parse_result_pages(pages: DataFrame) -> DataFrame:
    """Return one row per fetch, replacing the HTML with the parsed `cards` and `next_url`."""
    fetches = pages.select("url", "fetched_at", "crawl_id", "html")
    return _parse_html(fetches, markup.read_result_page, _RESULT_PAGE_SCHEMA)


def extract_next_links(pages: DataFrame) -> DataFrame:
    """Extract only each page's `next_url`, at well under half the cost of `parse_result_pages`."""
    fetches = pages.select("url", "crawl_id", "html")
    return _parse_html(fetches, markup.read_next_link, "next_url string")


def explode_cards(parsed_pages: DataFrame, keep_empty_pages: bool = False) -> DataFrame:
    """Return one row per card. With `keep_empty_pages`, empty pages get a null `card_pos` row."""
    explode = posexplode_outer if keep_empty_pages else posexplode
    cards = parsed_pages.select(
        col("url").alias("page_url"),
        "fetched_at",
        "crawl_id",
        explode("cards").alias("card_pos", "card"),
    )
    return cards.select("page_url", "fetched_at", "card_pos", "card.*", "crawl_id")


def extract_cards(pages: DataFrame) -> DataFrame:
    """Extract raw cards from result pages, with absolute links and a 0-based position per page."""
    return explode_cards(parse_result_pages(pages))


def extract_details(pages: DataFrame) -> DataFrame:
    """Extract the title, price, area and town key from each detail page; missing fields are null."""
    return _parse_detail_pages(pages).select(
        "url",
        "fetched_at",
        col("title").alias("nombre"),
        to_integer(btrim(remove_substrings(col("price_text"), "."), lit(" €"))).alias(
            "precio"
        ),
        to_integer(remove_substrings(col("area_text"), f" {AREA_MARKER}")).alias(
            "metros"
        ),
        town_key(col("place")).alias("town_key"),
    )


def parse_update_dates(pages: DataFrame) -> DataFrame:
    """Extract each detail page's last-updated note and parse its date using the fetch year."""
    return (
        _parse_detail_pages(pages)
        .select("url", "fetched_at", strip(col("note")).alias("note"))
        .withColumn("updated_on", parse_update_date(col("note"), year("fetched_at")))
    )


def _parse_detail_pages(pages: DataFrame) -> DataFrame:
    fetches = pages.select("url", "fetched_at", "html")
    return _parse_html(fetches, markup.read_detail_page, _DETAIL_PAGE_SCHEMA)


def _parse_html(
    pages: DataFrame, parser: Callable[[str, str], tuple], schema: str
) -> DataFrame:
    """Replace the `html` column with the `schema` fields returned by `parser(url, html)`.

    Arrow is disabled so that Spark sends workers batches of 100 pages. Arrow batches hold up to
    10,000 rows, a limit that can only be lowered session-wide, and pages are parsed one at a time
    either way.
    """
    # Spark would inline a deterministic UDF into filters on its result and parse each page twice.
    parse_udf = udf(parser, schema, useArrow=False).asNondeterministic()
    utf8_pages = pages.withColumns(
        {name: make_valid_utf8(name) for name in ("url", "html")}
    )
    parsed = parse_udf(coalesce("url", lit("")), coalesce("html", lit("")))
    return utf8_pages.withColumn("found", parsed).select(
        *pages.drop("html").columns, "found.*"
    )
