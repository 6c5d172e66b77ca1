"""Jobs that extract and clean listing data, as individual steps or end to end."""

from pyspark.sql import DataFrame, SparkSession

from pisolake.operators import cleansing, extraction
from pisolake.sources import tables
from pisolake.sources.lake import Lake
from pisolake.sources.scratch import checkpoint

_CARD_KEY = ("page_url", "fetched_at", "card_pos")


def extract_cards(spark: SparkSession, lake: str) -> DataFrame:
    """Extract the raw listing cards from every fetched result page."""
    return extraction.extract_cards(Lake(spark, lake).read_spread(tables.RESULT_PAGES))


def extract_details(spark: SparkSession, lake: str) -> DataFrame:
    """Extract the title, price, area and town key from every fetched detail page."""
    return extraction.extract_details(
        Lake(spark, lake).read_spread(tables.DETAIL_PAGES)
    )


def parse_update_dates(spark: SparkSession, lake: str) -> DataFrame:
    """Parse each detail page's Spanish last-updated text into a date."""
    return extraction.parse_update_dates(
        Lake(spark, lake).read_spread(tables.DETAIL_PAGES)
    )


def derive_listing_ids(spark: SparkSession, lake: str) -> DataFrame:
    """Derive listing ids from the last and second-last segments of each card's URL."""
    cards = cleansing.derive_listing_ids(Lake(spark, lake).read(tables.CARDS))
    return cards.select(*_CARD_KEY, "url", "p_id", "alt_p_id")


def split_titles(spark: SparkSession, lake: str) -> DataFrame:
    """Split each card's title into a cleaned name and a town."""
    cards = cleansing.split_titles(Lake(spark, lake).read_spread(tables.CARDS))
    return cards.select(*_CARD_KEY, "nombre", "poblacion")


def parse_card_figures(spark: SparkSession, lake: str) -> DataFrame:
    """Parse each card's price, area, room count, floor and lift fields."""
    cards = cleansing.parse_figures(Lake(spark, lake).read_spread(tables.CARDS))
    return cards.select(
        *_CARD_KEY, "precio", "metros", "habitaciones", "planta", "ascensor"
    )


def classify_status(spark: SparkSession, lake: str) -> DataFrame:
    """Clean each card's description and detect whether the home is occupied, auctioned or let."""
    cards = cleansing.classify_status(Lake(spark, lake).read_spread(tables.CARDS))
    return cards.select(*_CARD_KEY, "descripcion", "estatus")


def infer_lifts(spark: SparkSession, lake: str) -> DataFrame:
    """Infer for each card whether a lift is present, absent or unspecified."""
    return cleansing.infer_lifts(Lake(spark, lake).read(tables.CARDS)).select(
        *_CARD_KEY, "lift"
    )


def quarantine_cards(
    spark: SparkSession, lake: str, *, output: str | None = None
) -> DataFrame:
    """Upsert rejected cards into the quarantine table and return them with their reasons."""
    store = Lake(spark, lake, output)
    rejected = checkpoint(cleansing.get_rejected_cards(store.read_spread(tables.CARDS)))
    store.commit(upsert={tables.REFUSED_CARDS: rejected})
    return rejected.select(*_CARD_KEY, "crawl_id", "href", "p_id", "reject_reason")


def accepted_observations(
    spark: SparkSession, lake: str, *, output: str | None = None
) -> DataFrame:
    """Publish one typed, validated observation for each distinct accepted card."""
    store = Lake(spark, lake, output)
    observations = cleansing.get_valid_observations(
        store.read_spread(tables.CARDS), tables.OBSERVATIONS.columns
    )
    return store.publish(tables.OBSERVATIONS, observations.distinct())
