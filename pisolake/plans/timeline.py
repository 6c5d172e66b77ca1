"""Jobs that track listings and towns over time using the archive of raw cards.

With `source="observations"`, a job reads the table that `accepted_observations` has published to the
lake instead of cleaning all cards again.
"""

from pyspark.sql import DataFrame, SparkSession

from pisolake.functions.urls import PORTAL_HOST
from pisolake.operators import calculator, history, trends
from pisolake.sources import tables
from pisolake.sources.lake import Lake


def listing_history(
    spark: SparkSession, lake: str, *, source: str = "cards", output: str | None = None
) -> DataFrame:
    """Publish each listing's price and status history as SCD Type 2 rows with validity periods."""
    store = Lake(spark, lake, output)
    versions = history.build_listing_history(_read_cards(store, source))
    return store.publish(tables.LISTING_HISTORY, versions)


def listing_lifetimes(
    spark: SparkSession, lake: str, *, source: str = "cards"
) -> DataFrame:
    """Return when each listing was first and last seen, its price change and its delisting status."""
    store = Lake(spark, lake)
    spans = history.compute_listing_spans(_read_cards(store, source))
    return history.compute_listing_lifetimes(spans, store.read(tables.CARDS))


def status_transitions(
    spark: SparkSession, lake: str, *, source: str = "cards"
) -> DataFrame:
    """Summarize counts and prices for transitions between vacant, occupied, auctioned and let."""
    return history.summarize_status_transitions(_read_cards(Lake(spark, lake), source))


def time_on_market_curve(
    spark: SparkSession, lake: str, *, source: str = "cards"
) -> DataFrame:
    """Estimate a survival curve per status: the probability of still being listed after N days."""
    return history.estimate_time_on_market_curve(
        listing_lifetimes(spark, lake, source=source)
    )


def reconcile_detail_prices(
    spark: SparkSession, lake: str, *, source: str = "cards", host: str = PORTAL_HOST
) -> DataFrame:
    """Compare each detail page's price with the last price shown on the listing's result cards."""
    homes = calculator.extract_detail_homes(
        Lake(spark, lake).read_spread(tables.DETAIL_PAGES), host
    )
    return history.reconcile_detail_prices(
        homes, _read_cards(Lake(spark, lake), source)
    )


def market_turnover(
    spark: SparkSession, lake: str, *, source: str = "cards"
) -> DataFrame:
    """Count the listings added, retained and removed between consecutive crawls of each search."""
    return trends.compute_market_turnover(_read_cards(Lake(spark, lake), source))


def recrawl_backlog(
    spark: SparkSession, lake: str, *, source: str = "cards"
) -> DataFrame:
    """Estimate the changes in each search since its last crawl, to prioritize recrawls."""
    return trends.estimate_recrawl_backlog(market_turnover(spark, lake, source=source))


def daily_inventory(
    spark: SparkSession, lake: str, *, source: str = "cards"
) -> DataFrame:
    """Count active listings per town and day, including days between crawls."""
    return trends.compute_daily_inventory(
        history.compute_listing_spans(_read_cards(Lake(spark, lake), source))
    )


def monthly_town_prices(
    spark: SparkSession, lake: str, *, source: str = "cards"
) -> DataFrame:
    """Compute median and mean price per square metre by town and month, with the monthly change."""
    return trends.compute_monthly_town_prices(_read_cards(Lake(spark, lake), source))


def same_listing_price_index(
    spark: SparkSession, lake: str, *, source: str = "cards"
) -> DataFrame:
    """Compute a monthly asking-price index per town that controls for changes in the listing mix."""
    return trends.compute_same_listing_price_index(
        _read_cards(Lake(spark, lake), source)
    )


def _read_cards(store: Lake, source: str) -> DataFrame:
    if source == tables.OBSERVATIONS.name:
        return store.read(tables.OBSERVATIONS)
    if source != tables.CARDS.name:
        raise ValueError(f"Unknown source {source!r}; use 'cards' or 'observations'.")
    return store.read_spread(tables.CARDS)
