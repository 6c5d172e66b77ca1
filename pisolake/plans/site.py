"""Jobs that feed the home page and the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from pisolake.operators import board, dashboard, listings
from pisolake.operators.scoring import DEFAULT_ASSUMPTIONS, Assumptions
from pisolake.sources import tables
from pisolake.sources.lake import Lake


def listing_board(
    spark: SparkSession,
    lake: str,
    *,
    page: int | None = None,
    page_size: int = board.PAGE_SIZE,
    cap: int = board.MAX_BOARD_LISTINGS,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return one or all pages of the latest listings with their gross yield, for the home page."""
    store = Lake(spark, lake)
    stored_listings = store.read(tables.LISTINGS)
    rates = store.read(tables.RENT_RATES)
    return board.build_listing_board(
        stored_listings, rates, page, page_size, cap, assumptions
    )


def newest_listings(
    spark: SparkSession, lake: str, *, cap: int = board.MAX_BOARD_LISTINGS
) -> DataFrame:
    """Return the most recently seen listings with all their stored columns."""
    return board.get_latest_listings(_read_listings(spark, lake), cap)


def page_count(
    spark: SparkSession, lake: str, *, page_size: int = board.PAGE_SIZE
) -> DataFrame:
    """Count the listings and the pages needed to display them."""
    return board.count_pages(_read_listings(spark, lake), page_size)


def price_per_m2(spark: SparkSession, lake: str) -> DataFrame:
    """Return the price per square metre and last-seen month of every listing with an area."""
    with_price_per_m2 = listings.add_month_label(
        listings.add_price_per_m2(_read_listings(spark, lake))
    )
    return with_price_per_m2.select(
        "p_id", "poblacion", "month_label", "precio", "metros", "precio_m2"
    )


def price_per_m2_series(
    spark: SparkSession,
    lake: str,
    *,
    towns: tuple[str, ...] = dashboard.DASHBOARD_TOWNS,
) -> DataFrame:
    """Build a listing-level time series of price per square metre for the given towns."""
    return dashboard.build_price_per_m2_series(_read_listings(spark, lake), towns)


def price_by_town(spark: SparkSession, lake: str) -> DataFrame:
    """Sum asking prices by town for the price bar chart."""
    return dashboard.sum_prices_by_town(_read_listings(spark, lake))


def price_per_m2_histogram(
    spark: SparkSession, lake: str, *, bins: int = dashboard.HISTOGRAM_BINS
) -> DataFrame:
    """Compute a histogram of price per square metre for each town."""
    with_price_per_m2 = listings.add_price_per_m2(_read_listings(spark, lake))
    return dashboard.compute_histogram(
        with_price_per_m2, "precio_m2", ["poblacion"], bins
    )


def rooms_histogram(spark: SparkSession, lake: str) -> DataFrame:
    """Compute the number and share of listings by room count."""
    return dashboard.value_counts(_read_listings(spark, lake), "habitaciones")


def market_rollup(spark: SparkSession, lake: str) -> DataFrame:
    """Build a drill-down table of inventory and prices: overall and by town, month and room count."""
    return dashboard.build_market_rollup(_read_listings(spark, lake))


def _read_listings(spark: SparkSession, lake: str) -> DataFrame:
    return Lake(spark, lake).read(tables.LISTINGS)
