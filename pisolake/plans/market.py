"""Jobs that compare listings and towns in the current market."""

from pyspark.sql import DataFrame, SparkSession

from pisolake.operators import inspections, matching, sketches, valuation
from pisolake.sources import tables
from pisolake.sources.lake import Lake


def comparable_valuation(spark: SparkSession, lake: str) -> DataFrame:
    """Value each listing from all its comparables: same town, same room count and similar area."""
    return valuation.value_by_comparables(Lake(spark, lake).read(tables.LISTINGS))


def price_outliers(spark: SparkSession, lake: str) -> DataFrame:
    """Find price outliers within each town, which indicate bargains or data errors."""
    return valuation.find_price_outliers(Lake(spark, lake).read(tables.LISTINGS))


def status_discounts(spark: SparkSession, lake: str) -> DataFrame:
    """Compute each town's discount for occupied, auctioned and let properties versus vacant ones."""
    return valuation.compute_status_discounts(Lake(spark, lake).read(tables.LISTINGS))


def verified_statuses(spark: SparkSession, lake: str) -> DataFrame:
    """Return each inspected listing's latest verified status and flag mismatches with its advert."""
    store = Lake(spark, lake)
    listings = store.read(tables.LISTINGS)
    checks = store.read(tables.STATUS_CHECKS)
    return inspections.get_verified_statuses(listings, checks)


def duplicate_listing_groups(spark: SparkSession, lake: str) -> DataFrame:
    """Group duplicate listings of one property, such as relistings or listings by several agents."""
    return matching.find_duplicate_groups(Lake(spark, lake).read(tables.LISTINGS))


def similar_listings(
    spark: SparkSession, lake: str, *, per_listing: int = 5
) -> DataFrame:
    """Find alternatives to each listing in the same town with similar price, area and room count."""
    return matching.find_similar_listings(
        Lake(spark, lake).read(tables.LISTINGS), per_listing
    )


def rent_rate_gaps(spark: SparkSession, lake: str) -> DataFrame:
    """Find towns missing the rent rate needed for scoring, and suggest the likely intended town."""
    store = Lake(spark, lake)
    return matching.find_rent_rate_gaps(
        store.read(tables.LISTINGS), store.read(tables.RENT_RATES)
    )


def approx_price_quantiles(spark: SparkSession, lake: str) -> DataFrame:
    """Estimate quantiles of price per square metre for each town."""
    return sketches.estimate_price_quantiles(Lake(spark, lake).read(tables.LISTINGS))


def approx_distinct_listings(spark: SparkSession, lake: str) -> DataFrame:
    """Estimate distinct listing counts per search and month, including totals."""
    return sketches.estimate_distinct_listings(Lake(spark, lake).read(tables.CARDS))


def approx_most_requested(
    spark: SparkSession, lake: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find listings with a large share of all calculator lookups, with approximate counts."""
    return sketches.find_most_requested(
        Lake(spark, lake).read(tables.CALCULATOR_REQUESTS), min_share
    )
