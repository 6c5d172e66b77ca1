"""Jobs that train models on lake data and return predictions."""

from pyspark.sql import DataFrame, SparkSession

from pisolake.models import distress, forecast, price_cuts, prices, segments
from pisolake.operators.scoring import DEFAULT_ASSUMPTIONS, Assumptions
from pisolake.operators.trends import compute_monthly_medians
from pisolake.sources import tables
from pisolake.sources.lake import Lake


def learn_asking_price(spark: SparkSession, lake: str) -> DataFrame:
    """Predict each home's price from its town and features to identify over- and underpricing."""
    return prices.asking_prices(Lake(spark, lake).read(tables.LISTINGS))


def learn_missing_areas(spark: SparkSession, lake: str) -> DataFrame:
    """Impute missing floor areas so that rent can also be estimated for those listings."""
    return prices.missing_areas(Lake(spark, lake).read(tables.LISTINGS))


def learn_missing_rent_rates(spark: SparkSession, lake: str) -> DataFrame:
    """Estimate every town's rent rate from the price-rent relationship where rates are known."""
    store = Lake(spark, lake)
    return prices.estimate_missing_rent_rates(
        store.read(tables.LISTINGS), store.read(tables.RENT_RATES)
    )


def score_with_estimates(
    spark: SparkSession, lake: str, *, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Compute investment scores, imputing missing floor areas and town rent rates."""
    store = Lake(spark, lake)
    listings = store.read(tables.LISTINGS)
    rates = store.read(tables.RENT_RATES)
    return prices.score_with_estimates(listings, rates, assumptions)


def learn_price_cut_risk(spark: SparkSession, lake: str) -> DataFrame:
    """Predict each listing's price cut probability to help buyers decide where to negotiate."""
    return price_cuts.predict_price_cut_risk(
        Lake(spark, lake).read_spread(tables.CARDS)
    )


def learn_market_segments(
    spark: SparkSession, lake: str, *, count: int = segments.NUM_SEGMENTS
) -> DataFrame:
    """Cluster listings into market segments by size, price level and room count."""
    return segments.assign_market_segments(
        Lake(spark, lake).read(tables.LISTINGS), count
    )


def learn_hidden_distress(spark: SparkSession, lake: str) -> DataFrame:
    """Detect listings that are likely occupied or at auction but lack the usual keywords."""
    return distress.detect_undeclared_distress(
        Lake(spark, lake).read_spread(tables.LISTINGS)
    )


def forecast_town_prices(
    spark: SparkSession, lake: str, *, months: int = forecast.HORIZON_MONTHS
) -> DataFrame:
    """Forecast each town's monthly median price per square metre, with an 80% interval."""
    monthly_medians = compute_monthly_medians(
        Lake(spark, lake).read_spread(tables.CARDS)
    )
    return forecast.forecast_prices(monthly_medians, months)
