"""Forecasts of each town's median price per square metre."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    exp,
    explode,
    greatest,
    lit,
    log,
    months_between,
    sequence,
    sqrt,
    struct,
)

from pisolake.functions.dates import month_label
from pisolake.sources.scratch import checkpoint

HORIZON_MONTHS = 3

# The weight of each month relative to the following one.
_RECENCY_DECAY = 0.85
# Prior standard deviation of a town's trend around the market trend, in log points per month.
_TREND_PRIOR_STDDEV = 0.005
# Prior variance of one listing's log price per square metre.
_PRIOR_VARIANCE = 0.06
# Half the width of an 80% interval, in standard deviations.
_INTERVAL_Z_SCORE = 1.2816


def forecast_prices(monthly: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Forecast `compute_monthly_medians` output `horizon` months ahead, with an 80% interval.

    A linear trend is fitted to each town's log median, weighted by recency and listing count. The
    slope is shrunk toward the market slope, more strongly where data are sparse, so a town with few
    listings follows the market instead of overfitting to noise.
    """
    if horizon < 1:
        raise ValueError("The horizon must be at least one month.")
    towns = checkpoint(_compute_town_moments(checkpoint(monthly)))
    xx, xy, yy = map(col, ("xx", "xy", "yy"))
    market_slope = F.sum(xy) / (F.sum(xx) + 1)
    residual_ss = F.sum(yy) - market_slope * F.sum(xy)
    market = towns.agg(
        struct(
            market_slope.alias("slope"),
            ((residual_ss + _PRIOR_VARIANCE) / (F.sum("freedom") + 1)).alias(
                "variance"
            ),
        )
    ).scalar()

    variance = col("market.variance")
    shrinkage = variance / _TREND_PRIOR_STDDEV**2
    slope = (xy + shrinkage * col("market.slope")) / (xx + shrinkage)
    lead = col("months_ahead") - col("x")
    log_forecast = col("y") + slope * lead
    # Combine the sampling variance of a future median with that of the fitted level and slope.
    variance_factor = (
        1 / col("usual_listings") + 1 / col("mass") + lead * lead / (xx + shrinkage)
    )
    margin = sqrt(variance * variance_factor) * _INTERVAL_Z_SCORE
    return (
        towns.withColumn("market", market)
        .withColumn("months_ahead", explode(sequence(lit(1), lit(horizon))))
        .select(
            "town_key",
            month_label(add_months("last_month", "months_ahead")).alias("month_label"),
            "months_ahead",
            "months_observed",
            exp(log_forecast).alias("forecast_m2"),
            exp(log_forecast - margin).alias("low_m2"),
            exp(log_forecast + margin).alias("high_m2"),
        )
    )


def _compute_town_moments(monthly: DataFrame) -> DataFrame:
    """Return per-town weighted means and centred sums of squares of time `x` and log median `y`."""
    x = months_between("month", "last_month")
    y = log("median_m2")
    recency = greatest(F.pow(lit(_RECENCY_DECAY), -x), lit(1e-3))
    weight = recency * col("listings")

    def mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    def sum_centred_products(left: Column, right: Column) -> Column:
        return F.sum(weight) * (mean(left * right) - mean(left) * mean(right))

    return (
        monthly.withColumn("last_month", monthly.agg(F.max("month")).scalar())
        .groupBy("town_key", "last_month")
        .agg(
            count("*").alias("months_observed"),
            avg("listings").alias("usual_listings"),
            F.sum(weight).alias("mass"),
            (F.sum(recency) - mean(recency)).alias("freedom"),
            mean(x).alias("x"),
            mean(y).alias("y"),
            sum_centred_products(x, x).alias("xx"),
            sum_centred_products(x, y).alias("xy"),
            sum_centred_products(y, y).alias("yy"),
        )
    )
