"""Linear regression on homes with a separate intercept (fixed effect) for each town."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from pisolake.functions.adverts import HAS_LIFT, STATUS_KEYWORDS
from pisolake.operators.listings import MIN_PLAUSIBLE_PRICE, MIN_PLAUSIBLE_AREA
from pisolake.sources.scratch import write_scratch_table

# One in this many listings is held out of training, so models can be evaluated on unseen rows.
HOLD_OUT_EVERY = 5

_MAX_PLAUSIBLE_PRICE_M2 = 50_000
# Down-weight placeholder values so they only matter in towns with no plausible rows.
_PLACEHOLDER_WEIGHT = 1e-6
# A town's intercept is shrunk toward the overall intercept with the weight of this many homes.
_PRIOR_HOMES = 0.3
_RIDGE = 1e-6


@dataclass(frozen=True)
class TownModel:
    """Shared slopes, plus `towns`: the intercept (`level`) and count (`homes`) per `town_key`."""

    features: Mapping[str, Column]
    slopes: Mapping[str, float]
    towns: DataFrame
    overall_level: float
    target_range: tuple[float, float]

    def predict(self, homes: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction, clamped to the training range. Unseen towns use `overall_level`."""
        level = coalesce("level", lit(self.overall_level))
        prediction = clamp(
            level + _weighted_sum(self.features, self.slopes), *self.target_range
        )
        with_levels = homes.join(
            self.towns.select("town_key", "level"), "town_key", "left"
        )
        return with_levels.withColumn(output_col, prediction).drop("level")


def fit_town_model(
    homes: DataFrame, target: Column, features: Mapping[str, Column]
) -> TownModel | None:
    """Regress `target` on `features`, which must be non-null. Return None if there are no homes.

    Slopes are fitted to values demeaned by town (the within estimator). This is equivalent to
    one-hot encoding the towns, but the model's size doesn't grow with the number of towns.
    """
    terms = {**features, "target": target}
    weight = when(has_plausible_price_and_area(), 1.0).otherwise(_PLACEHOLDER_WEIGHT)
    training = homes.select("town_key", weight.alias("weight"), *_alias_columns(terms))
    means = write_scratch_table(
        training.groupBy("town_key").agg(
            struct(
                *(_weighted_mean(name, "weight").alias(name) for name in terms)
            ).alias("mean"),
            F.sum("weight").alias("mass"),
            count("*").alias("homes"),
            F.min("target").alias("lowest"),
            F.max("target").alias("highest"),
        )
    )
    if means.isEmpty():
        return None
    demeaned = training.join(means, "town_key").select(
        "weight",
        *_alias_columns({name: col(name) - col(f"mean.{name}") for name in terms}),
    )
    regression = LinearRegression(
        labelCol="target", weightCol="weight", regParam=_RIDGE, solver="normal"
    ).fit(assemble_features(demeaned, list(features)))
    slopes = dict(
        zip(features, regression.coefficients.toArray().tolist(), strict=True)
    )

    mean_features = {name: col(f"mean.{name}") for name in features}
    raw_levels = means.withColumn(
        "level", col("mean.target") - _weighted_sum(mean_features, slopes)
    )
    overall, *target_range = raw_levels.agg(
        _weighted_mean("level", "mass"), F.min("lowest"), F.max("highest")
    ).first()
    level = overall + (col("level") - overall) * col("mass") / (
        col("mass") + _PRIOR_HOMES
    )
    towns = raw_levels.select("town_key", level.alias("level"), "homes")
    return TownModel(features, slopes, towns, overall, tuple(target_range))


def build_listing_features() -> dict[str, Column]:
    """Build the price features other than town and size: status, lift, floor and date."""
    years = unix_date(to_date("fecha_crawl")) / 365.25
    return {
        **{
            status: to_indicator(col("estatus") == status) for status in STATUS_KEYWORDS
        },
        "lift": to_indicator(col("ascensor") == HAS_LIFT),
        "floor": clamp(zeroifnull("planta"), 0, 12),
        "years": zeroifnull(years),
        "undated": to_indicator(years.isNull()),
    }


def has_plausible_price_and_area() -> Column:
    """Return whether price and area look like real values rather than placeholders or typos."""
    return (
        (col("precio") >= MIN_PLAUSIBLE_PRICE)
        & (col("metros") >= MIN_PLAUSIBLE_AREA)
        & (try_divide("precio", "metros") <= _MAX_PLAUSIBLE_PRICE_M2)
    )


def is_held_out() -> Column:
    return col("p_id") % HOLD_OUT_EVERY == 0


def to_indicator(condition: Column) -> Column:
    return when(condition, 1.0).otherwise(0.0)


def clamp(value: Column, min_value: float, max_value: float) -> Column:
    return greatest(least(value, lit(max_value)), lit(min_value))


def assemble_features(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add the `features` vector that MLlib's estimators read."""
    return VectorAssembler(inputCols=columns, outputCol="features").transform(df)


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _weighted_mean(value_col: str, weight_col: str) -> Column:
    return F.sum(col(value_col) * col(weight_col)) / F.sum(weight_col)


def _weighted_sum(
    features: Mapping[str, Column], slopes: Mapping[str, float]
) -> Column:
    return sum(features[name] * slope for name, slope in slopes.items())
