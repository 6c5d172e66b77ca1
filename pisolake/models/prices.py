"""Home price prediction, and imputation of missing areas and rent rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    rint,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from pisolake.models.regression import (
    TownModel,
    build_listing_features,
    clamp,
    fit_town_model,
    to_indicator,
    is_held_out,
)
from pisolake.operators.listings import priced_homes
from pisolake.operators.scoring import (
    DEFAULT_ASSUMPTIONS,
    Assumptions,
    add_town_keys,
    score_homes,
)
from pisolake.sources.scratch import write_scratch_table
from pisolake.sources.tables import SCORED_LISTINGS

MIN_HOMES_PER_TOWN = 5
MIN_RATED_TOWNS = 5

# Leave-one-out sums must be exact, or rounding would leak part of the excluded town's contribution.
_DECIMAL_TYPE = "decimal(27, 15)"
_SLOPE_RIDGE = 1e-3


def log_price_m2() -> Column:
    return log(try_divide("precio", "metros"))


def fit_price_model(homes: DataFrame) -> TownModel | None:
    """Regress `log_price_m2` of priced homes on town, area, status, lift, floor and date."""
    return fit_town_model(
        homes, log_price_m2(), {"area": log("metros"), **build_listing_features()}
    )


def asking_prices(listings: DataFrame) -> DataFrame:
    """Return each priced home's `predicted_price`, excluding held-out homes from training."""
    homes = priced_homes(listings).withColumn("is_held_out", is_held_out())
    model = fit_price_model(homes.filter(~col("is_held_out")))
    predicted = (exp("prediction") * col("metros")).alias("predicted_price")
    return _predict(model, homes).select("p_id", "is_held_out", "precio", predicted)


def missing_areas(listings: DataFrame) -> DataFrame:
    """Estimate each priced listing's area from price, town, rooms and other listing features."""
    split = when(col("metros") > 0, when(is_held_out(), "held_out").otherwise("train"))
    homes = (
        add_town_keys(listings.filter(col("precio") > 0))
        .withColumn("row_role", split.otherwise("missing"))
        .fillna({"town_key": ""})
    )
    rooms = clamp(zeroifnull("habitaciones"), 0, 12)
    features = {
        "price": log("precio"),
        "rooms": rooms,
        "log_rooms": log1p(rooms),
        "no_rooms": to_indicator(rooms == 0),
        **build_listing_features(),
    }
    model = fit_town_model(
        homes.filter(col("row_role") == "train"), log("metros"), features
    )
    predicted = exp("prediction").alias("predicted_metros")
    return _predict(model, homes).select("p_id", "row_role", "metros", predicted)


def estimate_missing_rent_rates(listings: DataFrame, rates: DataFrame) -> DataFrame:
    """Estimate each town's rent rate from its mix-adjusted price level.

    Log rent is regressed on that level over the towns with a known rate. Each town is predicted
    from leave-one-out sums, so its error is representative of a town without a rate.
    """
    model = fit_price_model(priced_homes(listings))
    if model is None:
        schema = (
            "town_key string, listings bigint, rent_m2 double, predicted_rent_m2 double"
        )
        return listings.sparkSession.createDataFrame([], schema)
    x = col("level") - model.overall_level
    y = log("rent_m2")
    terms = {"n": lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y}
    contributions = {
        name: when(y.isNotNull(), term).otherwise(0).cast(_DECIMAL_TYPE)
        for name, term in terms.items()
    }
    towns = (
        model.towns.filter(col("homes") >= MIN_HOMES_PER_TOWN)
        .join(rates, "town_key", "left")
        .withColumns(contributions)
    )
    sums = towns.agg(struct(*(F.sum(name).alias(name) for name in terms))).scalar()
    n, sum_x, sum_y, sum_xx, sum_xy = (
        (col(f"sums.{name}") - col(name)).cast("double") for name in terms
    )
    slope = (sum_xy - sum_x * sum_y / n) / (sum_xx - sum_x * sum_x / n + _SLOPE_RIDGE)
    prediction = exp(sum_y / n + slope * (x - sum_x / n))
    return towns.withColumn("sums", sums).select(
        "town_key",
        col("homes").alias("listings"),
        "rent_m2",
        when(col("sums.n") >= MIN_RATED_TOWNS, prediction).alias("predicted_rent_m2"),
    )


def score_with_estimates(
    listings: DataFrame,
    rates: DataFrame,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Score every listing, imputing missing areas and rent rates."""
    areas = missing_areas(listings).filter(col("row_role") == "missing")
    imputed_area = rint("predicted_metros").try_cast("int").alias("learned_area")
    homes = listings.join(
        areas.select("p_id", imputed_area), "p_id", "left"
    ).withColumn("metros", coalesce("learned_area", "metros"))
    imputed_rates = (
        estimate_missing_rent_rates(listings, rates)
        .filter(isnull("rent_m2") & isnotnull("predicted_rent_m2"))
        .select("town_key", col("predicted_rent_m2").alias("rent_m2"))
        .withColumn("learned_rate", lit(True))
    )
    all_rates = write_scratch_table(
        rates.unionByName(imputed_rates, allowMissingColumns=True)
    )
    return score_homes(homes, all_rates, assumptions).select(
        *SCORED_LISTINGS.columns,
        isnotnull("learned_area").alias("area_is_estimated"),
        isnotnull("learned_rate").alias("rate_is_estimated"),
    )


def _predict(model: TownModel | None, homes: DataFrame) -> DataFrame:
    """Add a `prediction` column. Return no rows if there was no data to train a model on."""
    if model is None:
        return homes.filter(lit(False)).withColumn(
            "prediction", lit(None).cast("double")
        )
    return model.predict(homes, "prediction")
