"""Predict the probability of a price cut from a listing's first observation."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    to_date,
)

from pisolake.models.prices import fit_price_model, log_price_m2
from pisolake.models.regression import assemble_features, clamp, is_held_out
from pisolake.operators.cleansing import get_valid_observations
from pisolake.operators.listings import is_priced
from pisolake.operators.scoring import add_town_keys
from pisolake.sources.scratch import checkpoint
from pisolake.sources.tables import OBSERVATION_ORDER

_FIRST_OBSERVATION_COLUMNS = (
    "poblacion",
    "fecha_crawl",
    "precio",
    "metros",
    "planta",
    "ascensor",
    "estatus",
)
_OUTCOME_COLUMNS = ("p_id", "first_price", "was_cut", "is_held_out")
# Approximate days until every search has been crawled, and until most cuts have been observed.
_REVISIT_DAYS = 14
_LABEL_MATURITY_DAYS = 45


def predict_price_cut_risk(cards: DataFrame) -> DataFrame:
    """Predict each listing's `cut_probability` using only its first priced observation.

    The main signal is how far the first price exceeds the price model's prediction. The model also
    accounts for censoring: a listing present at the start of the archive is not necessarily new,
    and one that appears near the end has had little time for a price cut.
    """
    listings = checkpoint(_get_first_observations(cards))
    is_training = ~col("is_held_out")
    if listings.filter(is_training).isEmpty():
        null_probability = lit(None).cast("double").alias("cut_probability")
        return listings.filter(is_training).select(*_OUTCOME_COLUMNS, null_probability)

    crawl_date = to_date("fecha_crawl")
    start_date, end_date = listings.agg(F.min(crawl_date), F.max(crawl_date)).first()
    overpricing = clamp(log_price_m2() - col("expected"), -0.6, 0.6)
    days_left = least(datediff(lit(end_date), crawl_date), lit(_LABEL_MATURITY_DAYS))
    features = {
        "overpricing": overpricing,
        "excess": greatest(overpricing, lit(0.0)),
        "days_in": least(datediff(crawl_date, lit(start_date)), lit(_REVISIT_DAYS)),
        "days_left": days_left,
        "root_days_left": sqrt(days_left),
    }
    with_features = (
        fit_price_model(listings).predict(listings, "expected").withColumns(features)
    )
    examples = assemble_features(
        checkpoint(with_features.select(*_OUTCOME_COLUMNS, *features)), list(features)
    )
    training = examples.filter(is_training).withColumn(
        "label", col("was_cut").cast("double")
    )
    model = LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=25, tol=1e-4
    ).fit(training)
    probability = vector_to_array(col("probability"))[1].alias("cut_probability")
    return model.transform(examples).select(*_OUTCOME_COLUMNS, probability)


def _get_first_observations(cards: DataFrame) -> DataFrame:
    observations = get_valid_observations(
        cards, ["p_id", *OBSERVATION_ORDER, *_FIRST_OBSERVATION_COLUMNS], is_priced()
    )
    listing_summaries = observations.groupBy("p_id").agg(
        F.min(struct(*OBSERVATION_ORDER, *_FIRST_OBSERVATION_COLUMNS)).alias("first"),
        F.min("precio").alias("lowest"),
    )
    return add_town_keys(
        listing_summaries.select(
            "p_id",
            *(f"first.{name}" for name in _FIRST_OBSERVATION_COLUMNS),
            col("first.precio").alias("first_price"),
            (col("lowest") < col("first.precio")).alias("was_cut"),
            is_held_out().alias("is_held_out"),
        )
    )
