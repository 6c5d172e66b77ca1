"""Detect homes that are likely occupied or at auction although the advert does not disclose it."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    avg,
    col,
    count,
    exp,
    explode,
    expm1,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from pisolake.models.prices import fit_price_model, log_price_m2
from pisolake.models.regression import clamp, has_plausible_price_and_area
from pisolake.operators.listings import priced_homes, stored_status
from pisolake.operators.scoring import add_town_keys
from pisolake.sources.scratch import write_scratch_table

# Occupied and auctioned.
DISTRESSED_STATUSES = ("Ocupado", "Subasta")

# Bounds on the prior: the base rate of undeclared distress, and the maximum from wording alone.
_BASE_SHARE, _HIGHEST_SHARE = 0.005, 0.97
# Spanish articles, prepositions, pronouns and auxiliaries, which carry no signal on their own.
STOP_WORDS = (
    """a al con de del desde el en es está ha han hasta hay la las lo los muy ni no o
    para por puede pueden que se sin son su sus tiene un una y""".split()
)
_STOP_WORD_PATTERN = rf"(?:{'|'.join(STOP_WORDS)})(?!\p{{L}})"
# A phrase runs from a content word, or from the start of a clause, to the next content word.
_PHRASE_PATTERN = rf"(?:(?<!\p{{L}} )|(?!{_STOP_WORD_PATTERN}))\p{{L}}++ (?:{_STOP_WORD_PATTERN} )*+(?!{_STOP_WORD_PATTERN})\p{{L}}++"
# Matches each word, and captures the phrase that starts with it.
_OVERLAPPING_PHRASE_PATTERN = rf"(?=({_PHRASE_PATTERN}))\p{{L}}++|\p{{L}}++"
_MIN_PHRASE_USES = 5
# A phrase's discount must exceed this many standard errors, as thousands of phrases are tested.
_SIGNIFICANCE_THRESHOLD = 4.0
_MIN_STDDEV = 0.05


def detect_undeclared_distress(listings: DataFrame) -> DataFrame:
    """Return `distress_probability` and its evidence for each listing not declared distressed.

    Declared cases give the effect of distress on the price model's residuals. A phrase indicates
    distress if the undeclared listings that use it have a similar mean discount. A listing's top
    phrase, `telling_phrase`, sets the prior, and its own `discount` updates it by Bayes' rule.
    """
    homes = _add_price_residuals(listings)
    residual = col("gap")
    is_declared = col("is_declared")
    baseline, stddev, declared_mean = homes.agg(
        avg(when(~is_declared, residual)),
        stddev_pop(when(~is_declared, residual)),
        avg(when(is_declared, residual)),
    ).first()
    baseline = baseline or 0.0
    stddev = max(stddev or 0.0, _MIN_STDDEV)
    effect = min(0.0, (baseline if declared_mean is None else declared_mean) - baseline)

    undeclared = homes.filter(~is_declared).withColumn("gap", residual - baseline)
    prior = clamp(zeroifnull("clue.share"), _BASE_SHARE, _HIGHEST_SHARE)
    # Compare two normal distributions whose means differ by `effect`.
    log_likelihood_ratio = zeroifnull((residual - effect / 2) * effect / stddev**2)
    probability = 1 / (1 + (1 - prior) / prior * exp(-log_likelihood_ratio))
    return (
        undeclared.join(
            _find_top_distress_phrases(undeclared, effect, stddev), "p_id", "left"
        )
        .select(
            "p_id",
            "town_key",
            "precio",
            (-expm1(residual)).alias("discount"),
            col("clue.phrase").alias("telling_phrase"),
            probability.alias("distress_probability"),
        )
        .withColumn("is_flagged", col("distress_probability") >= 0.5)
    )


def _add_price_residuals(listings: DataFrame) -> DataFrame:
    """Add `gap`: the log ratio of a home's price to its predicted price without distress."""
    is_declared = stored_status().isin(*DISTRESSED_STATUSES)
    status_masked = add_town_keys(listings).withColumns(
        {"is_declared": is_declared, "estatus": when(~is_declared, col("estatus"))}
    )
    model = fit_price_model(priced_homes(listings))
    if model is None:
        return status_masked.withColumn("gap", lit(None).cast("double"))
    residual = clamp(log_price_m2() - col("expected"), -math.log(4), math.log(4))
    is_comparable = has_plausible_price_and_area() & isnotnull("town_key")
    return model.predict(status_masked, "expected").withColumn(
        "gap", when(is_comparable, residual)
    )


def _find_top_distress_phrases(
    homes: DataFrame, effect: float, stddev: float
) -> DataFrame:
    """Return each listing's phrase with the highest estimated distress `share`, as `clue`."""
    phrases = regexp_extract_all(lower("descripcion"), lit(_OVERLAPPING_PHRASE_PATTERN))
    distinct_phrases = array_remove(array_distinct(phrases), "")
    occurrences = homes.select("p_id", "gap", explode(distinct_phrases).alias("phrase"))
    std_error = try_divide(lit(stddev), sqrt("uses"))
    # Shrink by one standard error so a rare phrase doesn't outrank a well-supported one by chance.
    significant_phrases = write_scratch_table(
        occurrences.groupBy("phrase")
        .agg(count("gap").alias("uses"), avg("gap").alias("gap"))
        .filter(
            (col("uses") >= _MIN_PHRASE_USES)
            & (col("gap") < std_error * -_SIGNIFICANCE_THRESHOLD)
        )
        .select(
            "phrase", try_divide(col("gap") + std_error, lit(effect)).alias("share")
        )
    )
    phrases_by_listing = occurrences.join(significant_phrases, "phrase").groupBy("p_id")
    return phrases_by_listing.agg(F.max(struct("share", "phrase")).alias("clue"))
