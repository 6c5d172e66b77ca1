"""Per-listing change history, which the latest-state table does not retain.

Promoted listings appear on a large share of all pages and skew the data. To avoid sorting all their
observations in one task, they are either aggregated before the shuffle or range-bucketed by `slice`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    isnotnull,
    isnull,
    lag,
    lead,
    max_by,
    product,
    row_number,
    struct,
    to_date,
    when,
)

from pisolake.functions.towns import town_key
from pisolake.operators.cleansing import derive_listing_ids, get_valid_observations
from pisolake.scaling.heavy_keys import is_heavy_key, salted_lookup
from pisolake.scaling.ordering import (
    as_of_join,
    add_running_aggregates,
    sample_range_buckets,
)
from pisolake.scaling.quantiles import compute_medians
from pisolake.sources.scratch import checkpoint
from pisolake.sources.tables import LISTING_HISTORY, OBSERVATION_ORDER


def build_listing_history(cards: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a new version for each price or status change.

    One shuffle computes the versions within each slice. Only sliced listings need a further merge.
    """
    state = struct("precio", "estatus")
    slice_window = Window.partitionBy("p_id", "slice").orderBy(*OBSERVATION_ORDER)
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    versions = checkpoint(
        _slice_observations(cards)
        .withColumns(
            {
                "previous": lag(state).over(slice_window),
                "left": count("*").over(full_slice_window)
                - row_number().over(slice_window)
                + 1,
            }
        )
        .filter(~state.eqNullSafe(col("previous")))
        .select(
            "p_id",
            "slice",
            row_number().over(slice_window).alias("version_no"),
            "precio",
            "estatus",
            col("fetched_at").alias("valid_from"),
            lead("fetched_at").over(slice_window).alias("valid_to"),
            (col("left") - lead("left", default=0).over(slice_window)).alias(
                "observations"
            ),
        )
    )
    unsliced = versions.filter(isnull("slice")).select(LISTING_HISTORY.columns)
    return unsliced.unionByName(
        _merge_versions_across_slices(versions.filter(isnotnull("slice")))
    )


def summarize_status_transitions(cards: DataFrame) -> DataFrame:
    """Count transitions between each pair of statuses and compute their median price ratio."""
    with_previous = add_running_aggregates(
        checkpoint(_slice_observations(cards)),
        ["p_id"],
        OBSERVATION_ORDER,
        col("slice"),
        before={"previous": (F.max, struct(*OBSERVATION_ORDER, "precio", "estatus"))},
    )
    price = col("precio")
    previous_price = col("previous.precio")
    transitions = checkpoint(
        with_previous.filter(col("estatus") != col("previous.estatus")).select(
            "p_id",
            col("previous.estatus").alias("from_status"),
            col("estatus").alias("to_status"),
            when((price > 0) & (previous_price > 0), price / previous_price).alias(
                "ratio"
            ),
        )
    )
    group_cols = ["from_status", "to_status"]
    counts = transitions.groupBy(*group_cols).agg(
        count("*").alias("transitions"), count_distinct("p_id").alias("listings")
    )
    ratios = compute_medians(transitions, group_cols, col("ratio"))
    return counts.join(
        ratios.select(*group_cols, col("median").alias("median_price_ratio")),
        group_cols,
    )


def compute_listing_spans(cards: DataFrame) -> DataFrame:
    """Return each listing's first and last seen dates, first and last prices, and latest state."""
    state_cols = ["municipio_id", "poblacion", "estatus"]
    fetch_date = to_date("fetched_at")
    price_observation = when(isnotnull("precio"), struct(*OBSERVATION_ORDER, "precio"))
    latest = F.max(struct(*OBSERVATION_ORDER, *state_cols))
    return (
        get_valid_observations(
            cards, ["p_id", *OBSERVATION_ORDER, *state_cols, "crawl_id", "precio"]
        )
        .groupBy("p_id")
        .agg(
            latest["municipio_id"].alias("municipio_id"),
            town_key(latest["poblacion"]).alias("town_key"),
            latest["estatus"].alias("estatus"),
            F.min(fetch_date).alias("first_seen"),
            F.max(fetch_date).alias("last_seen"),
            datediff(F.max(fetch_date), F.min(fetch_date)).alias("days_listed"),
            count_distinct("crawl_id").alias("runs"),
            F.min(price_observation)["precio"].alias("first_price"),
            F.max(price_observation)["precio"].alias("last_price"),
        )
    )


def compute_listing_lifetimes(spans: DataFrame, cards: DataFrame) -> DataFrame:
    """Add `is_delisted` to the output of `compute_listing_spans`.

    A listing is delisted if the search it last appeared in has cards from a later date.
    """
    join_key = "municipio_id"
    last_visits = cards.groupBy(join_key).agg(
        F.max(to_date("fetched_at")).alias("last_visit")
    )
    with_last_visit = salted_lookup(
        spans, last_visits, join_key, is_heavy_key(cards, join_key), "p_id"
    )
    is_delisted = col("last_visit") > col("last_seen")
    return with_last_visit.select(*spans.columns, is_delisted.alias("is_delisted"))


def estimate_time_on_market_curve(lifetimes: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of days on the market for each status."""
    status_window = Window.partitionBy("estatus")
    at_risk = F.sum(col("delisted") + col("still_listed"))
    survival = product(1 - col("delisted") / col("at_risk"))
    return (
        lifetimes.groupBy("estatus", "days_listed")
        .agg(
            count_if("is_delisted").alias("delisted"),
            count_if(~col("is_delisted")).alias("still_listed"),
        )
        .withColumn("at_risk", at_risk.over(status_window.orderBy(desc("days_listed"))))
        .withColumn("survival", survival.over(status_window.orderBy("days_listed")))
        .select(
            "estatus", "days_listed", "at_risk", "delisted", "still_listed", "survival"
        )
    )


def reconcile_detail_prices(detail_homes: DataFrame, cards: DataFrame) -> DataFrame:
    """Compare each detail page's price with the latest preceding card for the same listing."""
    matched = as_of_join(
        detail_homes.select("url", "fetched_at", "p_id", "precio").distinct(),
        get_valid_observations(cards, ["p_id", *OBSERVATION_ORDER, "precio"]),
        key="p_id",
        at="fetched_at",
        order=OBSERVATION_ORDER,
        name="card",
    )
    prices_match = col("precio") == col("card.precio")
    outcome = (
        when(isnull("card"), "no_card")
        .when(prices_match.isNull(), "unknown")
        .when(prices_match, "same")
        .otherwise("differs")
    )
    return matched.select(
        "url",
        "fetched_at",
        "p_id",
        col("precio").alias("detail_price"),
        col("card.fetched_at").alias("card_fetched_at"),
        col("card.precio").alias("card_price"),
        outcome.alias("outcome"),
    )


def _slice_observations(cards: DataFrame) -> DataFrame:
    """Return deduplicated price and status observations, partitioned by listing and `slice`."""
    cards_with_ids = cards if "p_id" in cards.columns else derive_listing_ids(cards)
    observations = get_valid_observations(
        cards, ["p_id", *OBSERVATION_ORDER, "precio", "estatus"]
    )
    sliced = observations.withColumn(
        "slice", sample_range_buckets(cards_with_ids, "p_id", OBSERVATION_ORDER)
    )
    return sliced.repartition("p_id", "slice").distinct()


def _merge_versions_across_slices(versions: DataFrame) -> DataFrame:
    """Renumber versions across slices and merge those that span a slice boundary."""
    version = struct("version_no", struct("precio", "estatus").alias("state"))
    listing_window = Window.partitionBy("p_id").orderBy("slice")
    is_continuation = (
        col("first").eqNullSafe(lag("last").over(listing_window)).cast("int")
    )
    slice_offsets = (
        versions.groupBy("p_id", "slice")
        .agg(
            count("*").alias("versions"),
            F.min(version)["state"].alias("first"),
            F.max(version)["state"].alias("last"),
            F.min("valid_from").alias("starts_at"),
        )
        .withColumn("added", col("versions") - is_continuation)
        .select(
            "p_id",
            "slice",
            (F.sum("added").over(listing_window) - col("versions"))
            .cast("int")
            .alias("shift"),
            lead("starts_at").over(listing_window).alias("ends_at"),
        )
    )
    return (
        versions.join(slice_offsets, ["p_id", "slice"])
        .withColumn("version_no", col("version_no") + col("shift"))
        .groupBy("p_id", "version_no", "precio", "estatus")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by(coalesce("valid_to", "ends_at"), "slice").alias("valid_to"),
            F.sum("observations").alias("observations"),
        )
    )
