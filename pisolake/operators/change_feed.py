"""An auditable, replayable change feed of each daily crawl's writes to the listings table.

Days are not merged sequentially. A listing's latest daily records have increasing timestamps, so
each one that is not older than the stored row is applied and compared with the previous record.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    to_date,
    when,
)

from pisolake.scaling.probes import filter_by_keys
from pisolake.scaling.rows import get_latest_records
from pisolake.sources.scratch import write_scratch_table
from pisolake.sources.tables import CHANGE_FEED, LISTINGS, OBSERVATION_ORDER

_VALUE_COLUMNS = [name for name in LISTINGS.columns if name not in LISTINGS.key]


def build_change_feed(
    observations: DataFrame, snapshot: DataFrame, prior_feed: DataFrame
) -> DataFrame:
    """Return one row per `run_date` and listing inserted or updated by that day's observations.

    The current table is `snapshot` with `prior_feed` applied; observations must be from later days.
    `change_type` is `insert`, `seen` if only the crawl timestamp changed, or otherwise `update`.
    `changed_columns` uses null-safe equality. Listings are deduplicated to one row per day before
    the shuffle, so promoted listings do not cause skew.
    """
    dated = observations.withColumn("run_date", to_date("fetched_at"))
    daily_latest = write_scratch_table(
        _pack_states(get_latest_records(dated, ["p_id", "run_date"], OBSERVATION_ORDER))
    )
    history = filter_by_keys(
        _pack_states(snapshot).union(_pack_states(prior_feed)),
        daily_latest.select("p_id"),
    )
    stored = get_latest_records(history, ["p_id"], ["run_date"]).drop("run_date")

    # The stored row has a null `run_date`, so it sorts first in its window partition.
    window = Window.partitionBy("p_id").orderBy("run_date")
    crawled_at = col("state.fecha_crawl")
    column_diffs = (
        when(~col("before")[name].eqNullSafe(col("state")[name]), name)
        for name in _VALUE_COLUMNS
    )
    is_new = isnull("before")
    changed_columns = when(is_new, array()).otherwise(
        array_compact(array(*column_diffs))
    )
    is_timestamp_only = col("changed_columns") == lit(["fecha_crawl"])
    change_type = (
        when(is_new, "insert").when(is_timestamp_only, "seen").otherwise("update")
    )
    return (
        daily_latest.unionByName(stored, allowMissingColumns=True)
        .withColumn(
            "takes_effect", crawled_at.eqNullSafe(F.max(crawled_at).over(window))
        )
        .filter("takes_effect")
        .withColumn("before", lag("state").over(window))
        .filter(isnotnull("run_date") & ~col("before").eqNullSafe(col("state")))
        .withColumn("changed_columns", changed_columns)
        .select(
            *CHANGE_FEED.key,
            change_type.alias("change_type"),
            "changed_columns",
            "state.*"
        )
    )


def apply_change_feed(listings: DataFrame, feed: DataFrame) -> DataFrame:
    """Update a listings snapshot by upserting the changes recorded since it was taken."""
    latest = get_latest_records(
        _pack_states(listings).union(_pack_states(feed)), ["p_id"], ["run_date"]
    )
    return latest.select("p_id", "state.*")


def _pack_states(df: DataFrame) -> DataFrame:
    run_date = col("run_date") if "run_date" in df.columns else lit(None).cast("date")
    return df.select(
        "p_id", run_date.alias("run_date"), struct(*_VALUE_COLUMNS).alias("state")
    )
