"""Deduplication by key and filtering on expensive derived columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, struct, when


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key by `order`, with nulls sorting lowest.

    Partial aggregation keeps one row per key in each task before the shuffle, so hot keys don't
    cause skew.
    """
    return _select_row_per_key(df, keys, order, F.max)


def get_earliest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest record for each key by `order`; see `get_latest_records`."""
    return _select_row_per_key(df, keys, order, F.min)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on derived columns without recomputing them.

    Spark pushes a `where` below the projections it depends on and inlines their expressions, so
    every regular expression would be re-evaluated for each reference. A generator isn't pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_fn(struct(*order, *value_cols)).alias("_row")
    )
    return deduplicated_df.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )
