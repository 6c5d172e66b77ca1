"""Exact medians and quartiles per group.

Spark's `median` and `percentile` hold all of a group's values in the memory of one task. Here a
first pass builds a fine-grained histogram to find the bucket containing each requested position.
A second pass keeps only those buckets, usually about 1% of a large group, and ranks their distinct
values in balanced range partitions, so even a single-bucket group is spread over many tasks.
The input is read twice, so checkpoint it if it is expensive to compute.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, struct, try_sum, when, zeroifnull

from pisolake.scaling.ordering import (
    assign_range_buckets,
    add_running_aggregates,
    log_scale_bucket,
)
from pisolake.sources.scratch import write_scratch_table


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    positions: Mapping[str, Callable[[Column], Column]],
    **totals: Column,
) -> DataFrame:
    """Return one row per group with its non-null count `size` and its values at `positions`.

    Each position is a function from the size to a one-based rank. `totals` are additional columns
    to sum over all of the group's rows, without an extra pass.
    """
    size = col("size")
    count_below = col("_below")
    count = col("_count")
    # Wrap the keys in a struct to make the join null-safe.
    bucketed_df = df.withColumn("_value", value).withColumn(
        "_band", struct(*keys, log_scale_bucket(col("_value")).alias("band"))
    )
    running_window = Window.partitionBy(*(f"_band.{key}" for key in keys)).orderBy(
        "_band.band"
    )
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    contains_position = [
        position_fn(size).between(count_below + 1, count_below + count)
        for position_fn in positions.values()
    ]
    target_buckets_df = write_scratch_table(
        bucketed_df.groupBy("_band")
        .agg(
            F.count("_value").alias("_count"),
            *(try_sum(column).alias(name) for name, column in totals.items()),
        )
        .withColumns(
            {
                "_below": F.sum(count).over(running_window) - count,
                "size": F.sum(count).over(group_window),
                **{name: try_sum(name).over(group_window) for name in totals},
            }
        )
        .filter(reduce(or_, contains_position, size == 0))
        .drop("_count")
    )
    value_counts_df = (
        bucketed_df.select("_band", "_value")
        .join(target_buckets_df, "_band")
        .select("_band.*", "_value", "_below", "size", *totals)
        .groupBy(*keys, "band", "_value", "_below", "size", *totals)
        .agg(F.count("*").alias("_count"))
    )
    return (
        count_smaller_values(value_counts_df, [*keys, "band"])
        .withColumn("_rank", count_below + zeroifnull("_smaller") + count)
        .groupBy(*keys, "size", *totals)
        .agg(
            *(
                F.min(when(col("_rank") >= position_fn(size), col("_value"))).alias(
                    name
                )
                for name, position_fn in positions.items()
            )
        )
    )


def count_smaller_values(value_counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each distinct `_value` of a key, add `_smaller`, the total `_count` of smaller values."""
    bucketed_df = assign_range_buckets(value_counts_df, [*keys, "_value"], "_range")
    aggregates = {"_smaller": (F.sum, col("_count"))}
    return add_running_aggregates(
        bucketed_df, keys, ["_value"], col("_range"), before=aggregates
    )


def compute_medians(
    df: DataFrame, keys: Sequence[str], value: Column, **totals: Column
) -> DataFrame:
    """Compute `median` via `compute_order_statistics`, averaging the middle two for even sizes."""
    middle_positions = {
        "_low": lambda size: ceil(size / 2),
        "_high": lambda size: floor(size / 2) + 1,
    }
    stats_df = compute_order_statistics(df, keys, value, middle_positions, **totals)
    return stats_df.withColumn("median", col("_low") / 2 + col("_high") / 2).drop(
        *middle_positions
    )
