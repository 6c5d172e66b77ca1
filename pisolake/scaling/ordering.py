"""Running aggregates, as-of joins and row numbers over groups of any size."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    col,
    desc,
    floor,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    log2,
    monotonically_increasing_id,
    signum,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from pisolake.sources.scratch import checkpoint

# Bucket boundaries for hot keys are sampled rows: this many per shuffle partition, up to a limit.
_BOUNDS_PER_PARTITION = 16
_MAX_BOUNDS = 10_000
_TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_BUCKETS_PER_DOUBLING = 64
# Exceeds -log2(x) for any positive double x, so a bucket ID has the same sign as its values.
_EXPONENT_OFFSET = 1100

# Maps each output column to an aggregate function and its input expression. The function must be
# able to merge its own partial results (sum, min or max).
Aggregates = Mapping[str, tuple[Callable[[str], Column], Column]]


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    before: Aggregates | None = None,
    after: Aggregates | None = None,
) -> DataFrame:
    """Add aggregates over the rows of the same key strictly `before` or `after` each row.

    A regular window sorts all rows of a key in one task. Here `bucket`, which must be
    non-decreasing along `order`, splits each key into buckets that are sorted independently. An
    extra row is prepended to each bucket to carry in the aggregates of the other buckets. A key
    whose bucket is always null isn't split. `df` is read twice, so checkpoint it if it is
    expensive to compute.
    """
    before, after = before or {}, after or {}
    aggregates = {**before, **after}

    def build_window_exprs(
        group_cols: list[str], sort_prefix: list[Column], sort_cols: Sequence[str]
    ) -> dict[str, Column]:
        columns = {}
        for agg_specs, direction in ((before, asc), (after, desc)):
            window = Window.partitionBy(*group_cols).orderBy(
                *sort_prefix, *map(direction, sort_cols)
            )
            frame = window.rowsBetween(Window.unboundedPreceding, -1)
            columns |= {
                name: agg_fn(name).over(frame)
                for name, (agg_fn, _) in agg_specs.items()
            }
        return columns

    input_exprs = {name: value for name, (_, value) in aggregates.items()}
    bucketed_df = df.withColumns({"_slice": bucket, **input_exprs})
    carry_in_df = (
        bucketed_df.filter(isnotnull("_slice"))
        .groupBy(*keys, "_slice")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()))
        .withColumns(
            {**build_window_exprs([*keys], [], ["_slice"]), "_carrier": lit(True)}
        )
    )
    return (
        bucketed_df.unionByName(carry_in_df, allowMissingColumns=True)
        .withColumns(build_window_exprs([*keys, "_slice"], [desc("_carrier")], order))
        .filter(isnull("_carrier"))
        .drop("_slice", "_carrier")
    )


def sample_range_buckets(df: DataFrame, key: str, order: Sequence[str]) -> Column:
    """Return range bucket IDs for `add_running_aggregates` for hot keys, and null for other keys.

    Ranges are defined over all `order` columns. Their boundaries come from a bounded sample of
    rows, and collecting it triggers a Spark job. A key is hot if it appears at least twice in the
    sample, and each of its buckets is then a small fraction of a shuffle partition.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_key = struct(key, *order)
    sample = (
        df.select(key, *order)
        .orderBy(xxhash64(sort_key))
        .limit(min(_MAX_BOUNDS, _BOUNDS_PER_PARTITION * num_partitions))
        .select(key, to_json(sort_key, _TIMESTAMP_FORMAT_OPTIONS))
        .collect()
    )
    hot_keys = [
        value for value, count in Counter(row[0] for row in sample).items() if count > 1
    ]
    if not hot_keys:
        return lit(None).cast("int")
    bounds_json = f"[{','.join(row[1] for row in sample)}]"
    array_type = df.select(array(sort_key)).schema[0].dataType
    bounds = sort_array(
        from_json(lit(bounds_json), array_type, _TIMESTAMP_FORMAT_OPTIONS)
    )

    def bisect(offset: Column, step: Column) -> Column:
        return when(
            get(bounds, offset + step - 1) <= sort_key, offset + step
        ).otherwise(offset)

    steps = lit([2**power for power in reversed(range(len(sample).bit_length()))])
    is_hot_key = when(isnull(key), None in hot_keys).otherwise(col(key).isin(hot_keys))
    return when(is_hot_key, aggregate(steps, lit(0), bisect))


def assign_range_buckets(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Range-partition by `order`, which must have no ties, and add partition IDs as bucket IDs."""
    return checkpoint(
        df.repartitionByRange(*order).withColumn(name, spark_partition_id())
    )


def log_scale_bucket(value: Column) -> Column:
    """Assign numbers of any sign and magnitude to log-scale buckets about one percent wide."""
    magnitude = floor((log2(F.abs(value)) + _EXPONENT_OFFSET) * _BUCKETS_PER_DOUBLING)
    return signum(value).cast("int") * zeroifnull(magnitude)


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    at: str,
    order: Sequence[str],
    name: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time `at`.

    The match is added as the struct column `name`. `order` ranks the right rows and starts with
    their timestamp. Both sides are unioned into one timeline, so no left row is ever paired with
    more than one right row.
    """
    value_cols = [column for column in right_df.columns if column not in (key, *order)]
    deduplicated_df = right_df.groupBy(key, col(order[0]).alias(at)).agg(
        F.max(struct(*order, *value_cols)).alias(name)
    )
    # Break ties with a hash so that left rows with the same timestamp can be split across buckets.
    hashed_df = left_df.withColumn("_probe", xxhash64(*left_df.columns))
    timeline_df = checkpoint(
        hashed_df.unionByName(deduplicated_df, allowMissingColumns=True)
    )
    matched_df = add_running_aggregates(
        timeline_df,
        [key],
        [at, "_probe"],
        sample_range_buckets(timeline_df, key, [at, "_probe"]),
        before={name: (F.max, col(name))},
    )
    return matched_df.filter(isnotnull("_probe")).drop("_probe")


def add_global_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a zero-based global row number by `order`, which must have no ties.

    Rows are sorted and numbered within balanced range partitions, then offset by the row count of
    the preceding partitions. Only one summary row per partition is collected.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), name: monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min(name), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 1)
    rows_before = 0
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id] = rows_before - min_id
        rows_before += row_count
    return partitioned_df.withColumn(
        name, col(name) + get(lit(offsets), "_range")
    ).drop("_range")
