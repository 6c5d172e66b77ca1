"""Heavy-key detection and salted joins for skewed data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, isnull, lit, pmod, sequence, when

# A key is heavy above this row count. Only the most frequent keys are collected, so any omitted
# heavy key holds less than 1 / MAX_HEAVY_KEYS of the table and is processed without splitting.
HEAVY_KEY_ROW_THRESHOLD = 1_000
MAX_HEAVY_KEYS = 10_000

# Below the heavy-key threshold, so replicated lookup rows never outnumber the key's own rows.
_SALT_BUCKETS = 256


def is_heavy_key(df: DataFrame, key: str) -> Column:
    """Return a predicate matching the most frequent values of `key`. Runs a job to count them."""
    counts = df.groupBy(key).count().filter(col("count") > HEAVY_KEY_ROW_THRESHOLD)
    heavy_keys = [
        row[key] for row in counts.orderBy(desc("count")).take(MAX_HEAVY_KEYS)
    ]
    return when(isnull(key), None in heavy_keys).otherwise(col(key).isin(heavy_keys))


def salted_lookup(
    df: DataFrame, lookup: DataFrame, join_key: str, is_heavy: Column, salt_by: str
) -> DataFrame:
    """Left-join `df` to a lookup with one row per `join_key`, salting keys that match `is_heavy`.

    A heavy key's rows are hashed into salt buckets on the `salt_by` column, and its lookup row is
    replicated to every bucket. Other keys join as usual.
    """
    num_buckets = when(is_heavy, _SALT_BUCKETS).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(F.hash(salt_by), num_buckets))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_lookup, [join_key, "_salt"], "left").drop("_salt")
