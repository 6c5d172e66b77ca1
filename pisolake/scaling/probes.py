"""Key lookups in a large table, with a strategy chosen by the number of keys in the batch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

# Maximum keys to push down as an IN filter, which lets the scan skip non-matching row groups.
MAX_IN_LIST_KEYS = 1_000
# Maximum keys to broadcast to the executors (roughly 10 MB).
MAX_BROADCAST_KEYS = 250_000


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that match a `keys_df` row on all its columns. Nulls never match.

    `df` is only shuffled if there are too many keys to broadcast. The keys are counted first, so
    materialize them if they are expensive to compute.
    """
    size = keys_df.count()
    if len(keys_df.columns) == 1 and size <= MAX_IN_LIST_KEYS:
        return df.filter(
            col(keys_df.columns[0]).isin([key for (key,) in keys_df.dropna().collect()])
        )
    return df.join(
        broadcast_if_small(keys_df, size), keys_df.columns, "left_semi"
    ).select(df.columns)


def broadcast_if_small(keys_df: DataFrame, size: int) -> DataFrame:
    """Hint a broadcast join if the row count `size` is small enough, else a sort-merge join.

    Spark's size estimate is far too low for a few columns of a wide or well-compressed table.
    """
    return broadcast(keys_df) if size <= MAX_BROADCAST_KEYS else keys_df.hint("merge")
