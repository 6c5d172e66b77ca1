"""Merge-on-read and compaction for tables stored as a base snapshot plus change sets.

A layer is only rewritten along with a comparable number of newer rows, so the rows written grow
as O(n log n) in the number of changed rows, regardless of table size.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pisolake.scaling.probes import broadcast_if_small
from pisolake.scaling.rows import get_latest_records
from pisolake.sources.tables import Table

# Number of similarly sized change sets that are compacted into one.
COMPACTION_FAN_IN = 4
# Rewrite the full table once the changes reach both this fraction of its rows and this row count.
FULL_REWRITE_RATIO = 0.5
MIN_REWRITE_ROWS = 10_000


def apply_changes(
    table: Table, layers: Sequence[DataFrame], changed_row_count: int
) -> DataFrame:
    """Upsert each later layer, in order, into the first layer by the table's key.

    `changed_row_count` is the total number of rows in the later layers.
    """
    base_df, *change_sets = (df.select(table.columns) for df in layers)
    if not change_sets:
        return base_df
    numbered_dfs = [
        df.withColumn("_set", lit(index)) for index, df in enumerate(change_sets)
    ]
    changes_df = reduce(DataFrame.union, numbered_dfs)
    unchanged_df = base_df.join(
        broadcast_if_small(changes_df.select(*table.key), changed_row_count),
        [*table.key],
        "anti",
    )
    if len(change_sets) > 1:
        changes_df = get_latest_records(changes_df, table.key, ["_set"])
    return unchanged_df.select(table.columns).union(changes_df.drop("_set"))


def count_layers_to_compact(
    layers: Sequence[str], count_rows: Callable[[str], int]
) -> int:
    """Count the newest layers to compact into the next change set (all for a full rewrite)."""
    row_counts = [max(1, count_rows(layer)) for layer in layers[1:]]
    if sum(row_counts) >= MIN_REWRITE_ROWS and sum(
        row_counts
    ) >= FULL_REWRITE_RATIO * count_rows(layers[0]):
        return len(layers)
    for num_layers in range(len(row_counts), COMPACTION_FAN_IN - 2, -1):
        if (
            sum(row_counts[-num_layers:])
            >= (COMPACTION_FAN_IN - 1) * row_counts[-num_layers]
        ):
            return num_layers
    return 0
