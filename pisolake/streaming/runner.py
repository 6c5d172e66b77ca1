"""Helpers for running streaming queries with the `availableNow` trigger."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pisolake.sources.lake import Lake
from pisolake.sources.layers import apply_changes
from pisolake.sources.scratch import checkpoint
from pisolake.sources.tables import Table

# State never expires, so use RocksDB to keep it on disk rather than on the executor heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def process_available_batches(
    stream: DataFrame, lake: Lake, name: str, process_batch: Callable[[DataFrame], None]
) -> None:
    """Process all available files, passing each batch's new or updated rows to `process_batch`.

    Offsets and state are checkpointed to `_streams/<name>` under the lake's output, and the next
    call resumes from there. The last batch is replayed after a crash, so `process_batch` must be
    idempotent.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{lake.output}/_streams/{name}")
        .trigger(availableNow=True)
        .foreachBatch(lambda batch_df, _batch_id: process_batch(batch_df))
    )
    with _configure_state_store(stream.sparkSession):
        writer.start().awaitTermination()


def upsert_stream(
    lake: Lake,
    table: Table,
    stream: DataFrame,
    filter_updates: Callable[[DataFrame], DataFrame] = lambda updates: updates,
) -> DataFrame:
    """Apply `filter_updates` to each batch, upsert the result and return the table."""
    process_available_batches(
        stream,
        lake,
        table.name,
        lambda updates: lake.commit(upsert={table: filter_updates(updates)}),
    )
    return lake.read_or_empty(table)


def upsert_stream_with_summary(
    lake: Lake,
    detail_table: Table,
    stream: DataFrame,
    summary_table: Table,
    summarize: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Upsert a detail table and its summary in one commit per batch, and return the summary.

    `summarize(all_rows, changed_rows)` returns the summary rows affected by the changed rows.
    """

    def upsert_batch(updates: DataFrame) -> None:
        existing = lake.read_or_empty(detail_table)
        # Adaptive query execution is disabled in a stateful stream's session, so the rebalance
        # before a write would be skipped and every task would write a file per date partition.
        # A union runs in the session of its left input, which here is the lake's session.
        updates = existing.limit(0).unionByName(checkpoint(updates))
        merged = apply_changes(detail_table, [existing, updates], updates.count())
        lake.commit(
            upsert={detail_table: updates, summary_table: summarize(merged, updates)}
        )

    process_available_batches(stream, lake, summary_table.name, upsert_batch)
    return lake.read_or_empty(summary_table)


@contextmanager
def _configure_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store settings that are not already set on the session."""
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
