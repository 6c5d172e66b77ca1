"""Token totals by source, language and tokenizer version, updated incrementally by signed deltas.

A ledger stores each document's current counts. A batch of changes adds its new counts and subtracts
the ledger's counts for the same documents, so only changed texts are tokenized and the totals are
never recomputed. The ledger, totals and batch id are committed atomically, which makes it safe to
retry a completed or partially processed batch.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from pisolake.llm.batches import split_batches_by_size
from pisolake.llm.tokens import BATCH_BYTES, Encoder, TokenizerFile
from pisolake.scaling.probes import filter_by_keys
from pisolake.scaling.rows import get_latest_records
from pisolake.sources.lake import Lake
from pisolake.sources.scratch import write_scratch_table
from pisolake.sources.tables import Table

_GROUP_COLUMNS = ("source", "lang", "tokenizer_version")
_METRIC_COLUMNS = ("n_documents", "n_tokens")
_COUNTS_SCHEMA = "source string, lang string, tokenizer_version string, n_documents bigint, n_tokens bigint"

TOKEN_TOTALS = Table("token_totals", _COUNTS_SCHEMA, key=_GROUP_COLUMNS)
# A deleted document stays in the ledger with counts of zero.
TOKEN_LEDGER = Table(
    "token_ledger",
    f"doc_id bigint, {_COUNTS_SCHEMA}",
    key=("doc_id", "tokenizer_version"),
)
BATCHES = Table("token_batches", "batch_id string", key=("batch_id",))


def count_tokens(docs: DataFrame, tokenizers: Sequence[TokenizerFile]) -> DataFrame:
    """Return one ledger row per input row and tokenizer. Null and empty texts have zero tokens."""
    encoders = {
        tokenizer.version: tokenizer.on_workers(docs.sparkSession)
        for tokenizer in tokenizers
    }
    input_df = docs.select(col("doc_id").cast("bigint"), "source", "lang", "text")
    return input_df.mapInArrow(
        partial(_count_batch_tokens, encoders=encoders), TOKEN_LEDGER.schema
    )


def apply_batch(
    lake: Lake,
    batch_id: str,
    tokenizers: Sequence[TokenizerFile],
    docs: DataFrame,
    deleted_ids: DataFrame | None = None,
) -> DataFrame:
    """Upsert the token counts of `docs`, subtract those of `deleted_ids`, and return TOKEN_TOTALS.

    A batch whose id is already committed is a no-op. An update may change a document's source or
    language, and replaces its counts for the given tokenizers. A delete applies to all tokenizers,
    takes precedence over an update in the same batch, and ignores unknown ids.

    Rows with the same `doc_id` are deduplicated to the one with the most tokens, with ties broken by
    the greatest source and language. Rows with a null `doc_id` are all counted and can never be
    updated. A null source or language is a regular grouping value. Texts are never truncated, other
    columns are ignored, and an empty batch leaves the totals unchanged.
    """
    if not lake.read_or_empty(BATCHES).filter(col("batch_id") == batch_id).isEmpty():
        return lake.read(TOKEN_TOTALS)

    ledger = lake.read_or_empty(TOKEN_LEDGER)
    counts = write_scratch_table(count_tokens(docs, tokenizers))
    new_entries = get_latest_records(
        counts.dropna(subset="doc_id"), TOKEN_LEDGER.key, ["n_tokens"]
    )
    if deleted_ids is not None:
        delete_keys = write_scratch_table(deleted_ids.select("doc_id").distinct())
        tombstones = filter_by_keys(ledger, delete_keys).withColumns(
            dict.fromkeys(_METRIC_COLUMNS, lit(0))
        )
        new_entries = new_entries.join(
            delete_keys.hint("merge"), "doc_id", "anti"
        ).unionByName(tombstones)
    new_entries = write_scratch_table(new_entries)

    previous_entries = filter_by_keys(ledger, new_entries.select(*TOKEN_LEDGER.key))
    deltas = new_entries.unionByName(counts.filter(isnull("doc_id"))).unionByName(
        previous_entries.withColumns({name: -col(name) for name in _METRIC_COLUMNS})
    )
    lake.commit(
        replace={TOKEN_TOTALS: add_deltas(lake.read_or_empty(TOKEN_TOTALS), deltas)},
        upsert={
            TOKEN_LEDGER: new_entries,
            BATCHES: lake.spark.range(0, 1, 1, 1).select(
                lit(batch_id).alias("batch_id")
            ),
        },
    )
    return lake.read(TOKEN_TOTALS)


def add_deltas(totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add signed deltas to the group totals, dropping groups with no remaining documents."""
    combined = totals.select(TOKEN_TOTALS.columns).unionByName(
        deltas.select(TOKEN_TOTALS.columns)
    )
    new_totals = combined.groupBy(*_GROUP_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    )
    return new_totals.filter(col("n_documents") != 0)


def _count_batch_tokens(
    batches: Iterator[pa.RecordBatch], encoders: Mapping[str, Callable[[], Encoder]]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
        for version, get_encoder in encoders.items():
            constants = [pa.repeat(value, len(batch)) for value in (version, 1)]
            columns = [
                *batch.columns[:3],
                *constants,
                get_encoder().count(batch["text"]),
            ]
            yield pa.record_batch(
                columns, ["doc_id", *_GROUP_COLUMNS, *_METRIC_COLUMNS]
            )
