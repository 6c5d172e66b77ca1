"""Represent texts as sets of word shingles, sorted by ascending document frequency in the corpus.

Shingles are 64-bit hashes, and their counts are exact. Texts are processed in blocks, and counts
are pre-aggregated per block before the shuffle, so very common shingles cause no skew. Only
shingles that occur in two or more texts are joined back to the blocks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, octet_length

from pisolake.llm.batches import (
    from_byte_buffers,
    to_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
    split_batches_by_size,
)
from pisolake.llm.corpus import group_round_robin
from pisolake.llm.words import split_words
from pisolake.sources.scratch import write_scratch_table

# Bytes of text that a task shingles at once, and bytes of text per aggregation bucket.
BLOCK_BYTES = 2 * 2**20
BUCKET_BYTES = 2 * 2**20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_COUNTS_SCHEMA = "block bigint, shingles binary, counts binary"
_SHINGLE_SETS_SCHEMA = "node bigint, size bigint, prefix array<bigint>, shared binary"


def materialize_text_blocks(texts_df: DataFrame) -> DataFrame:
    """Write binary `text` rows to a scratch table with a unique `node`, `n_bytes` and `block`."""

    def assign_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", BLOCK_BYTES):
            yield batch.append_column("block", pa.repeat(batch["node"][0], len(batch)))

    new_columns = {
        "node": monotonically_increasing_id(),
        "n_bytes": octet_length("text"),
    }
    nodes_df = texts_df.withColumns(new_columns)
    return write_scratch_table(
        nodes_df.mapInArrow(
            assign_block_ids, f"{nodes_df.schema.toDDL()}, block bigint"
        )
    )


def build_shingle_sets(
    blocks: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return each `node` with its set `size`, its `prefix` and its `shared` shingles.

    Prefix filtering: two sets with a similarity of at least `min_percent` must share one of their
    rarest shingles. The prefix lists those, excluding any that are unique to the text. If the
    prefix is empty, the set cannot be similar to any other and `shared` is left empty too.
    """
    buckets = 1 + (blocks.agg(F.sum("n_bytes")).first()[0] or 0) // BUCKET_BYTES
    count_shingles = partial(
        _count_block_shingles, shingle_words=shingle_words, buckets=buckets
    )
    partial_counts_df = blocks.select("block", "text").mapInArrow(
        count_shingles, f"{_SHINGLE_COUNTS_SCHEMA}, bucket bigint"
    )
    by_bucket = group_round_robin(partial_counts_df, "bucket")
    doc_freqs_df = write_scratch_table(
        by_bucket.applyInArrow(_aggregate_shared_shingles, _SHINGLE_COUNTS_SCHEMA)
    )

    def sort_shingles(texts: pa.Table, doc_freqs: pa.Table) -> pa.Table:
        return _sort_shingles_by_frequency(texts, doc_freqs, shingle_words, min_percent)

    by_block = blocks.select("block", "node", "text").groupBy("block")
    return write_scratch_table(
        by_block.cogroup(doc_freqs_df.groupBy("block")).applyInArrow(
            sort_shingles, _SHINGLE_SETS_SCHEMA
        )
    )


def distinct_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles as a flat array with per-text offsets.

    A text with fewer than `shingle_words` words produces a single shingle of all its words.
    """
    words = split_words(texts, lower=True)
    hashes = words.hashes()
    n_words = np.diff(words.offsets)
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = np.repeat(words.offsets[1:], counts)
    shingles = np.zeros(len(starts), np.uint64)
    for shift in range(shingle_words):
        shingles += hashes.take(starts + shift, mode="clip") * (starts + shift < ends)
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> 29

    shingles = shingles.view(np.int64)
    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def unpack(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary values into a flat array of 64-bit integers with per-value offsets."""
    data, offsets = to_byte_buffers(pa.chunked_array(packed).combine_chunks())
    return np.require(data.view(np.int64), requirements="A"), offsets // 8


def _count_block_shingles(
    batches: Iterator[pa.RecordBatch], shingle_words: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct shingles and their partial document counts for each block and bucket."""
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        for block_id in np.unique(block_ids):
            block_shingles, _ = distinct_shingles(
                batch["text"].filter(block_ids == block_id), shingle_words
            )
            shingles, counts = np.unique(block_shingles, return_counts=True)
            bucket_ids, starts = np.unique(
                (shingles >> 32) * buckets >> 32, return_index=True
            )
            offsets = np.append(starts, len(shingles))
            packed = (
                from_byte_buffers(values, offsets) for values in (shingles, counts)
            )
            columns = [np.full(len(bucket_ids), block_id), *packed, bucket_ids]
            yield pa.record_batch(columns, ["block", "shingles", "counts", "bucket"])


def _aggregate_shared_shingles(tallies: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts; return each block's shared shingles and their frequencies."""
    (shingles, offsets), (counts, _) = unpack(tallies["shingles"]), unpack(
        tallies["counts"]
    )
    shingle_ids = np.unique(shingles, return_inverse=True)[1]
    doc_freqs = np.bincount(shingle_ids, counts).astype(np.int64)[shingle_ids]
    shared_indices = np.flatnonzero(doc_freqs > 1)
    offsets = np.searchsorted(shared_indices, offsets)
    packed = (
        from_byte_buffers(values[shared_indices], offsets)
        for values in (shingles, doc_freqs)
    )
    result = pa.table([tallies["block"], *packed], ["block", "shingles", "counts"])
    return result.filter(np.diff(offsets) > 0)


def _sort_shingles_by_frequency(
    texts: pa.Table, doc_freqs: pa.Table, shingle_words: int, min_percent: int
) -> pa.Table:
    shingles, offsets = distinct_shingles(texts["text"].combine_chunks(), shingle_words)
    freq_indices = pc.index_in(shingles, pa.array(unpack(doc_freqs["shingles"])[0]))
    freq_indices = freq_indices.fill_null(-1).to_numpy()
    sizes = np.diff(offsets)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    n_shared = np.bincount(rows[freq_indices >= 0], minlength=len(sizes))
    min_overlap = -(-min_percent * sizes // 100)
    prefix_sizes = np.clip(n_shared - min_overlap + 1, 0, n_shared)

    shared_indices = np.flatnonzero((freq_indices >= 0) & (prefix_sizes[rows] > 0))
    shared_indices = shared_indices[
        np.lexsort(
            [
                unpack(doc_freqs["counts"])[0][freq_indices[shared_indices]],
                rows[shared_indices],
            ]
        )
    ]
    shared = shingles[shared_indices]
    offsets = lengths_to_offsets(n_shared * (prefix_sizes > 0))
    prefixes = pa.ListArray.from_arrays(
        lengths_to_offsets(prefix_sizes).astype(np.int32),
        shared[concat_ranges(offsets[:-1], prefix_sizes)],
    )
    columns = [texts["node"], sizes, prefixes, from_byte_buffers(shared, offsets)]
    return pa.table(columns, ["node", "size", "prefix", "shared"])
