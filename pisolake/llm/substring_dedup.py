"""Exact substring deduplication: remove every long byte string that is repeated in a corpus.

The suffix array of a whole corpus does not fit on one machine, so it is partitioned by content:

1. Split texts into segments such that all occurrences of a substring have the same anchor. Only the
   segments' hashes are stored. An anchor that occurs once can't be part of any duplicate.
2. Count and deduplicate the remaining segments, fetching the bytes of each distinct one once.
3. Shuffle all segments of an anchor into one small shard, whose suffix array indexes the start of
   every window. Adjacent suffixes with a long enough common prefix are occurrences of one substring.
4. If an anchor has too many distinct segments for one shard, split them again with a longer anchor.

The same search finds passages of a minimum word count that are shared between documents. Each word
is then encoded as a four-byte symbol, and a substring only counts if its occurrences have multiple
owners (source documents).
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from pisolake.llm.anchors import split_into_segments
from pisolake.llm.batches import (
    to_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
    split_batches_by_size,
)
from pisolake.llm.corpus import (
    DOCUMENT_KEY,
    join_document_results,
    document_key_columns,
    skew_safe_join,
    text_or_empty,
)
from pisolake.llm.suffix_arrays import build_lcp_array, build_suffix_array
from pisolake.llm.words import split_words
from pisolake.sources.scratch import write_scratch_table

MIN_BYTES = 400
SHARD_BYTES = 256 * 1024

# Anchor length as a fraction of the match length, per level. At the last level, each anchor
# identifies a single substring.
_ANCHOR_LENGTH_RATIOS = (0.16, 0.75, 1)
_BATCH_BYTES = 2 * 2**20
_WORD_BYTES = 4
# Sentinel owner for content found in multiple documents. Also assigned to every text when
# duplicates within a single document count.
_MULTIPLE_OWNERS = 0

# Encodes texts as a flat array of symbols to search, plus the offsets of the text boundaries.
SymbolEncoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_TEXT_KEY = ["text_a", "text_b"]
_SEGMENT_KEY = ["anchor", "digest"]
_SEGMENTS_SCHEMA = (
    "text_a bigint, text_b bigint, copies bigint, owner bigint, "
    "start int, length int, anchor bigint, digest bigint, occurrences int"
)
_DISTINCT_SEGMENTS_SCHEMA = "anchor bigint, digest bigint, copies bigint, owner bigint, crowded boolean, data binary"
_SPANS_SCHEMA = "anchor bigint, digest bigint, first int, end int"


class _MatchWindow(NamedTuple):
    """Minimum match length, as a number of `symbols` of `width` bytes each."""

    symbols: int
    width: int = 1

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbols and offsets of texts already encoded as `width`-byte symbols."""
        data, offsets = to_byte_buffers(texts)
        return data.view(f"u{self.width}"), offsets // self.width


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    shared_words: int | None = None,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `min_bytes` that also occurs elsewhere.

    All occurrences are removed, including overlapping ones within a document. Adds `removed_spans`
    (maximal byte ranges [`start`, `end`)), `kept_bytes` and `kept_text`, in which a partially removed
    character becomes U+FFFD. Existing columns with those names are replaced; all others pass through.

    If `shared_words` is set, also adds `shared_spans`: the maximal word ranges covered by n-grams of
    that length that also occur in another document. Words are split on ASCII whitespace and compared
    by 32-bit hash. For this column, rows with the same id and text count as one document.

    Returns one row per input row, and none for empty input. Null text is treated as empty, `doc_id`
    may be null or duplicated, and duplicate rows count as separate occurrences. Texts are never
    truncated. `shard_bytes` bounds memory usage and does not affect the result.
    """
    if min_bytes < 1 or (shared_words is not None and shared_words < 1):
        raise ValueError("min_bytes and shared_words must be at least 1.")
    text_bytes = text_or_empty().cast("binary")
    window = _MatchWindow(min_bytes)
    duplicates = _find_duplicate_substrings(
        docs, window.read, lit(_MULTIPLE_OWNERS), window, shard_bytes
    )
    doc_spans = write_scratch_table(
        duplicates.withColumnRenamed("spans", "removed_spans")
    )
    if shared_words:
        shared_passages = _find_shared_passages(docs, shared_words, shard_bytes)
        doc_spans = write_scratch_table(
            doc_spans.join(shared_passages, _TEXT_KEY, "full")
        )
    span_columns = doc_spans.columns[len(_TEXT_KEY) :]
    return (
        join_document_results(docs, doc_spans.toDF(*DOCUMENT_KEY, *span_columns))
        .withColumns({name: coalesce(name, array()) for name in span_columns})
        .withColumn(
            "kept_bytes",
            arrow_udf(_remove_spans, "binary")(text_bytes, "removed_spans"),
        )
        .withColumn("kept_text", make_valid_utf8(col("kept_bytes").cast("string")))
    )


def _find_shared_passages(
    docs: DataFrame, min_words: int, shard_bytes: int
) -> DataFrame:
    window = _MatchWindow(min_words, _WORD_BYTES)
    duplicates = _find_duplicate_substrings(
        docs, _encode_words, document_key_columns()[1], window, shard_bytes
    )
    spans = col("spans").cast("array<struct<start bigint, end bigint>>")
    return duplicates.select(*_TEXT_KEY, spans.alias("shared_spans"))


def _find_duplicate_substrings(
    docs: DataFrame,
    spell: SymbolEncoder,
    owner: Column,
    window: _MatchWindow,
    shard_bytes: int,
) -> DataFrame:
    value_columns = (
        lit(1).cast("bigint"),
        owner.cast("bigint"),
        text_or_empty().cast("binary"),
    )
    texts = docs.select(*document_key_columns(), *value_columns).toDF(
        *_TEXT_KEY, "copies", "owner", "data"
    )
    anchor_lengths = [
        max(1, int(ratio * window.symbols)) for ratio in _ANCHOR_LENGTH_RATIOS
    ]
    return _find_repeated_spans(texts, spell, window, anchor_lengths, shard_bytes)


def _find_repeated_spans(
    texts: DataFrame,
    spell: SymbolEncoder,
    window: _MatchWindow,
    anchor_lengths: Sequence[int],
    shard_bytes: int,
) -> DataFrame:
    """Return each text's maximal `spans` of duplicate content, counting each text `copies` times."""
    anchor_length, *remaining_lengths = anchor_lengths
    extract_metadata = partial(
        _extract_segment_metadata,
        spell=spell,
        window=window,
        anchor_length=anchor_length,
    )
    segments = write_scratch_table(texts.mapInArrow(extract_metadata, _SEGMENTS_SCHEMA))
    is_repeated = expr("sum(copies * occurrences) > 1") & (
        _aggregate_owner() == _MULTIPLE_OWNERS
    )
    anchors = segments.groupBy("anchor").agg(is_repeated.alias("recurs"))
    candidates = write_scratch_table(
        skew_safe_join(segments, anchors.filter("recurs"), ["anchor"], "semi")
    )
    distinct_segments = _deduplicate_segments(
        candidates, texts, spell, shard_bytes // window.width
    )

    needs_split = col("crowded") & lit(bool(remaining_lengths))
    spans = (
        distinct_segments.filter(~needs_split)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_search_shards, window=window, shard_bytes=shard_bytes),
            _SPANS_SCHEMA,
        )
    )
    skewed_segments = (
        distinct_segments.filter(needs_split).drop("crowded").toDF(*texts.columns)
    )
    if not skewed_segments.isEmpty():
        nested_spans = _find_repeated_spans(
            skewed_segments, window.read, window, remaining_lengths, shard_bytes
        )
        spans = spans.union(nested_spans.select(*_TEXT_KEY, inline("spans")))
    matches = skew_safe_join(candidates, spans, _SEGMENT_KEY)
    return _merge_overlapping_spans(
        matches.selectExpr(*_TEXT_KEY, "start + first AS start", "start + end AS end")
    )


def _aggregate_owner() -> Column:
    return when(F.min("owner") == F.max("owner"), F.min("owner")).otherwise(
        _MULTIPLE_OWNERS
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans.

    With starts and ends sorted separately, there is a gap wherever a start exceeds the previous end.
    """
    distinct_spans = collect_set(struct("start", "end"))
    starts = col("start")
    ends = col("end")
    merged_spans = zip_with(
        F.filter(starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))),
        F.filter(
            ends, lambda end, i: (i == size(ends) - 1) | (get(starts, i + 1) > end)
        ),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    sorted_bounds = (
        sort_array(distinct_spans[field]).alias(field) for field in ("start", "end")
    )
    return (
        spans.groupBy(*_TEXT_KEY)
        .agg(*sorted_bounds)
        .select(*_TEXT_KEY, merged_spans.alias("spans"))
    )


def _deduplicate_segments(
    segments: DataFrame, texts: DataFrame, spell: SymbolEncoder, shard_symbols: int
) -> DataFrame:
    """Return each distinct segment with its `data`, its `copies` and an anchor skew flag (`crowded`)."""
    distinct_segments = segments.groupBy(*_SEGMENT_KEY).agg(
        F.sum("copies").alias("copies"),
        _aggregate_owner().alias("owner"),
        F.min(struct(*_TEXT_KEY, "start", "length")).alias("place"),
    )
    distinct_segments = write_scratch_table(
        distinct_segments.select(*_SEGMENT_KEY, "copies", "owner", "place.*")
    )
    anchor_skew = distinct_segments.groupBy("anchor").agg(
        (F.sum("length") > shard_symbols).alias("crowded")
    )
    request_struct = struct(
        *_SEGMENT_KEY, "copies", "owner", isnotnull("crowded"), "start", "length"
    )
    requests = (
        skew_safe_join(
            distinct_segments, anchor_skew.filter("crowded"), ["anchor"], "left"
        )
        .groupBy(*_TEXT_KEY)
        .agg(collect_list(request_struct).alias("wanted"))
    )
    requested_texts = texts.join(requests, _TEXT_KEY).select("data", "wanted")
    return write_scratch_table(
        requested_texts.mapInArrow(
            partial(_fetch_segment_data, spell=spell), _DISTINCT_SEGMENTS_SCHEMA
        ).distinct()
    )


def _extract_segment_metadata(
    batches: Iterator[pa.RecordBatch],
    spell: SymbolEncoder,
    window: _MatchWindow,
    anchor_length: int,
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "data", _BATCH_BYTES):
        data, offsets = spell(batch["data"])
        if chunks := list(
            split_into_segments(data, offsets, window.symbols, anchor_length)
        ):
            row_indices, starts, ends, anchors, counts = map(
                np.concatenate, zip(*chunks, strict=True)
            )
            byte_slices = map(
                slice, *((bounds * window.width).tolist() for bounds in (starts, ends))
            )
            segment_bytes = map(data.view(np.uint8).data.__getitem__, byte_slices)
            columns = {
                name: batch[name].take(row_indices)
                for name in (*_TEXT_KEY, "copies", "owner")
            } | {
                "start": (starts - offsets[row_indices]).astype(np.int32),
                "length": (ends - starts).astype(np.int32),
                "anchor": anchors,
                "digest": np.fromiter(
                    map(xxh3_64_intdigest, segment_bytes), np.uint64
                ).view(np.int64),
                "occurrences": counts.astype(np.int32),
            }
            yield pa.record_batch(columns)


def _fetch_segment_data(
    batches: Iterator[pa.RecordBatch], spell: SymbolEncoder
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "data", _BATCH_BYTES):
        data, offsets = spell(batch["data"])
        *metadata_columns, starts, lengths = batch["wanted"].flatten().flatten()
        starts = np.repeat(offsets[:-1], batch["wanted"].value_lengths()) + starts
        bounds = zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
        segment_bytes = pa.array(
            [data[start:end].tobytes() for start, end in bounds], pa.binary()
        )
        names = [*_SEGMENT_KEY, "copies", "owner", "crowded", "data"]
        yield pa.record_batch([*metadata_columns, segment_bytes], names)


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: _MatchWindow, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pack whole anchor groups into shards of at most twice `shard_bytes`, and search each shard."""
    shard, n_bytes = [], 0
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, segments in groupby(rows, itemgetter("anchor")):
        for segment in segments:
            shard.append(segment)
            n_bytes += len(segment["data"])
        if n_bytes >= shard_bytes:
            yield _search_shard(shard, window)
            shard, n_bytes = [], 0
    if shard:
        yield _search_shard(shard, window)


def _search_shard(segments: list[dict], window: _MatchWindow) -> pa.RecordBatch:
    """Return the spans of each segment that are covered by windows occurring at least twice."""

    def get_column(name: str) -> np.ndarray:
        return np.array([segment[name] for segment in segments])

    text = np.frombuffer(b"".join(segment["data"] for segment in segments), np.uint8)
    sizes = np.array([len(segment["data"]) // window.width for segment in segments])
    offsets = lengths_to_offsets(sizes)
    depth = window.symbols * window.width
    # Skip windows that cross a segment boundary: they belong to another segment or are invalid.
    starts = concat_ranges(offsets[:-1], sizes - window.symbols + 1)
    suffix_array = build_suffix_array(text, depth, starts * window.width)
    group_starts = np.flatnonzero(build_lcp_array(text, suffix_array, depth) < depth)

    positions = suffix_array // window.width
    segment_indices = np.repeat(np.arange(len(segments), dtype=np.int32), sizes)[
        positions
    ]
    owners = get_column("owner")[segment_indices]
    min_owner, max_owner = (
        ufunc.reduceat(owners, group_starts) for ufunc in (np.minimum, np.maximum)
    )
    is_repeated = (
        np.add.reduceat(get_column("copies")[segment_indices], group_starts) > 1
    )
    is_repeated &= (min_owner < max_owner) | (min_owner == _MULTIPLE_OWNERS)
    # Merge consecutive windows within a segment into a single span.
    match_positions = np.sort(
        positions[
            np.repeat(is_repeated, np.diff(group_starts, append=len(suffix_array)))
        ]
    )
    row_indices = np.searchsorted(offsets, match_positions, "right") - 1
    run_starts = np.flatnonzero(np.diff(match_positions + row_indices, prepend=-2) > 1)
    row_indices, run_lengths = row_indices[run_starts], np.diff(
        run_starts, append=len(match_positions)
    )
    span_starts = match_positions[run_starts] - offsets[row_indices]
    columns = {name: get_column(name)[row_indices] for name in _SEGMENT_KEY}
    columns["first"] = span_starts.astype(np.int32)
    columns["end"] = (span_starts + run_lengths + window.symbols - 1).astype(np.int32)
    return pa.record_batch(columns)


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return words.hashes().astype(f"u{_WORD_BYTES}"), words.offsets


def _remove_spans(texts: pa.Array, removed_spans: pa.Array) -> pa.Array:
    results = []
    for text, spans in zip(texts, removed_spans.to_pylist(), strict=True):
        data, chunks, offset = text.as_py(), [], 0
        for span in spans:
            chunks.append(data[offset : span["start"]])
            offset = span["end"]
        results.append(b"".join([*chunks, data[offset:]]))
    return pa.array(results, pa.binary())
