"""Word n-gram counts as sorted streams, using the layout of Heafield et al. (2013).

An n-gram's `key` is its words, each followed by a space. In key order, an n-gram immediately
precedes all of its extensions, so a sequential scan can count n-grams and match them to their
prefixes without a lookup table. The streams are sorted into balanced ranges, which avoids skew even
when one word starts a third of all n-grams.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_remove,
    col,
    concat,
    explode,
    lit,
    pmod,
    reverse,
    sequence,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from pisolake.llm.batches import (
    from_byte_buffers,
    to_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
    split_batches_by_size,
)
from pisolake.llm.corpus import group_round_robin
from pisolake.llm.sorted_ranges import (
    SAMPLES_PER_RANGE,
    KeyCounts,
    merge_runs,
    sort_into_ranges,
)
from pisolake.llm.words import WHITE_SPACE, TokenizedTexts, split_words
from pisolake.scaling.ordering import assign_range_buckets

# N-grams never span these punctuation marks or line breaks.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
# Each range is sized to hold the n-grams from roughly this many bytes of text.
RANGE_BYTES = 2 * 2**20

_IS_DELIMITER = np.isin(np.arange(256), list(PHRASE_DELIMITERS))
_BATCH_BYTES = 2 * 2**20
_BATCH_ROWS = 10_000
_SCANNED_KEYS = 2**16
_SAMPLED_BYTES, _SAMPLED_WORDS = 200, 5
_PREFIX_STATS_SCHEMA = "lang string, key string, count bigint, prefix_counts array<bigint>, extension bigint"


def count_ngrams(texts: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """Return `lang`, `key` and `count` for lowercased n-grams occurring at least `min_count` times.

    The empty key holds a language's total word count. Only the longest n-gram starting at each word
    of `text` is sorted; shorter ones are counted as its prefixes.
    """

    def count_range(runs: pa.Table) -> pa.Table:
        keys, counts = merge_runs(runs.to_pylist())
        chunks = (
            slice(start, start + _SCANNED_KEYS)
            for start in range(0, len(keys), _SCANNED_KEYS)
        )
        return pa.concat_tables(
            _count_prefixes(keys[chunk], counts[chunk], min_count) for chunk in chunks
        )

    # During counting, the hex-encoded language is prepended to each n-gram as an extra word.
    lang_prefix = concat(F.hex("lang"), lit(" ")).cast("binary").alias("lead")
    texts = texts.select(lang_prefix, col("text").cast("binary"))
    runs = sort_into_ranges(
        texts,
        partial(_extract_longest_ngrams, max_words=max_words),
        _sample_ngrams(texts),
    )
    key_parts = split(col("key").cast("string"), " ", 2)
    return (
        group_round_robin(runs, "range")
        .applyInArrow(count_range, "key binary, count bigint")
        .groupBy(
            unhex(key_parts[0]).cast("string").alias("lang"), key_parts[1].alias("key")
        )
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= min_count)
    )


def add_prefix_stats(counts: DataFrame) -> DataFrame:
    """Add `prefix_counts` (empty prefix first) and `extension`, the highest count of any extension.

    The few prefixes of each range's first key are replicated into that range, so ranges can be
    scanned independently.
    """
    bucketed = assign_range_buckets(counts, ["lang", "key"], "range")
    first_keys = bucketed.groupBy("range").agg(
        F.min(struct("lang", "key")).alias("head")
    )
    words = key_to_words(col("head.key"))
    prefixes = transform(
        words, lambda _, length: words_to_key(F.slice(words, 1, length))
    )
    boundary_prefixes = first_keys.select(
        "range", "head.lang", explode(prefixes).alias("key")
    )
    return (
        bucketed.unionByName(
            boundary_prefixes.join(counts.hint("merge"), ["lang", "key"])
        )
        .repartition("range")
        .sortWithinPartitions("range", "lang", "key")
        .mapInArrow(_compute_prefix_stats, _PREFIX_STATS_SCHEMA)
        .groupBy("lang", "key")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("count", "prefix_counts", "extension")
            )
        )
    )


def reverse_ngram_keys(counts: DataFrame) -> DataFrame:
    """Reverse the words of each key to convert between prefix order and suffix order."""
    return counts.withColumn("key", words_to_key(reverse(key_to_words(col("key")))))


def key_to_words(key: Column) -> Column:
    return array_remove(split(key, " "), "")


def words_to_key(words: Column) -> Column:
    return array_join(array_append(words, ""), " ")


def _sample_ngrams(texts: DataFrame) -> DataFrame:
    """Sample n-grams at a fixed byte stride, starting from a hash-based offset in each text."""

    def extract_second_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, offsets = _build_ngram_keys(batch, _SAMPLED_WORDS)
            yield pa.record_batch(
                {"key": keys.take(offsets[:-1][np.diff(offsets) > 1] + 1)}
            )

    stride = max(1, RANGE_BYTES // SAMPLES_PER_RANGE)
    text_length = F.length("text")
    start = pmod(F.hash("text"), lit(stride))
    positions = explode(
        when(start < text_length, sequence(start + 1, text_length, lit(stride)))
    )
    excerpt = substring("text", col("place"), _SAMPLED_BYTES).alias("text")
    excerpts = texts.withColumn("place", positions).select("lead", excerpt)
    return excerpts.mapInArrow(extract_second_ngrams, "key binary")


def _extract_longest_ngrams(
    batches: Iterator[pa.RecordBatch], max_words: int
) -> Iterator[KeyCounts]:
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        keys, _ = _build_ngram_keys(batch, max_words)
        if len(keys):
            yield keys, np.ones(len(keys), np.int64)


def _build_ngram_keys(
    batch: pa.RecordBatch, max_words: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the sort key of the longest n-gram at each word, and each text's word offsets."""
    words = split_words(
        batch["text"], lower=True, separators=WHITE_SPACE + PHRASE_DELIMITERS
    )
    lengths = np.minimum(
        _count_words_to_delimiter(words, to_byte_buffers(batch["text"])[0]), max_words
    )
    ngrams = words.spell(
        concat_ranges(np.arange(len(lengths)), lengths), lengths_to_offsets(lengths)
    )
    lang_prefixes = batch["lead"].take(
        np.repeat(np.arange(len(batch)), np.diff(words.offsets))
    )
    return (
        pc.binary_join_element_wise(
            lang_prefixes.cast(pa.binary()), ngrams, b"\n", b""
        ),
        words.offsets,
    )


def _count_words_to_delimiter(words: TokenizedTexts, data: np.ndarray) -> np.ndarray:
    """Count the words from each word to the next phrase delimiter or the end of its text."""
    phrase_starts = np.searchsorted(words.starts, np.flatnonzero(_IS_DELIMITER[data]))
    boundaries = np.sort(np.append(phrase_starts, words.offsets))
    return np.repeat(boundaries[1:], np.diff(boundaries)) - np.arange(len(words.codes))


def _count_prefixes(keys: pa.Array, counts: np.ndarray, min_count: int) -> pa.Table:
    """Sum the counts of sorted keys by word prefix.

    Prefixes of the first or last key may continue in an adjacent chunk, so their partial counts are
    emitted even when below `min_count`.
    """
    data, offsets = to_byte_buffers(keys)
    word_ends = np.append(0, np.flatnonzero(data == ord(" ")) + 1)
    word_offsets = np.searchsorted(word_ends, offsets, "right") - 1
    match_ends = (
        np.searchsorted(word_ends, _find_first_mismatches(data, offsets), "right") - 1
    )
    common_words = match_ends - word_offsets[:-1]
    cumulative_counts = lengths_to_offsets(counts)
    results = []
    for num_words in range(1, np.diff(word_offsets).max() + 1):
        group_starts = np.flatnonzero(common_words < num_words)
        sums = np.diff(cumulative_counts[np.append(group_starts, len(keys))])
        last_word = word_offsets[group_starts] + num_words
        is_candidate = sums >= min_count
        is_candidate[[0, -1]] = True
        keep_mask = is_candidate & (last_word <= word_offsets[group_starts + 1])
        results.append(
            (
                offsets[group_starts[keep_mask]],
                word_ends[last_word[keep_mask]],
                sums[keep_mask],
            )
        )
    starts, ends, sums = map(np.concatenate, zip(*results, strict=True))
    prefixes = from_byte_buffers(
        data[concat_ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
    )
    return pa.table({"key": prefixes, "count": sums})


def _find_first_mismatches(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offset in `data` where each non-empty string first differs from the previous one."""
    starts, lengths = offsets[:-1], np.diff(offsets)
    prev_lengths = np.append(0, lengths[:-1])
    mismatches = np.flatnonzero(
        np.append(data != data[concat_ranges(starts - prev_lengths, lengths)], True)
    )
    first_mismatches = mismatches[np.searchsorted(mismatches, starts)]
    return np.minimum(first_mismatches, starts + np.minimum(prev_lengths, lengths))


def _compute_prefix_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    count_fields = {
        "count": pa.int64(),
        "prefix_counts": pa.list_(pa.int64()),
        "extension": pa.int64(),
    }
    schema = pa.schema({"lang": pa.string(), "key": pa.string(), **count_fields})
    joined_rows = _merge_join_prefixes(
        row for batch in batches for row in batch.to_pylist()
    )
    while rows := list(islice(joined_rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _merge_join_prefixes(sorted_rows: Iterable[dict]) -> Iterator[dict]:
    """Merge-join n-grams with their (n-1)-gram prefixes, using one stack entry per length."""

    def has_prefix(row: dict, prefix: dict) -> bool:
        is_same_group = (
            row["range"] == prefix["range"] and row["lang"] == prefix["lang"]
        )
        return is_same_group and row["key"].startswith(prefix["key"])

    stack = []
    for row in sorted_rows:
        while stack and not has_prefix(row, stack[-1]):
            yield stack.pop()
        if stack:
            stack[-1]["extension"] = max(stack[-1]["extension"], row["count"])
        stack.append(
            row | {"prefix_counts": [entry["count"] for entry in stack], "extension": 0}
        )
    yield from stack
