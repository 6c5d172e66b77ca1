"""Find and collapse periodic runs (tandem repeats): spans that repeat the same words back to back.

A run of period q has many consecutive words that equal the word q positions later, so probes spaced
in proportion to q are guaranteed to hit it. Covering all periods takes about n log n probes (a
harmonic sum). Longest common extension (LCE) queries on both sides of a probe give the run's bounds.

Each text is processed within a single task, so nothing is shuffled or materialised.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, rtrim

from pisolake.llm.batches import (
    to_byte_buffers,
    lengths_to_offsets,
    iter_row_slices,
    concat_ranges,
)
from pisolake.llm.common_extensions import LongestCommonExtensionIndex
from pisolake.llm.words import split_words

_BATCH_BYTES = 2**20
_PROBES_AT_ONCE = 2**19
_RESULT_SCHEMA = (
    "runs array<struct<start bigint, length bigint, period bigint>>, kept binary"
)


@dataclass(frozen=True)
class PeriodicRunConfig:
    """Detection thresholds: a run spans at least `min_words` words and `min_repeats` periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("min_repeats must be at least 2.")


def collapse_periodic_runs(
    docs: DataFrame, config: PeriodicRunConfig = PeriodicRunConfig()
) -> DataFrame:
    """Add each text's maximal `runs` and a `collapsed_text` with each run reduced to one period.

    Each run has a `start` word index, a `length` and its smallest `period`. Runs may overlap or
    nest, and are sorted by start, then period. A word is removed if it falls after the first period
    of any run containing it, and the remaining words are joined by single spaces.

    Existing columns with those names are replaced and all others pass through. Rows are processed
    independently and never truncated, so ids may be null or duplicated and empty input returns no
    rows. Null, empty and blank texts have no runs and an empty `collapsed_text`.
    """

    def collapse_batch(texts: pa.Array) -> pa.Array:
        row_slices = iter_row_slices(to_byte_buffers(texts)[1], _BATCH_BYTES)
        return pa.concat_arrays(
            [_find_and_collapse_runs(texts[rows], config) for rows in row_slices]
        )

    runs_df = docs.withColumn(
        "runs", arrow_udf(collapse_batch, _RESULT_SCHEMA)(col("text").cast("binary"))
    )
    collapsed = rtrim(col("runs.kept").cast("string"))
    return runs_df.withColumns({"runs": col("runs.runs"), "collapsed_text": collapsed})


def find_runs(
    codes: np.ndarray, offsets: np.ndarray, config: PeriodicRunConfig
) -> np.ndarray:
    """Return the sorted starts, periods and ends of the runs in texts delimited by `offsets`."""
    # Unique sentinels around each text stop extensions from crossing text boundaries.
    boundaries = offsets + np.arange(len(offsets))
    symbols = np.insert(codes, offsets, -1 - np.arange(len(offsets)))
    forward_lce = LongestCommonExtensionIndex(symbols)
    backward_lce = LongestCommonExtensionIndex(symbols[::-1])

    run_batches = [np.empty((3, 0), np.int64)]
    for probes, periods in _iter_probe_batches(
        boundaries[:-1] + 1, np.diff(offsets), config
    ):
        is_match = symbols[probes] == symbols[probes + periods]
        probes = probes[is_match]
        periods = periods[is_match]
        reversed_probes = len(symbols) - probes
        starts = probes - backward_lce.extensions(
            reversed_probes, reversed_probes - periods
        )
        ends = probes + periods + forward_lce.extensions(probes, probes + periods)
        # When several probes hit the same run, only the first emits it.
        spacing = _probe_spacing(periods, config)
        should_emit = (ends - starts >= periods + spacing) & (probes - starts < spacing)
        run_batches.append(np.stack([starts, periods, ends])[:, should_emit])

    # Deduplicate by span: multiples of a run's smallest period match the same span.
    runs = np.unique(np.hstack(run_batches), axis=1)
    runs = runs[:, np.sort(np.unique(runs[::2], axis=1, return_index=True)[1])]
    runs[::2] -= np.searchsorted(boundaries, runs[0])
    return runs


def _probe_spacing(periods: np.ndarray, config: PeriodicRunConfig) -> np.ndarray:
    """Return the number of words in the shortest valid run that match the word one period later."""
    return np.maximum(config.min_words, config.min_repeats * periods) - periods


def _iter_probe_batches(
    starts: np.ndarray, sizes: np.ndarray, config: PeriodicRunConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the probe positions and periods for all texts in bounded batches."""
    max_periods = sizes // config.min_repeats
    periods = concat_ranges(np.ones_like(sizes), max_periods)
    spacing = _probe_spacing(periods, config)
    counts = (np.repeat(sizes, max_periods) - periods) // spacing
    grids = np.stack([np.repeat(starts, max_periods) - 1, spacing, periods])
    for batch in iter_row_slices(lengths_to_offsets(counts), _PROBES_AT_ONCE):
        origin, step, period = np.repeat(grids[:, batch], counts[batch], axis=1)
        yield origin + step * concat_ranges(
            np.ones_like(counts[batch]), counts[batch]
        ), period


def _find_and_collapse_runs(
    texts: pa.Array, config: PeriodicRunConfig
) -> pa.StructArray:
    words = split_words(texts)
    starts, periods, ends = find_runs(words.codes, words.offsets, config)
    run_offsets = np.searchsorted(starts, words.offsets).astype(np.int32)
    text_starts = np.repeat(words.offsets[:-1], np.diff(run_offsets))
    runs = pa.StructArray.from_arrays(
        [starts - text_starts, ends - starts, periods], ["start", "length", "period"]
    )

    n_positions = len(words.codes) + 1
    coverage_deltas = np.bincount(
        starts + periods, minlength=n_positions
    ) - np.bincount(ends, minlength=n_positions)
    keep_indices = np.flatnonzero(np.cumsum(coverage_deltas)[:-1] == 0)
    collapsed_texts = words.spell(
        keep_indices, np.searchsorted(keep_indices, words.offsets)
    )
    runs_per_text = pa.ListArray.from_arrays(run_offsets, runs)
    return pa.StructArray.from_arrays(
        [runs_per_text, collapsed_texts], ["runs", "kept"]
    )
