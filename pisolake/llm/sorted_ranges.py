"""External distribution sort for large numbers of short keys, summing the counts of equal keys.

Spark's per-row overhead would be several times the size of a key, so each task sorts its keys
locally and shuffles them as compressed runs, one per range. Each pass splits a range into at most
FAN_OUT subranges, which keeps runs long at any scale: two passes give a million ranges, and three
give a billion.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    isnull,
    lit,
    sort_array,
)

from pisolake.llm.batches import from_byte_buffers, to_byte_buffers
from pisolake.scaling.ordering import add_global_row_number
from pisolake.sources.scratch import write_scratch_table

FAN_OUT = 1024
# Number of distinct sampled keys that each range covers.
SAMPLES_PER_RANGE = 16

# Binary keys and their counts. Each key ends with a newline and contains no other newline.
KeyCounts = tuple[pa.Array, np.ndarray]

_MERGED_BYTES = 16 * 2**20
_RUNS_SCHEMA = "range bigint, size bigint, n_bytes bigint, packed binary"


def sort_into_ranges(
    df: DataFrame,
    extract_keys: Callable[[Iterator[pa.RecordBatch]], Iterator[KeyCounts]],
    sample: DataFrame,
) -> DataFrame:
    """Range-partition the keys extracted from `df` into sorted runs.

    Group the result by `range` to get the input for `merge_runs`. `sample` must have a binary `key`
    column, and only affects how balanced the ranges are.
    """
    numbered = add_global_row_number(
        write_scratch_table(sample.select("key").distinct()), ["key"], "number"
    )
    lower_bounds = numbered.filter(col("number") % SAMPLES_PER_RANGE == 0)
    lower_bounds = lower_bounds.select(
        _integer_divide("number", SAMPLES_PER_RANGE).alias("range"), "key"
    )
    n_ranges, width = lower_bounds.count(), 1
    while width * FAN_OUT < n_ranges:
        width *= FAN_OUT

    top_level_bounds = [
        row.key
        for row in sorted(lower_bounds.filter(col("range") % width == 0).collect())
    ]

    def build_initial_runs(
        batches: Iterator[pa.RecordBatch], width: int
    ) -> Iterator[pa.RecordBatch]:
        return (
            _split_into_runs(key_counts, 0, width, top_level_bounds)
            for key_counts in extract_keys(batches)
        )

    runs = df.mapInArrow(partial(build_initial_runs, width=width), _RUNS_SCHEMA)
    while width > 1:
        parent_range, width = (_integer_divide("range", width) * width).alias(
            "range"
        ), width // FAN_OUT
        subranges = lower_bounds.filter(col("range") % width == 0).groupBy(parent_range)
        subrange_bounds = subranges.agg(sort_array(collect_list("key")).alias("firsts"))
        runs = (
            runs.unionByName(subrange_bounds, allowMissingColumns=True)
            .repartition("range")
            .sortWithinPartitions("range", isnull("firsts"))
            .mapInArrow(partial(_split_ranges, width=width), _RUNS_SCHEMA)
        )
    return runs


def merge_runs(runs: Iterable[dict]) -> KeyCounts:
    """Merge runs into sorted distinct keys and their total counts."""
    return _sort_and_aggregate(_unpack_runs(runs), [])[0]


def _integer_divide(name: str, divisor: int) -> Column:
    return call_function("div", col(name), lit(divisor))


def _split_ranges(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Split the runs of each range into subranges.

    Each range must start with a header row of its subranges' lower bounds, followed by its runs.
    """
    rows = (row for batch in batches for row in batch.to_pylist())
    for start, runs in groupby(rows, itemgetter("range")):
        lower_bounds = next(runs)["firsts"]
        buffered_runs = []
        n_bytes = 0
        for run in runs:
            buffered_runs.append(run)
            n_bytes += run["n_bytes"]
            if n_bytes >= _MERGED_BYTES:
                yield _split_into_runs(
                    _unpack_runs(buffered_runs), start, width, lower_bounds
                )
                buffered_runs, n_bytes = [], 0
        if buffered_runs:
            yield _split_into_runs(
                _unpack_runs(buffered_runs), start, width, lower_bounds
            )


def _split_into_runs(
    key_counts: KeyCounts, start: int, width: int, lower_bounds: list[bytes]
) -> pa.RecordBatch:
    (keys, counts), split_points = _sort_and_aggregate(key_counts, lower_bounds[1:])
    (data, offsets), runs = to_byte_buffers(keys), []
    for subrange, (run_start, run_end) in enumerate(
        pairwise([0, *split_points.tolist(), len(keys)])
    ):
        if run_start < run_end:
            payload = (
                counts[run_start:run_end].tobytes()
                + data[offsets[run_start] : offsets[run_end]].tobytes()
            )
            run = {
                "range": start + subrange * width,
                "size": run_end - run_start,
                "n_bytes": len(payload),
            }
            runs.append(run | {"packed": pa.compress(payload, "zstd", asbytes=True)})
    return pa.RecordBatch.from_pylist(runs)


def _unpack_runs(runs: Iterable[dict]) -> KeyCounts:
    counts, data = [], []
    for run in runs:
        payload = pa.decompress(run["packed"], run["n_bytes"], "zstd")
        counts.append(np.frombuffer(payload, np.int64, run["size"]))
        data.append(np.frombuffer(payload, np.uint8, offset=counts[-1].nbytes))
    data = np.concatenate(data)
    end_offsets = np.flatnonzero(data == ord("\n")) + 1
    return from_byte_buffers(data, np.append(0, end_offsets)), np.concatenate(counts)


def _sort_and_aggregate(
    key_counts: KeyCounts, boundaries: list[bytes]
) -> tuple[KeyCounts, np.ndarray]:
    """Return the sorted distinct keys with their total counts, and how many precede each boundary."""
    keys, counts = key_counts
    order = pc.sort_indices(pa.concat_arrays([pa.array(boundaries, pa.binary()), keys]))
    order = order.to_numpy().astype(np.int64) - len(boundaries)
    boundary_ranks = np.flatnonzero(order < 0) - np.arange(len(boundaries))
    order = order[order >= 0]
    keys = keys.take(order)
    group_starts = np.flatnonzero(np.append(True, pc.not_equal(keys[1:], keys[:-1])))
    return (
        keys.take(group_starts),
        np.add.reduceat(counts[order], group_starts),
    ), np.searchsorted(group_starts, boundary_ranks)
