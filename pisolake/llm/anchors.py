"""Split texts into overlapping segments so that identical strings get the same shuffle key.

A window's anchor is the minimum hash of its fixed-length substrings: a minimizer, as in Roberts
et al. (2004). It depends only on the window's contents, and adjacent windows usually share it. A
segment is a run of consecutive windows with the same anchor.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

# Windows per chunk, sized so that their hashes fit in the CPU cache.
_CHUNK_SIZE = 32_768
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Parallel arrays of each segment's row, buffer offsets, anchor and anchor occurrence count."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    occurrences: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> Iterator[Segments]:
    """Assign each window within a single text to exactly one segment shorter than 3 * `window`."""
    for chunk_start in range(0, len(data) - window + 1, _CHUNK_SIZE):
        hashes = _rolling_hashes(
            data[chunk_start : chunk_start + _CHUNK_SIZE + window - 1], anchor_length
        )
        minimizer_positions = _find_minimizer_positions(
            hashes, window - anchor_length + 1
        )
        chunk_end = chunk_start + len(minimizer_positions)

        text_bounds = offsets[
            slice(*np.searchsorted(offsets, [chunk_start, chunk_end + window]))
        ]
        anchor_changes = (
            chunk_start
            + 1
            + np.flatnonzero(minimizer_positions[1:] != minimizer_positions[:-1])
        )
        starts = np.unique(
            np.concatenate(
                [[chunk_start], anchor_changes, text_bounds, text_bounds - window + 1]
            )
        )
        starts = starts[(chunk_start <= starts) & (starts < chunk_end)]
        ends = np.append(starts[1:], chunk_end) + window - 1
        rows = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = ends <= offsets[rows + 1]
        if in_bounds.any():
            rows = rows[in_bounds]
            starts = starts[in_bounds]
            ends = ends[in_bounds]
            anchors = hashes[minimizer_positions[starts - chunk_start]].view(np.int64)
            # Periodic text repeats its anchor every few bytes, so merge those runs.
            group_keys = np.stack([rows, anchors, (starts - offsets[rows]) // window])
            group_starts = np.flatnonzero(
                np.append(True, np.diff(group_keys).any(axis=0))
            )
            group_ends = np.append(group_starts[1:], len(rows))
            yield Segments(
                rows[group_starts],
                starts[group_starts],
                ends[group_ends - 1],
                anchors[group_starts],
                group_ends - group_starts,
            )


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left * _HASH_MULTIPLIER
        mixed ^= mixed >> 29
        mixed += right
        return mixed

    return (
        _sliding_window_reduce(data.astype(np.uint64) + 1, length, combine_hashes)
        * _HASH_MULTIPLIER
    )


def _find_minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum hash per window. The low bits encode the index."""
    position_mask = np.uint64(2 ** (_CHUNK_SIZE + width).bit_length() - 1)
    packed = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    return _sliding_window_reduce(packed, width, np.minimum) & position_mask


def _sliding_window_reduce(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of `width` values by doubling; the last two halves may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values
