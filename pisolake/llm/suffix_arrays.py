"""Suffix array construction for a single shard, using the Itoh-Tanaka (1999) two-stage sort.

Suffixes are compared only on their first `depth` bytes, which is enough to find repeated substrings
of that length.
"""

import numpy as np

from pisolake.llm.batches import concat_ranges

_ALPHABET_SIZE = 256
_SORT_KEY_BYTES = 8
_PAIR_BATCH_SIZE = 1024


def build_suffix_array(
    text: np.ndarray, depth: int, starts: np.ndarray | None = None
) -> np.ndarray:
    """Return `starts` (default: all positions) of a non-empty text, sorted by their next `depth` bytes.

    Only S-type suffixes, which are smaller than their successors, are sorted directly. The order of
    the remaining L-type suffixes is induced from theirs.
    """
    is_s_type = _s_type_mask(text)
    is_requested = np.zeros(len(text), bool)
    is_requested[slice(None) if starts is None else starts] = True
    is_required = _include_inducing_suffixes(is_requested, is_s_type)
    sorted_s_type = _sort_directly(text, np.flatnonzero(is_required & is_s_type), depth)
    suffix_array = _induced_sort(text, is_required & ~is_s_type, sorted_s_type)
    return suffix_array[is_requested[suffix_array]]


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each entry's longest common prefix (LCP) length with the previous one, up to `depth`."""
    sort_keys = _prefix_sort_keys(text, suffix_array)
    key_xor = sort_keys[1:] ^ sort_keys[:-1]
    lcp = np.zeros(len(key_xor), np.int32)
    for trailing_bytes in range(_SORT_KEY_BYTES):
        lcp += key_xor < (1 << 8 * trailing_bytes)

    tied_pairs = np.flatnonzero(key_xor == 0)
    prefixes = _prefix_view(text, f"V{depth + 1}")
    for offset in range(0, len(tied_pairs), _PAIR_BATCH_SIZE):
        pairs = tied_pairs[offset : offset + _PAIR_BATCH_SIZE]
        left, right = (
            prefixes[suffix_array[pairs + shift]].view(np.uint8) for shift in (0, 1)
        )
        is_mismatch = (left != right).reshape(len(pairs), -1)
        is_mismatch[:, depth] = True
        lcp[pairs] = is_mismatch.argmax(axis=1)
    min_lengths = len(text) - np.maximum(suffix_array[1:], suffix_array[:-1])
    return np.append(0, np.minimum(lcp, np.minimum(min_lengths, depth)))


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes. In a run of equal bytes, the byte after the run determines the type."""
    is_s_type = np.append(text[:-1] < text[1:], False)
    ties = np.flatnonzero(text[:-1] == text[1:])
    run_ends = np.flatnonzero(np.diff(ties, append=-1) != 1)
    is_s_type[ties] = np.repeat(
        is_s_type[ties[run_ends] + 1], np.diff(run_ends, prepend=-1)
    )
    return is_s_type


def _include_inducing_suffixes(
    is_requested: np.ndarray, is_s_type: np.ndarray
) -> np.ndarray:
    """Extend the mask with the suffixes needed to induce the order of the requested ones.

    An L-type suffix is induced from its successor, and so on up to the next S-type suffix.
    """
    is_required = np.append(is_requested, True)
    frontier = np.flatnonzero(is_requested & ~is_s_type)
    while len(frontier):
        frontier = frontier[~is_s_type[frontier] & ~is_required[frontier + 1]] + 1
        is_required[frontier] = True
    return is_required[:-1]


def _sort_directly(text: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first eight bytes as integers, comparing strings only to break ties."""
    sort_keys = _prefix_sort_keys(text, positions)
    order = np.argsort(sort_keys)
    positions = positions[order]
    sort_keys = sort_keys[order]
    equals_next = sort_keys[1:] == sort_keys[:-1]
    is_tied = (np.append(equals_next, False) | np.append(False, equals_next))[
        : len(positions)
    ]
    tied = positions[is_tied]
    positions[is_tied] = tied[
        np.argsort(_prefix_view(text, f"V{depth}")[tied], kind="stable")
    ]
    return positions


def _induced_sort(
    text: np.ndarray, is_l_type: np.ndarray, sorted_s_type: np.ndarray
) -> np.ndarray:
    """Scan the first-byte buckets from left to right, inserting each suffix's L-type predecessor.

    The sorted S-type suffixes fill the end of their buckets. An L-type suffix sorts after its
    successor, so it is already in place when the scan reaches it.
    """
    s_type_counts = np.bincount(text[sorted_s_type], minlength=_ALPHABET_SIZE)
    bucket_sizes = s_type_counts + np.bincount(
        text.compress(is_l_type), minlength=_ALPHABET_SIZE
    )
    bucket_ends = np.cumsum(bucket_sizes)
    suffix_array = np.empty(bucket_ends[-1], np.int64)
    bucket_heads = bucket_ends - bucket_sizes
    suffix_array[concat_ranges(bucket_ends - s_type_counts, s_type_counts)] = (
        sorted_s_type
    )
    follows_l_type = np.append(False, is_l_type)

    def induce_predecessors(suffixes: np.ndarray) -> None:
        positions = suffixes[follows_l_type[suffixes]] - 1
        symbols = text[positions]
        counts = np.bincount(symbols, minlength=_ALPHABET_SIZE)
        suffix_array[concat_ranges(bucket_heads, counts)] = positions[
            np.argsort(symbols, kind="stable")
        ]
        bucket_heads[:] += counts

    induce_predecessors(np.array([len(text)]))
    for symbol in np.flatnonzero(bucket_sizes):
        cursor = bucket_ends[symbol] - bucket_sizes[symbol]
        while cursor < bucket_heads[symbol]:
            pending = suffix_array[cursor : bucket_heads[symbol]]
            cursor = bucket_heads[symbol]
            induce_predecessors(pending)
        induce_predecessors(suffix_array[cursor : bucket_ends[symbol]])
    return suffix_array


def _prefix_sort_keys(text: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return _prefix_view(text, ">u8")[positions].astype(np.uint64)


def _prefix_view(text: np.ndarray, dtype: str) -> np.ndarray:
    """Return a zero-padded sliding window view with one `dtype` value per byte position."""
    padded = np.append(text, np.zeros(np.dtype(dtype).itemsize, np.uint8))
    return np.ndarray(len(text), dtype, padded, strides=1)
