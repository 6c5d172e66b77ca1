"""Longest common extension (LCE) queries via a difference cover (Burkhardt and Karkkainen, 2003).

For any two positions, there is a common shift below MODULUS that moves both into the cover, so only
the suffixes in the cover (about one eighth) need sorting. A query compares symbols directly up to
that shift, then gets the remaining length from a range minimum query over the LCP array.
"""

import numpy as np

MODULUS = 73
# The nine powers of two modulo 73. Every residue is the difference of two of them.
DIFFERENCE_COVER = tuple(sorted(pow(2, power, MODULUS) for power in range(9)))

_RESIDUES = np.arange(MODULUS)
_COVER_MASK = np.isin((_RESIDUES[:, None] + _RESIDUES) % MODULUS, DIFFERENCE_COVER)
_SHIFTS = (_COVER_MASK[:, None] & _COVER_MASK).argmax(axis=2)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, _RESIDUES)


class LongestCommonExtensionIndex:
    """LCE index over a sequence of 32-bit symbols. The last symbol must be a unique sentinel."""

    def __init__(self, symbols: np.ndarray):
        self._symbols = np.append(symbols, np.zeros(MODULUS, np.int32)).astype(np.int32)
        samples = (
            np.arange(0, len(symbols), MODULUS)[:, None] + DIFFERENCE_COVER
        ).ravel()
        samples = samples[samples < len(symbols)]
        rank_levels = self._rank_by_doubling(samples)
        self._ranks = rank_levels[-1]
        self._minima = _build_sparse_table(
            self._adjacent_extensions(samples, rank_levels)
        )

    def extensions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCE length for each pair of distinct positions."""
        shifts = _SHIFTS[left % MODULUS, right % MODULUS]
        match_lengths = self._compare(left, right, shifts)
        in_cover = np.flatnonzero(match_lengths == shifts)
        left_ranks, right_ranks = (
            self._rank(side[in_cover] + shifts[in_cover]) for side in (left, right)
        )
        low = np.minimum(left_ranks, right_ranks)
        high = np.maximum(left_ranks, right_ranks)
        level = np.frexp(high - low)[1] - 1
        range_minima = (
            self._minima[level, low],
            self._minima[level, high - (1 << level)],
        )
        match_lengths[in_cover] += np.minimum(*range_minima)
        return match_lengths

    def _rank(self, samples: np.ndarray) -> np.ndarray:
        return self._ranks[
            samples // MODULUS * len(DIFFERENCE_COVER) + _COVER_INDEX[samples % MODULUS]
        ]

    def _compare(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Count matching symbols by direct comparison, up to each pair's limit."""
        match_lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(limits)
        step = 0
        while len(active):
            shifted = self._symbols[step:]
            active = active[shifted[left[active]] == shifted[right[active]]]
            step += 1
            match_lengths[active] = step
            active = active[limits[active] > step]
        return match_lengths

    def _rank_by_doubling(self, samples: np.ndarray) -> list[np.ndarray]:
        """Rank the sampled suffixes by prefix doubling, from MODULUS symbols until ranks are unique."""
        item_size = self._symbols.itemsize
        num_symbols = len(self._symbols) - MODULUS
        blocks = np.ndarray(
            num_symbols, f"V{item_size * MODULUS}", self._symbols, strides=item_size
        )
        rank_levels = [np.unique(blocks[samples], return_inverse=True)[1]]
        step = len(DIFFERENCE_COVER)
        while rank_levels[-1].max(initial=0) < len(samples) - 1:
            rank_pairs = rank_levels[-1] * (len(samples) + 1)
            rank_pairs[:-step] += rank_levels[-1][step:] + 1
            rank_levels.append(np.unique(rank_pairs, return_inverse=True)[1])
            step *= 2
        return rank_levels

    def _adjacent_extensions(
        self, samples: np.ndarray, rank_levels: list[np.ndarray]
    ) -> np.ndarray:
        """Return the LCP array: the common prefix length of each sorted suffix and its successor."""
        order = np.argsort(rank_levels[-1])
        left, right = order[:-1].copy(), order[1:].copy()
        for level, ranks in reversed(list(enumerate(rank_levels))):
            skip = (ranks[left] == ranks[right]) * (len(DIFFERENCE_COVER) << level)
            left += skip
            right += skip
        tail_lengths = self._compare(
            samples[left], samples[right], np.full(len(left), MODULUS)
        )
        return samples[left] - samples[order[:-1]] + tail_lengths


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a range minimum table: entry [k, i] is min(values[i : i + 2**k]) for in-bounds ranges."""
    table = np.tile(values.astype(np.int32), (max(1, len(values).bit_length()), 1))
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return table
