"""Approximate substring matching of known passages using CGK embedding and LSH.

The embedding of Chakraborty, Goldenberg and Koucký (2016) is a random walk over a string. Each
step emits the current symbol, and a random bit for that step and symbol decides whether to advance.
After an edit, two walks diverge until they resynchronize, so a small edit distance maps to a small
Hamming distance. Hashes of sampled coordinates then collide with reasonable probability, and
independent repetitions raise that probability as far as needed.

A match may start anywhere in a text. Instead of embedding a passage-sized window at every byte,
both passages and texts are embedded from the start of each word. Only leading coordinates are
sampled, so one short walk works for passages of any length. Passages too short for that use exact
matching: if a passage is split into more segments than the allowed edits, one must stay intact.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pisolake.llm.batches import to_byte_buffers, concat_ranges

SAMPLED_COORDINATES = 16

# In bytes: the maximum average word spacing for CGK sampling, and the width of an exact probe.
_MAX_WORD_SPACING = 16
_EXACT_PROBE_BYTES = 8
_PREFILTER_CHARS = 4
_SEED = 2016
_WALK_BATCH_SIZE = 2**14
# A walk's state is packed into one integer: the running hash in the high bits, the repetition and
# step in the middle bits, and the lowest byte reserved for the next symbol.
_HASH_SHIFT = 24
_POSITION_MASK = 2**_HASH_SHIFT - 256
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `to_byte_buffers`, but lowercase and collapse non-alphanumeric ASCII runs to a space."""
    data, offsets = to_byte_buffers(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    is_space = data == 32
    follows_space = np.append(True, is_space)
    follows_space[offsets] = True
    is_extra_space = is_space & follows_space[:-1]
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance from `passage` to any substring of `text` (Myers, 1999)."""
    if passage in text:
        return 0
    symbol_masks: dict[str, int] = {}
    for index, symbol in enumerate(passage):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << index
    full_mask = (1 << len(passage)) - 1
    last_bit = len(passage) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(passage)
    min_distance = distance
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) & full_mask
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        min_distance = min(min_distance, distance)
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
    return min_distance


class ProbeConfig(NamedTuple):
    """Probe `width` bytes by CGK walks at each word, or plain hashes at each byte if `is_exact`."""

    width: int
    repetitions: int
    is_exact: bool = False


EXACT_PROBE_CONFIG = ProbeConfig(_EXACT_PROBE_BYTES, 1, True)


def resolve_probe_config(
    config: ProbeConfig, passage: str, max_edit_share: float
) -> ProbeConfig:
    """Return `config` if the passage has enough words for it, else fall back to exact probing."""
    data = np.frombuffer(passage.encode(), np.uint8)
    num_probes = len(_text_probe_positions(data, np.array([0, len(data)]), config))
    if (
        not config.is_exact
        and num_probes > max(0, len(data) - config.width) // _MAX_WORD_SPACING
    ):
        return config
    return EXACT_PROBE_CONFIG._replace(
        width=min(_EXACT_PROBE_BYTES, _exact_segment_length(passage, max_edit_share))
    )


def verify_edit_distance(
    passage: str, text: np.ndarray, starts: Iterable[int], max_edit_share: float
) -> int | None:
    """Return the minimum edit distance near any candidate start, or None if over the limit."""
    max_edits = int(max_edit_share * len(passage))
    num_bytes = len(passage.encode())
    chunks = [
        passage[i : i + _PREFILTER_CHARS]
        for i in range(0, len(passage), _PREFILTER_CHARS)
    ]
    # Each edit shifts a match by at most four bytes, the maximum size of a UTF-8 character.
    min_distance = max_edits + 1
    max_shift = 4 * max_edits
    checked_until = -np.inf
    for start in sorted(starts):
        if min_distance and start > checked_until:
            checked_until = start + max_shift
            window = text[max(start - max_shift, 0) : start + num_bytes + 2 * max_shift]
            window = window.tobytes().decode(errors="ignore")
            # Prefilter: each edit changes at most one chunk.
            if sum(chunk not in window for chunk in chunks) <= max_edits:
                min_distance = min(
                    min_distance, substring_edit_distance(passage, window)
                )
    return min_distance if min_distance <= max_edits else None


class SampledCgkEmbedding:
    """Hashes sampled coordinates of a CGK embedding of `width` bytes, once per repetition."""

    def __init__(self, width: int, repetitions: int, is_exact: bool = False):
        self.width, num_steps = width, 2 * width
        # Each transition consumes one symbol, skipping the steps where the walk stays on it and
        # hashing the sampled ones. The last row is the terminal state.
        transitions = np.zeros((repetitions, num_steps + 1, 256), np.int64)
        for repetition, table in enumerate(transitions):
            should_advance, symbol_hashes = self.randomness(width, repetition)
            should_advance |= is_exact
            for step in reversed(range(num_steps)):
                remaining_delta = np.where(should_advance[step], 0, table[step + 1])
                table[step] = (
                    (symbol_hashes[step] << _HASH_SHIFT) + 256 + remaining_delta
                )
        self._changes = transitions.ravel()
        self._origins = 256 * (num_steps + 1) * np.arange(repetitions)[:, None]

    @staticmethod
    def randomness(width: int, repetition: int) -> tuple[np.ndarray, np.ndarray]:
        """Return advance flags and hashes by step and symbol. Unsampled steps have a hash of 0."""
        rng = np.random.default_rng([_SEED, width, repetition])
        num_steps = 2 * width
        bin_edges = np.linspace(
            0, num_steps, min(num_steps, SAMPLED_COORDINATES) + 1
        ).astype(int)
        sampled_steps = rng.integers(bin_edges[:-1], bin_edges[1:])
        symbol_hashes = np.zeros((num_steps, 256), np.int64)
        symbol_hashes[sampled_steps] = rng.integers(
            2 ** (64 - _HASH_SHIFT), size=(len(sampled_steps), 256)
        )
        return rng.integers(2, size=(num_steps, 256)).astype(bool), symbol_hashes

    def hashes(
        self, data: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of start positions and their hashes, with one row per repetition."""
        batch_size = max(1, _WALK_BATCH_SIZE // len(self._origins))
        for batch_offset in range(0, len(starts), batch_size):
            batch_starts = starts[batch_offset : batch_offset + batch_size]
            states = np.repeat(self._origins, len(batch_starts), axis=1)
            indices = np.empty_like(states)
            deltas = np.empty_like(states)
            for symbols in data[np.arange(self.width)[:, None] + batch_starts].astype(
                np.int64
            ):
                np.bitwise_and(states, _POSITION_MASK, out=indices)
                indices += symbols
                states += self._changes.take(indices, out=deltas, mode="wrap")
            yield batch_starts, states >> _HASH_SHIFT


class ProbeHasher:
    """Hashes each passage with its own probe config, and texts with enough walks to cover all."""

    def __init__(self, configs: Iterable[ProbeConfig]):
        max_repetition_configs = {
            (config.width, config.is_exact): config for config in sorted(set(configs))
        }
        self._walks = {
            key: (config, SampledCgkEmbedding(*config))
            for key, config in max_repetition_configs.items()
        }

    def of_texts(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of text probe positions and their hashes, with one row per repetition."""
        for config, embedding in self._walks.values():
            yield from embedding.hashes(
                data, _text_probe_positions(data, offsets, config)
            )

    def of_passages(
        self,
        passages: Sequence[str],
        configs: Sequence[ProbeConfig],
        max_edit_share: float,
    ) -> np.ndarray:
        """Return a three-row array of hashes, passage indices and positions within the passage."""
        data, offsets = to_byte_buffers(pa.array(passages, pa.string()))
        entries = [np.empty((3, 0), np.int64)]
        for config in set(configs):
            probe_starts = [
                offsets[passage_idx]
                + _passage_probe_positions(passage, config, max_edit_share)
                for passage_idx, passage in enumerate(passages)
                if configs[passage_idx] == config
            ]
            _, embedding = self._walks[config.width, config.is_exact]
            for starts, hashes in embedding.hashes(data, np.concatenate(probe_starts)):
                passage_indices = np.searchsorted(offsets, starts, "right") - 1
                positions, hashes = (
                    starts - offsets[passage_indices],
                    hashes[: config.repetitions],
                )
                entries += [
                    np.stack([row, passage_indices, positions]) for row in hashes
                ]
        return np.hstack(entries)


class HashFilter:
    """A blocked Bloom filter that stores both bits of a hash in the same 64-bit word."""

    def __init__(self, words: np.ndarray):
        self.words = words

    def add(self, hashes: np.ndarray) -> "HashFilter":
        np.bitwise_or.at(self.words, hashes & (len(self.words) - 1), self._bits(hashes))
        return self

    def passes(
        self, hasher: ProbeHasher, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text hashes that may be in the filter, with their rows and byte positions."""
        hits = [np.empty((2, 0), np.int64)]
        for starts, hashes in hasher.of_texts(data, offsets):
            bits = self._bits(hashes)
            hit_indices = np.flatnonzero(
                self.words.take(hashes & (len(self.words) - 1)) & bits == bits
            )
            hits.append(
                np.stack(
                    [hashes.ravel()[hit_indices], starts[hit_indices % len(starts)]]
                )
            )
        hashes, starts = np.hstack(hits)
        rows = np.searchsorted(offsets, starts, "right") - 1
        return hashes, rows, starts - offsets[rows]

    @staticmethod
    def _bits(hashes: np.ndarray) -> np.ndarray:
        return 1 << (hashes >> 28 & 63) | 1 << (hashes >> 34 & 63)


class PassageIndex:
    """Index of normalized passages. A match may differ in `max_edit_share` of the characters."""

    def __init__(
        self, passages: Sequence[str], configs: Sequence[tuple], max_edit_share: float
    ):
        configs = list(map(ProbeConfig._make, configs))
        self._passages = passages
        self._share = max_edit_share
        self._hasher = ProbeHasher(configs)
        entries = self._hasher.of_passages(passages, configs, max_edit_share)
        self._hashes, self._numbers, self._places = entries.take(
            np.argsort(entries[0]), axis=1
        )
        self._filter = HashFilter(
            np.zeros(1 << len(self._hashes).bit_length(), np.int64)
        )
        self._filter.add(self._hashes)

    def search(self, texts: pa.Array) -> dict[tuple[int, int], int]:
        """Return the edit distances of verified matches, keyed by (text index, passage index)."""
        (data, offsets), matches = normalize_texts(texts), {}
        hashes, rows, positions = self._filter.passes(self._hasher, data, offsets)
        bucket_starts, bucket_ends = (
            np.searchsorted(self._hashes, hashes, side) for side in ("left", "right")
        )
        hits = np.stack([rows, positions, bucket_starts, bucket_ends])[
            :, bucket_starts < bucket_ends
        ].T.tolist()
        for row, row_hits in groupby(sorted(hits), itemgetter(0)):
            text = data[offsets[row] : offsets[row + 1]]
            candidates = defaultdict(set)
            for _, position, bucket_start, bucket_end in row_hits:
                for entry_idx in range(bucket_start, bucket_end):
                    candidates[int(self._numbers[entry_idx])].add(
                        position - self._places[entry_idx]
                    )
            for passage_idx, starts in candidates.items():
                distance = verify_edit_distance(
                    self._passages[passage_idx], text, starts, self._share
                )
                if distance is not None:
                    matches[row, passage_idx] = distance
        return matches


def _text_probe_positions(
    data: np.ndarray, offsets: np.ndarray, config: ProbeConfig
) -> np.ndarray:
    """Return probe starts. Characters of 3+ bytes count as words, for scripts without spaces."""
    if config.is_exact:
        return concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - config.width + 1, 0)
        )
    starts = 1 + np.flatnonzero((data[:-1] == 32) | (data[1:] >= 0xE0))
    return starts[
        starts + config.width <= offsets[np.searchsorted(offsets, starts, "right")]
    ]


def _passage_probe_positions(
    passage: str, config: ProbeConfig, max_edit_share: float
) -> np.ndarray:
    data = np.frombuffer(passage.encode(), np.uint8)
    if not config.is_exact:
        return _text_probe_positions(data, np.array([0, len(data)]), config)
    segment_length = _exact_segment_length(passage, max_edit_share)
    return np.flatnonzero(data >> 6 != 2)[
        : len(passage) - segment_length + 1 : segment_length
    ]


def _exact_segment_length(passage: str, max_edit_share: float) -> int:
    return len(passage) // (int(max_edit_share * len(passage)) + 1)
