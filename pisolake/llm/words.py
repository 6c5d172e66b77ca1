"""Tokenize a batch of texts into integer word codes for vectorized processing within a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from pisolake.llm.batches import from_byte_buffers, to_byte_buffers, lengths_to_offsets

# The space, and the control characters from tab to carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_SPACE = ord(" ")


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: a flat array of `codes` into a space-terminated `vocabulary`.

    Text i spans the words from `offsets[i]` up to `offsets[i + 1]`. `starts` holds each word's byte
    offset in the concatenated texts.
    """

    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray
    starts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike codes, hashes are stable across batches."""
        vocab_hashes = map(
            xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]

    def spell(self, positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode the space-terminated words at `positions` into strings split at `offsets`."""
        data, byte_offsets = to_byte_buffers(
            self.vocabulary.take(self.codes[positions])
        )
        return from_byte_buffers(data, byte_offsets[offsets])


def split_words(
    texts: pa.Array, lower: bool = False, separators: bytes = WHITE_SPACE
) -> TokenizedTexts:
    """Split on runs of ASCII `separators`. `lower` lowercases only A-Z; nulls yield no words."""
    data, offsets = to_byte_buffers(texts)
    table = bytes.maketrans(separators, b" " * len(separators))
    data = np.frombuffer(
        data.tobytes().translate(table.lower() if lower else table), np.uint8
    )
    data = np.insert(data, offsets[1:], _SPACE)
    in_word = data != _SPACE
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    in_word[ends] = True
    encoded = from_byte_buffers(
        data[in_word], lengths_to_offsets(ends + 1 - starts)
    ).dictionary_encode()
    row_indices = np.arange(len(offsets))
    word_offsets = np.searchsorted(starts, offsets + row_indices)
    starts = starts - np.repeat(row_indices[:-1], np.diff(word_offsets))
    return TokenizedTexts(
        encoded.indices.to_numpy(), encoded.dictionary, word_offsets, starts
    )
