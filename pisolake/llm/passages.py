"""Split texts into overlapping fixed-size passages with sparse features for a linear model.

A word's features are hashes of the word and its prefix and suffix character n-grams, so inflected
forms share weights. A passage's score is top-k pooled over its distinct words, and a text's score
is the maximum over its passages, so unrelated text cannot dilute it.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pisolake.llm.batches import lengths_to_offsets, concat_ranges
from pisolake.llm.words import split_words

# The stride is half the passage length.
PASSAGE_WORDS = 256
NGRAM_SIZES = range(3, 8)
FEATURE_BITS = 22
# Pooling weights by word rank, highest score first; the last applies to every remaining word.
# A single word may be a false positive, so at least two are required.
POOLING = (0, 1, 0.25, 0.125, 0)

_ASCII_NON_ALNUM = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_UNICODE_NON_ALNUM_PATTERN = r"[^\x00-\x7f\p{L}\p{M}\p{N}]+"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WHOLE, _LEADING, _TRAILING = range(3)


class Passages:
    """The passages of a batch of texts. Weights must align with the sorted `features` array."""

    def __init__(self, texts: pa.Array):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_NON_ALNUM_PATTERN, " "
        )
        words = split_words(normalized, separators=_ASCII_NON_ALNUM)
        self._owners, feature_hashes = _extract_word_features(words.vocabulary)
        self.features, self._features = np.unique(feature_hashes, return_inverse=True)
        self._n_texts = len(texts)
        self._n_codes = len(words.vocabulary)

        sizes = np.diff(words.offsets)
        stride = PASSAGE_WORDS // 2
        self._texts = np.flatnonzero(sizes)
        self._counts = np.maximum(-(-sizes[self._texts] // stride) - 1, 1)
        text_ids = np.repeat(self._texts, self._counts)
        starts = words.offsets[text_ids] + stride * concat_ranges(
            np.zeros_like(self._counts), self._counts
        )
        sizes = np.minimum(words.offsets[text_ids + 1] - starts, PASSAGE_WORDS)
        passage_ids = np.repeat(np.arange(len(sizes)), sizes)
        packed_keys = np.sort(
            passage_ids << 32 | words.codes[concat_ranges(starts, sizes)]
        )
        packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
        self._sizes = np.bincount(packed_keys >> 32)
        self._codes = packed_keys % 2**32

    def scores(
        self, weights: np.ndarray, pooling: Sequence[float] = POOLING
    ) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
        """Return each text's score and a function mapping score gradients to weight gradients."""
        (*rank_weights, tail_weight), starts = (
            pooling,
            lengths_to_offsets(self._sizes)[:-1],
        )
        word_scores = np.bincount(self._owners, weights[self._features], self._n_codes)
        word_scores = word_scores.astype(float)[self._codes]
        passage_scores = tail_weight * np.add.reduceat(word_scores, starts)
        top_words = []
        for rank, rank_weight in enumerate(rank_weights):
            indices = _segmented_argmax(word_scores, self._sizes)
            passage_scores += (rank_weight - tail_weight) * np.where(
                rank < self._sizes, word_scores[indices], 0
            )
            top_words.append(
                (indices, (rank_weight - tail_weight) * (rank < self._sizes))
            )
            word_scores[indices] = -np.inf
        top_passages = _segmented_argmax(passage_scores, self._counts)
        scores = np.zeros(self._n_texts)
        scores[self._texts] = passage_scores[top_passages]

        def backward(grad_scores: np.ndarray) -> np.ndarray:
            grads, sizes = grad_scores[self._texts], self._sizes[top_passages] * bool(
                tail_weight
            )
            parts = [
                (indices[top_passages], grads * coeffs[top_passages])
                for indices, coeffs in top_words
            ]
            parts.append(
                (
                    concat_ranges(starts[top_passages], sizes),
                    np.repeat(tail_weight * grads, sizes),
                )
            )
            indices, grads = map(np.concatenate, zip(*parts, strict=True))
            grad_words = np.bincount(self._codes[indices], grads, self._n_codes)
            return np.bincount(self._features, grad_words[self._owners], len(weights))

        return scores, backward

    def occurrences(self, text_mask: np.ndarray) -> np.ndarray:
        """Count each feature's occurrences in the passages of the texts selected by `text_mask`."""
        word_mask = np.repeat(
            np.repeat(text_mask[self._texts], self._counts), self._sizes
        )
        word_counts = np.bincount(self._codes[word_mask], minlength=self._n_codes)
        return np.bincount(
            self._features, word_counts[self._owners], len(self.features)
        )


def _extract_word_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word codes and their hashed features."""
    vocab_text = b"".join(vocabulary.to_numpy(zero_copy_only=False)).decode()
    code_points = np.frombuffer(vocab_text.encode("utf-32-le"), np.uint32)
    ends = np.flatnonzero(code_points == ord(" "))
    sizes = np.diff(ends, prepend=-1) - 1
    starts = ends - sizes
    powers = np.cumprod(np.full(sizes.max(initial=0), _HASH_MULTIPLIER))

    def hash_spans(
        kind: int, span_starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        terms = (
            code_points[concat_ranges(span_starts, lengths)]
            * powers[concat_ranges(np.zeros_like(span_starts), lengths)]
        )
        hashes = np.add.reduceat(terms, lengths_to_offsets(lengths)[:-1]) + kind
        return (hashes ^ hashes >> 32) * _HASH_MULTIPLIER >> (64 - FEATURE_BITS)

    word_codes = [np.arange(len(sizes))]
    features = [hash_spans(_WHOLE, starts, sizes)]
    for size in NGRAM_SIZES:
        eligible = np.flatnonzero(sizes >= size)
        for kind, span_starts in ((_LEADING, starts), (_TRAILING, ends - size)):
            word_codes.append(eligible)
            features.append(
                hash_spans(kind, span_starts[eligible], np.full(len(eligible), size))
            )
    return np.concatenate(word_codes), np.concatenate(features).astype(np.int32)


def _segmented_argmax(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the index in `values` of the first maximum of each consecutive, non-empty segment."""
    starts = lengths_to_offsets(sizes)[:-1]
    max_indices = np.flatnonzero(
        values == np.repeat(np.maximum.reduceat(values, starts), sizes)
    )
    return max_indices[np.searchsorted(max_indices, starts)]
