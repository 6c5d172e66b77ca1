"""Encode full texts as token ids, using a tokenizer file from the `tokenizers` library."""

import hashlib
import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from pisolake.llm.batches import (
    from_byte_buffers,
    to_byte_buffers,
    lengths_to_offsets,
    cache_per_worker,
    iter_row_slices,
    concat_ranges,
)

# Bytes of text to pass to an encoder per call.
BATCH_BYTES = 8 * 2**20

_REMEMBERED_BYTES = 24 * 2**20
_BYTES_PER_TOKENIZER_CALL = 4096

# Normalizers and a split pattern that are known not to depend on context across word boundaries.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


class TokenizerFile:
    """A tokenizer's JSON file, read on the submitting machine and sent to the executors.

    A relative `path` is resolved against the TOKENIZER_DIR environment variable. `version` is the
    file's name plus a content digest, so it changes whenever the tokenizer does.
    """

    def __init__(self, path: str):
        file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        self.definition = file.read_text(encoding="utf-8")
        self.version = (
            f"{file.stem}@{hashlib.sha256(self.definition.encode()).hexdigest()[:12]}"
        )

    def on_workers(self, spark: SparkSession) -> Callable[[], "Encoder"]:
        return cache_per_worker(spark, Encoder, self.definition)


class Encoder:
    """Caching encoder that produces the same ids as `Tokenizer.encode` without special tokens.

    Each word is encoded once and cached until the cache exceeds a fixed size. If the tokenizer is
    not known to encode words independently, it is given whole texts instead.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_wordwise = _is_wordwise(json.loads(definition))
        self._id_type = (
            "<u2" if max(self._tokenizer.get_vocab().values()) < 2**16 else "<u4"
        )
        self._forget()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text, treating null as empty."""
        cache_indices, word_offsets = self._look_up(texts)
        return np.diff(lengths_to_offsets(self._counts[cache_indices])[word_offsets])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, in the narrowest dtype, and the offsets of the texts."""
        cache_indices, word_offsets = self._look_up(texts)
        counts = self._counts[cache_indices]
        ids = self._ids[
            concat_ranges(lengths_to_offsets(self._counts)[cache_indices], counts)
        ]
        return ids, lengths_to_offsets(counts)[word_offsets]

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's cache index and each text's word offset, caching any new words."""
        data, offsets = to_byte_buffers(texts)
        boundaries = (
            _find_word_starts(data, offsets)
            if self._is_wordwise
            else np.unique(offsets)
        )
        words = from_byte_buffers(data, boundaries).dictionary_encode()
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        cache_indices = np.full(len(words.dictionary), -1, np.int32)
        dictionary_indices = pc.index_in(self._words, words.dictionary)
        cache_indices[dictionary_indices.drop_null().to_numpy()] = np.flatnonzero(
            dictionary_indices.is_valid()
        )
        is_new = cache_indices < 0
        cache_indices[is_new] = len(self._words) + np.arange(is_new.sum())
        self._learn(words.dictionary.filter(is_new))
        return cache_indices[words.indices.to_numpy()], np.searchsorted(
            boundaries, offsets
        )

    def _learn(self, words: pa.Array) -> None:
        ids, counts = [self._ids], [self._counts]
        for row_slice in iter_row_slices(
            to_byte_buffers(words)[1], _BYTES_PER_TOKENIZER_CALL
        ):
            word_batch = [
                word.decode(errors="replace") for word in np.asarray(words[row_slice])
            ]
            encoded = self._tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, self._id_type))
            counts.append(
                np.bincount(
                    np.array(encoded.word_ids, np.int64), minlength=len(word_batch)
                )
            )
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._counts = np.concatenate(ids), np.concatenate(
            counts, dtype=np.int32
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids, self._counts = np.empty(0, self._id_type), np.empty(0, np.int32)


def _is_wordwise(config: dict) -> bool:
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step, *other_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]

    def is_plain_byte_level(step: dict) -> bool:
        return step.get("type") == "ByteLevel" and not step["add_prefix_space"]

    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and (
            first_step == _WORDWISE_SPLIT
            or (is_plain_byte_level(first_step) and first_step.get("use_regex", True))
        )
        and all(map(is_plain_byte_level, other_steps))
    )


def _find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    Boundaries fall between texts, before a space next to visible ASCII, and before a period or
    comma that follows a-z.
    """
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    previous, current = data[:-2], data[1:-1]
    is_punctuation = (current == ord(".")) | (current == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (current == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    is_boundary[1:-2] |= (
        is_punctuation & (previous >= ord("a")) & (previous <= ord("z"))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
