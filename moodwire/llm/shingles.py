"""Word shingles for a batch of texts: hashed for sketches, dictionary-encoded for exact comparison.

A shingle is `width` consecutive words. A text with fewer words produces one shingle, and a text
with no words produces none.
"""

import string
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from moodwire.llm.batches import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    flatten_text_bytes,
)

WHITE_SPACE = string.whitespace.encode()
SPACE_AND_PUNCTUATION = WHITE_SPACE + string.punctuation.encode()

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit hash with full avalanche."""
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian integer, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


class PackedSets(NamedTuple):
    """One sorted set of integers per text, stored as a flat array with offsets."""

    values: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes())

    def of(self, text_index: int) -> np.ndarray:
        return self.values[self.offsets[text_index] : self.offsets[text_index + 1]]


class TokenizedTexts:
    """A batch of texts split into words: maximal runs of bytes not in the ASCII `separators`."""

    def __init__(self, texts: pa.Array, separators: bytes) -> None:
        data, offsets = flatten_text_bytes(texts)
        self._data = np.insert(data, offsets, separators[0])
        is_word_byte = np.ones(256, bool)
        is_word_byte[list(separators)] = False
        in_word = np.frombuffer(
            self._data.tobytes().translate(is_word_byte.tobytes()), bool
        )
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.counts = np.diff(
            np.searchsorted(self._edges[::2], offsets + np.arange(len(offsets)))
        )

    def hashed_shingles(self, width: int) -> PackedSets:
        """Return shingles as 64-bit hashes that are stable across batches."""
        shingles = self._fold(
            self._hashes(), width, lambda acc, word: acc * GOLDEN_RATIO_64 + word
        )
        return _deduplicate_sets(mix64(shingles.values), shingles.offsets)

    def numbered_shingles(self, width: int) -> PackedSets:
        """Return shingles as small, collision-free ids, comparable only within this batch."""
        words = binary_array(self._data, np.append(self._edges, len(self._data)))[::2]
        word_ids = _dictionary_encode(words) + 1
        base = len(word_ids) + 1
        return _deduplicate_sets(
            *self._fold(
                word_ids,
                width,
                lambda acc, word: _dictionary_encode(pa.array(acc * base + word)),
            )
        )

    def _hashes(self) -> np.ndarray:
        starts = self._edges[::2]
        lengths = self._edges[1::2] - self._edges[::2]
        chunks = sliding_uint64(self._data)
        first_chunks = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_chunks + lengths.view(np.uint64) * GOLDEN_RATIO_64)

        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        offsets = 8 * concat_ranges(1, n_extra_chunks)
        extra_chunks = (
            chunks[starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        np.add.at(
            hashes, word_indices, mix64(mix64(extra_chunks) + offsets.view(np.uint64))
        )
        return hashes

    def _fold(self, words: np.ndarray, width: int, combine: Callable) -> PackedSets:
        """Left-fold each shingle's words with `combine`, zero-padding short texts."""
        starts = lengths_to_offsets(self.counts + width - 1)
        padded = np.zeros(starts[-1], words.dtype)
        padded[concat_ranges(starts[:-1], self.counts)] = words
        shingles = padded
        for step in range(1, width):
            shingles = combine(shingles[:-1], padded[step:])
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return PackedSets(
            shingles[concat_ranges(starts[:-1], counts)], lengths_to_offsets(counts)
        )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _deduplicate_sets(values: np.ndarray, offsets: np.ndarray) -> PackedSets:
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:stop].sort()
    is_first_occurrence = np.ones(len(values) + 1, bool)
    is_first_occurrence[1:-1] = values[1:] != values[:-1]
    is_first_occurrence[offsets] = True
    unique_indices = np.flatnonzero(is_first_occurrence[:-1])
    return PackedSets(values[unique_indices], np.searchsorted(unique_indices, offsets))
