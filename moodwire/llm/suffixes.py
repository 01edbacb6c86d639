"""Suffix sampling for a sparse suffix array that finds every repeated substring of a given length.

A *window* is a substring of that length. Its *anchor* is its minimizer: the leftmost 8-byte n-gram
with the smallest hash. Equal windows have their anchors at the same offset, so only suffixes that
start at an anchor need sorting: about one in 22 for 50-byte windows. Each suffix stores just the
bytes that its windows cover on either side of the anchor, so all comparisons use the actual text.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from moodwire.llm.batches import flatten_text_bytes
from moodwire.llm.shingles import GOLDEN_RATIO_64, sliding_uint64

NGRAM_BYTES = 8

# A suffix's source text, its anchor offset, and the byte counts stored before and from that offset.
ORIGIN_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("variant", "<i8"),
        ("at", "<i4"),
        ("before", "<i2"),
        ("after", "<i2"),
    ]
)

_WINDOWS_PER_STEP = 1 << 16
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


class Suffixes(NamedTuple):
    """A batch of suffixes: `origins` metadata and zero-padded, anchor-aligned `strings` rows."""

    length: int
    origins: np.ndarray
    strings: np.ndarray

    @classmethod
    def concatenate(cls, parts: list[Self]) -> Self:
        lengths, origins, strings = zip(*parts)
        return cls(lengths[0], np.concatenate(origins), np.concatenate(strings))

    def take(self, indices: np.ndarray) -> Self:
        return self._replace(
            origins=self.origins.take(indices), strings=self.strings.take(indices, 0)
        )

    def forwards(self) -> np.ndarray:
        """Return the bytes from the start of each anchor onward."""
        return self.strings[:, self.length - NGRAM_BYTES :]

    def backwards(self) -> np.ndarray:
        """Return the bytes up to the end of each anchor, in reverse order."""
        return self.strings[:, self.length - 1 :: -1]

    def pack(self) -> bytes:
        """Serialize to a zstd block without padding, byte-shuffling origins to compress better."""
        byte_planes = self.origins.view(np.uint8).reshape(-1, ORIGIN_DTYPE.itemsize).T
        content = (
            byte_planes.tobytes()
            + self.strings[_valid_byte_mask(self.origins, self.length)].tobytes()
        )
        header = np.array([len(self.origins), len(content)], "<i4")
        return header.tobytes() + pa.Codec("zstd", 3).compress(content, asbytes=True)

    @classmethod
    def unpack(cls, block: bytes, length: int) -> Self:
        n_rows, n_bytes = np.frombuffer(block, "<i4", 2).tolist()
        content = np.frombuffer(pa.decompress(block[8:], n_bytes, "zstd"), np.uint8)
        byte_planes, text_bytes = np.split(content, [n_rows * ORIGIN_DTYPE.itemsize])
        origins = np.frombuffer(
            byte_planes.reshape(-1, n_rows).T.tobytes(), ORIGIN_DTYPE
        )
        strings = np.zeros((n_rows, 2 * length - NGRAM_BYTES), np.uint8)
        strings[_valid_byte_mask(origins, length)] = text_bytes
        return cls(length, origins, strings)


def iter_anchored_suffixes(batch: pa.RecordBatch, length: int) -> Iterator[Suffixes]:
    """Yield suffixes of `(doc_id, variant, text)` rows. Each window belongs to exactly one."""
    data, offsets = flatten_text_bytes(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    variants = batch["variant"].to_numpy()
    window_ends = offsets[1:] - length + 1
    boundaries = np.union1d(offsets, window_ends)
    for base in range(0, len(data) - length + 1, _WINDOWS_PER_STEP):
        chunk = data[base : base + _WINDOWS_PER_STEP + length - 1]
        anchors = _find_anchors(chunk, length)

        # Consecutive windows that share an anchor form one suffix. Drop those that span two texts.
        is_run_start = np.append(True, anchors[1:] != anchors[:-1])
        is_run_start[
            boundaries[slice(*np.searchsorted(boundaries, [base, base + len(anchors)]))]
            - base
        ] = True
        first = np.flatnonzero(is_run_start)
        last = np.append(first[1:], len(anchors)) - 1
        row = np.searchsorted(offsets, base + first, "right") - 1
        in_bounds = base + first < window_ends[row]
        first = first[in_bounds]
        last = last[in_bounds]
        row = row[in_bounds]
        anchor_pos = (anchors[first] & _LOW_32_MASK).view(np.int64)

        origins = np.empty(len(anchor_pos), ORIGIN_DTYPE)
        origins["doc_id"], origins["variant"] = doc_ids[row], variants[row]
        origins["at"] = base + anchor_pos - offsets[row]
        origins["before"], origins["after"] = (
            anchor_pos - first,
            last + length - anchor_pos,
        )
        contexts = sliding_window_view(
            np.pad(chunk, length - NGRAM_BYTES), 2 * length - NGRAM_BYTES
        )
        yield Suffixes(
            length,
            origins,
            contexts[anchor_pos] * _valid_byte_mask(origins, length).view(np.uint8),
        )


def _find_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return each window's anchor, with its hash in the high 32 bits and offset in the low 32."""
    ngrams = sliding_uint64(data)[: len(data) - NGRAM_BYTES + 1]
    minima = ngrams * GOLDEN_RATIO_64 & ~_LOW_32_MASK | np.arange(
        len(ngrams), dtype=np.uint64
    )
    span, target_span = 1, length - NGRAM_BYTES + 1
    while span < target_span:
        step = min(span, target_span - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return minima


def _valid_byte_mask(origins: np.ndarray, length: int) -> np.ndarray:
    relative_offsets = np.arange(NGRAM_BYTES - length, length)
    sizes = np.arange(length + 1)[:, None]
    start_masks = relative_offsets >= -sizes
    end_masks = relative_offsets < sizes
    return start_masks.take(origins["before"], 0) & end_masks.take(origins["after"], 0)
