"""Detect benchmark items in documents using size-partitioned MinHash containment search.

Containment is the fraction of an item's word shingles that appear in a document. A short item and
a long document have a Jaccard similarity near zero, so equal-length signatures would rarely
collide. The sketches are therefore asymmetric:

- Items are partitioned by size, in powers of two. A partition stores the `k` smallest hashes of
  each item, with `k` chosen for its largest item so that any item that meets the threshold has at
  least one of them in the document.
- A document's sketch for a partition consists of all its hashes up to the largest one stored in
  that partition, regardless of document length.

A pair is a candidate if enough of the item's min-hashes are in the document's sketch. This yields
no false negatives, and each candidate is then verified against the actual words.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from moodwire.llm.batches import (
    map_batches,
    concat_ranges,
    iter_text_chunks,
    sanitize_text,
)
from moodwire.llm.shingles import SPACE_AND_PUNCTUATION, PackedSets, TokenizedTexts
from moodwire.session import materialize

# Items are indexed in blocks of about this size. Each block costs one scan of the documents.
BLOCK_BYTES = 16 << 20

_MATCHES_SCHEMA = "doc_id long, text_hash long, item_id long, containment double"
_ITEM_OVERHEAD_BYTES = 64

# Min-hashes kept beyond those needed to guarantee a hit; each raises the required hits by one.
_EXTRA_MIN_HASHES = 3
_FILTER_SLOTS_PER_VALUE = 16


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return a `doc_id, text_hash, item_id, containment` row for each item found in a document.

    `items` has an integer `item_id` and a `text`. Case, ASCII punctuation and spacing are ignored.
    An item shorter than one shingle must appear in full. NULL texts and texts without words never
    match. Each row of `docs` is evaluated independently; `text_hash` distinguishes rows that share
    an id. Items are deduplicated, and other columns are ignored.
    Documents are scanned in full, without a shuffle.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = docs.select(
        docs[id_col].cast("long"),
        xxhash64(docs[text_col]),
        sanitize_text(docs[text_col]),
    ).toDF("doc_id", "text_hash", "text")
    exact_threshold = Fraction(str(threshold))
    block_matches = (
        map_batches(
            texts,
            _ItemIndex(block, shingle_words, exact_threshold).search,
            _MATCHES_SCHEMA,
        )
        for block in _iter_item_blocks(items, block_bytes)
    )
    return reduce(lambda acc, df: acc.union(df), block_matches)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    **kwargs: float,
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_contamination`, preserving all columns."""
    matches = find_contamination(docs, items, id_col, text_col, **kwargs)
    flagged = materialize(
        matches.select("doc_id", "text_hash").distinct(), "contaminated"
    )
    same_text = xxhash64(docs[text_col]) == flagged["text_hash"]
    return docs.join(
        flagged, docs[id_col].eqNullSafe(flagged["doc_id"]) & same_text, "left_anti"
    )


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    items = items.select(
        col("item_id").cast("long"), sanitize_text("text").alias("text")
    )
    n_bytes = items.agg(F.sum(octet_length("text") + _ITEM_OVERHEAD_BYTES)).first()[0]
    n_blocks = math.ceil((n_bytes or 1) / block_bytes)
    block_col = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    for block_id in range(n_blocks):
        yield items.filter(block_col == block_id).distinct().toArrow()


class _SizePartition:
    """A min-hash index of items whose shingle counts are within a factor of two."""

    def __init__(
        self, sets: PackedSets, items: np.ndarray, max_missing: np.ndarray
    ) -> None:
        n_hashes = np.minimum(
            max_missing[items].max() + 1 + _EXTRA_MIN_HASHES, sets.sizes()[items]
        )
        min_hashes = sets.values[concat_ranges(sets.offsets[items], n_hashes)]
        order = np.argsort(min_hashes)
        self._items = items
        self._hits_needed = n_hashes - max_missing[items]
        self._minima = min_hashes[order]
        self._owners = np.repeat(np.arange(len(items)), n_hashes)[order]
        self._filter = np.zeros(
            1 << (_FILTER_SLOTS_PER_VALUE * len(min_hashes)).bit_length(), bool
        )
        self._filter[self._slots(min_hashes)] = True

    def candidates(self, documents: PackedSets) -> Iterator[tuple[int, int]]:
        """Return the (document row, item index) pairs that may meet the threshold."""
        sketch = np.flatnonzero(documents.values <= self._minima[-1])
        sketch = sketch[self._filter[self._slots(documents.values[sketch])]]
        starts = np.searchsorted(self._minima, documents.values[sketch])
        n_hits = (
            np.searchsorted(self._minima, documents.values[sketch], "right") - starts
        )
        rows = np.repeat(
            np.searchsorted(documents.offsets, sketch, "right") - 1, n_hits
        )
        hits = rows * len(self._items) + self._owners[concat_ranges(starts, n_hits)]
        pairs, counts = np.unique(hits, return_counts=True)
        rows, item_indices = np.divmod(pairs, len(self._items))
        is_candidate = counts >= self._hits_needed[item_indices]
        return zip(
            rows[is_candidate].tolist(),
            self._items[item_indices[is_candidate]].tolist(),
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._filter) - 1)


class _ItemIndex:
    """An index over one block of items, partitioned by shingle width and shingle count."""

    def __init__(
        self, items: pa.Table, shingle_words: int, threshold: Fraction
    ) -> None:
        self._ids, self._texts = (column.combine_chunks() for column in items.columns)
        words = _words(self._texts)
        widths = np.minimum(words.counts, shingle_words)
        sizes = words.hashed_shingles(shingle_words).sizes()
        self._may_lack = (
            sizes * (1 - threshold).numerator // (1 - threshold).denominator
        )
        size_classes = np.frexp(sizes)[1]
        self._partitions: dict[int, list[_SizePartition]] = {}
        for width in np.unique(widths[widths > 0]).tolist():
            sets, width_mask = words.hashed_shingles(width), widths == width
            masks = (
                width_mask & (size_classes == c)
                for c in np.unique(size_classes[width_mask])
            )
            self._partitions[width] = [
                _SizePartition(sets, np.flatnonzero(mask), self._may_lack)
                for mask in masks
            ]

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches):
            if matches := list(self._matches(batch["text"])):
                rows, items, containments = map(pa.array, zip(*matches))
                result = batch.select(["doc_id", "text_hash"]).take(rows)
                result = result.append_column("item_id", self._ids.take(items))
                yield result.append_column("containment", containments)

    def _matches(self, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
        words = _words(texts)
        for width, partitions in self._partitions.items():
            sets = words.hashed_shingles(width)
            candidates_by_row = {}
            for partition in partitions:
                for row, item in partition.candidates(sets):
                    candidates_by_row.setdefault(row, []).append(item)
            for row, items in candidates_by_row.items():
                for item, containment in self._verified(
                    texts[row : row + 1], items, width
                ):
                    yield row, item, containment

    def _verified(
        self, text: pa.Array, items: list[int], width: int
    ) -> Iterator[tuple[int, float]]:
        combined_texts = pa.concat_arrays(
            [text.cast(self._texts.type), self._texts.take(items)]
        )
        sets = _words(combined_texts).numbered_shingles(width)
        n_missing = np.add.reduceat(
            ~np.isin(sets.values, sets.of(0)), sets.offsets[1:-1], dtype=int
        )
        for item, missing, size in zip(
            items, n_missing.tolist(), sets.sizes()[1:].tolist()
        ):
            if missing <= self._may_lack[item]:
                yield item, (size - missing) / size


def _words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.utf8_lower(texts), SPACE_AND_PUNCTUATION)
