"""Find repeated byte windows within one range partition of a sparse suffix array.

A window is identified by its suffix and its *offset*, the number of its bytes before the anchor.
Two windows with the same offset are equal if their suffixes match forward over the remaining bytes
and backward over the anchor and offset. Both conditions can be checked using the longest common
prefix (LCP) of adjacent suffixes in sorted order.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from moodwire.llm.batches import binary_array, list_array, run_starts
from moodwire.llm.suffix_sorting import (
    common_prefix_lengths,
    multikey_quicksort,
    to_sort_keys,
)
from moodwire.llm.suffixes import NGRAM_BYTES, Suffixes

# Spans are packed as `start << 32 | end`. If `window` is not NULL, the spans are removed only if
# an earlier document contains that window.
REPEATS_SCHEMA = "doc_id long, variant long, spans array<long>, window binary"


class _SortedSuffixes:
    """Sorted suffixes and their LCP array: the prefix length each shares with its predecessor."""

    def __init__(self, rows: np.ndarray, keys: np.ndarray) -> None:
        order = multikey_quicksort(keys)
        keys = keys.take(order, 0)
        self.rows = rows[order]
        self.shared = np.append(0, common_prefix_lengths(keys[1:], keys[:-1]))[
            : len(rows)
        ]

    def longest_matches(self, n_rows: int) -> np.ndarray:
        """Return each row's maximum LCP length with any other suffix."""
        max_lcp = np.zeros(n_rows, np.int64)
        max_lcp[self.rows] = np.maximum(self.shared, np.roll(self.shared, -1))
        return max_lcp

    def restricted(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the LCP array of the rows selected by `mask`, and each row's rank among them."""
        positions = np.flatnonzero(mask[self.rows])
        lcp = np.minimum.reduceat(
            np.append(self.shared, 0), np.append(0, positions + 1)
        )[:-1]
        return lcp, np.argsort(self.rows[positions])


def find_repeats_in_bucket(
    suffixes: Suffixes, splitters: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield `REPEATS_SCHEMA` batches for the suffixes between two splitters, given as byte rows.

    Windows that occur in an earlier document within this bucket are resolved locally. A window can
    have duplicates in another bucket only if its forward part is a prefix of a splitter. For those,
    the earliest local occurrences are emitted with the window's bytes for cross-bucket comparison.
    """
    window_size = suffixes.length
    origins = suffixes.origins
    n_rows = len(suffixes.origins)
    keys = to_sort_keys(suffixes.forwards())
    splitter_lcp = np.zeros(n_rows, np.int64)
    for splitter in to_sort_keys(splitters):
        matching_rows = np.flatnonzero(keys[:, 0] == splitter[0])
        splitter_lcp[matching_rows] = np.maximum(
            splitter_lcp[matching_rows],
            common_prefix_lengths(keys[matching_rows], splitter),
        )
    forward_sorted = _SortedSuffixes(np.arange(n_rows), keys)
    del keys

    # Compute the range of offsets at which each suffix's window may have a duplicate.
    max_offsets = origins["before"].astype(np.int64)
    max_lcp = np.maximum(forward_sorted.longest_matches(n_rows), splitter_lcp)
    min_offsets = window_size - np.minimum(origins["after"], max_lcp)
    rows = np.flatnonzero(min_offsets <= max_offsets)
    backward_sorted = _SortedSuffixes(rows, to_sort_keys(suffixes.backwards()[rows]))
    is_bucket_local = window_size - splitter_lcp > max_offsets
    np.minimum(
        max_offsets,
        backward_sorted.longest_matches(n_rows) - NGRAM_BYTES,
        out=max_offsets,
        where=is_bucket_local,
    )

    is_candidate = min_offsets <= max_offsets
    forward_lcp, forward_ranks = forward_sorted.restricted(is_candidate)
    backward_lcp, backward_ranks = backward_sorted.restricted(is_candidate)
    candidates = suffixes.take(np.flatnonzero(is_candidate))
    min_offsets = min_offsets[is_candidate]
    max_offsets = max_offsets[is_candidate]
    splitter_lcp = splitter_lcp[is_candidate]
    doc_ids = candidates.origins["doc_id"].copy()
    anchors = candidates.origins["at"].astype(np.int64)

    # All windows of a suffix overlap at its anchor, so the repeated ones merge into a single span.
    starts = np.zeros_like(anchors)
    ends = np.zeros_like(anchors)
    for offset in range(window_size - NGRAM_BYTES + 1):
        rows = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
        forward_run_ids = np.cumsum(forward_lcp < window_size - offset)[
            forward_ranks[rows]
        ]
        backward_run_ids = np.cumsum(backward_lcp < NGRAM_BYTES + offset)[
            backward_ranks[rows]
        ]
        window_ids = (
            pa.array(forward_run_ids << 32 | backward_run_ids)
            .dictionary_encode()
            .indices.to_numpy()
        )
        min_doc_ids = np.full(len(rows), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, window_ids, doc_ids[rows])
        is_repeat = doc_ids[rows] > min_doc_ids[window_ids]

        repeat_rows = rows[is_repeat]
        starts[repeat_rows] = anchors[repeat_rows] - offset
        ends[repeat_rows] = np.maximum(
            ends[repeat_rows], starts[repeat_rows] + window_size
        )
        is_unresolved = ~is_repeat & (splitter_lcp[rows] >= window_size - offset)
        if is_unresolved.any():
            yield _unresolved_windows(
                candidates.take(rows[is_unresolved]), window_ids[is_unresolved], offset
            )

    repeat_rows = np.flatnonzero(ends)
    spans = starts[repeat_rows] << 32 | ends[repeat_rows]
    batch, _ = _group_spans_by_text(
        candidates.origins[repeat_rows], spans, np.zeros_like(spans)
    )
    yield batch.append_column("window", pa.nulls(len(batch), pa.binary()))


def _unresolved_windows(
    suffixes: Suffixes, window_ids: np.ndarray, offset: int
) -> pa.RecordBatch:
    window_size = suffixes.length
    starts = suffixes.origins["at"].astype(np.int64) - offset
    batch, representative_rows = _group_spans_by_text(
        suffixes.origins, starts << 32 | starts + window_size, window_ids
    )
    window_bytes = suffixes.strings[
        representative_rows, window_size - NGRAM_BYTES - offset :
    ][:, :window_size]
    column = binary_array(
        window_bytes.flatten(), np.arange(len(representative_rows) + 1) * window_size
    )
    return batch.append_column("window", column.cast(pa.binary()))


def _group_spans_by_text(
    origins: np.ndarray, spans: np.ndarray, group_ids: np.ndarray
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return one span list per text and group, and a representative input row index for each."""
    keys = origins["variant"], origins["doc_id"], group_ids
    order = np.lexsort(keys)
    group_starts = np.unique(np.concatenate([run_starts(key[order]) for key in keys]))
    representative_rows = order[group_starts]
    columns = {
        name: origins[name][representative_rows] for name in ("doc_id", "variant")
    }
    span_lists = list_array(spans[order], np.append(group_starts, len(spans)))
    return pa.record_batch(columns | {"spans": span_lists}), representative_rows
