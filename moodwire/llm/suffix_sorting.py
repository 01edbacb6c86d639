"""Sort fixed-length byte strings within a task and compute their common prefix lengths."""

import numpy as np

from moodwire.llm.batches import lengths_to_offsets, concat_ranges

_BYTE_STEPS = np.array([1 << 8 * count for count in range(8)], np.uint64)


def to_sort_keys(strings: np.ndarray) -> np.ndarray:
    """Pack rows of bytes into zero-padded 64-bit words, preserving lexicographic order."""
    n_rows, width = strings.shape
    padded = np.zeros((n_rows, -(-width // 8) * 8), np.uint8)
    padded[:, :width] = strings
    return padded.view(">u8").astype(np.uint64)


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of `keys` (Bentley and Sedgewick, SODA 1997).

    Each segment is three-way partitioned on one word, and only rows equal to the pivot advance to
    the next word, so no common prefix is compared twice. All segments at the same recursion level
    are partitioned together.
    """
    n_rows, n_words = keys.shape
    words = keys.reshape(-1)
    rng = np.random.default_rng(0)
    order = np.empty(n_rows, np.int64)
    rows = np.arange(n_rows)
    values = keys[:, 0]
    # Per-segment state: start position in the output, row count and index of the next word.
    output_starts = np.array([0])
    sizes = np.array([n_rows])
    depths = np.array([0])
    while True:
        if (is_segment_done := (sizes <= 1) | (depths == n_words)).any():
            is_row_done = np.repeat(is_segment_done, sizes)
            order[
                concat_ranges(output_starts[is_segment_done], sizes[is_segment_done])
            ] = rows[np.flatnonzero(is_row_done)]
            remaining = np.flatnonzero(~is_row_done)
            active_segments = np.flatnonzero(~is_segment_done)
            rows, values = rows[remaining], values[remaining]
            output_starts = output_starts[active_segments]
            sizes = sizes[active_segments]
            depths = depths[active_segments]
        if not len(sizes):
            return order

        segment_starts = lengths_to_offsets(sizes)[:-1]
        a, b, c = values[segment_starts + (rng.random((3, 1)) * sizes).astype(np.int64)]
        pivots = np.repeat(
            np.maximum(np.minimum(a, b), np.minimum(np.maximum(a, b), c)), sizes
        )
        is_less = values < pivots
        is_equal = values == pivots
        n_less = np.add.reduceat(is_less, segment_starts, dtype=np.int64)
        n_equal = np.add.reduceat(is_equal, segment_starts, dtype=np.int64)
        less, equal, greater = map(np.flatnonzero, (is_less, is_equal, values > pivots))

        next_word_indices = rows[equal] * n_words + np.repeat(
            np.minimum(depths + 1, n_words - 1), n_equal
        )
        values = np.concatenate(
            [values[less], words[next_word_indices], values[greater]]
        )
        rows = rows[np.concatenate([less, equal, greater])]
        output_starts = np.concatenate(
            [output_starts, output_starts + n_less, output_starts + n_less + n_equal]
        )
        depths = np.concatenate([depths, depths + 1, depths])
        sizes = np.concatenate([n_less, n_equal, sizes - n_less - n_equal])


def common_prefix_lengths(keys: np.ndarray, other_keys: np.ndarray) -> np.ndarray:
    """Return the row-wise common prefix length of `keys` and `other_keys`, in bytes."""
    diff = keys ^ other_keys
    mismatch_indices = (diff != 0).argmax(axis=1)
    first_diff = diff[np.arange(len(mismatch_indices)), mismatch_indices]
    prefix_lengths = (
        8 * mismatch_indices + 8 - np.searchsorted(_BYTE_STEPS, first_diff, "right")
    )
    return np.where(first_diff == 0, 8 * keys.shape[1], prefix_lengths)
