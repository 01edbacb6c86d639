"""Fast similarity sketches (Dahlgaard, Knudsen and Thorup, FOCS 2017) and LSH banding.

The probability that two sketches match in a coordinate equals their sets' Jaccard similarity, and
the number of matches obeys Chernoff bounds regardless of set size. A sketch of `t` coordinates
takes O(t log t + n) hash evaluations for `n` elements, compared with `t * n` for classic MinHash.
"""

import numpy as np

from moodwire.llm.batches import concat_ranges
from moodwire.llm.shingles import GOLDEN_RATIO_64, PackedSets, mix64

EMPTY_BIN = np.iinfo(np.uint64).max

_ROUND_SHIFT = 48
_MAX_BAND_WIDTH = 16


def compute_sketches(sets: PackedSets, n_bins: int) -> np.ndarray:
    """Return one row of `n_bins` coordinates per set. Only empty sets produce `EMPTY_BIN` values.

    In each of the first `n_bins` rounds every element is hashed to a bin and a value. In each of
    the next `n_bins` rounds all elements go to one fixed bin, so no bin stays empty. A bin keeps
    the smallest value of the earliest round. Later rounds therefore cannot change a full sketch,
    which allows running them in batches of doubling size and only for sets with an empty bin.
    """
    sizes = sets.sizes()
    sketches = np.full((len(sizes), n_bins), EMPTY_BIN, np.uint64)
    pending_sets = np.flatnonzero(sizes)
    start_round = 0
    while len(pending_sets):
        end_round = (
            min(max(2 * start_round, 1), n_bins) if start_round < n_bins else 2 * n_bins
        )
        rounds = np.arange(start_round, end_round, dtype=np.uint64)[:, None]
        elements = sets.values[
            concat_ranges(sets.offsets[pending_sets], sizes[pending_sets])
        ]
        hashes = mix64(elements + rounds * GOLDEN_RATIO_64)
        bins = (
            (hashes >> 32) * np.uint64(n_bins) >> 32
            if start_round < n_bins
            else rounds - n_bins
        )
        flat_indices = np.repeat(
            pending_sets * n_bins, sizes[pending_sets]
        ) + bins.view(np.int64)
        values = rounds << _ROUND_SHIFT | hashes & ((1 << _ROUND_SHIFT) - 1)
        np.minimum.at(
            sketches.reshape(-1), flat_indices.reshape(-1), values.reshape(-1)
        )
        pending_sets = pending_sets[(sketches[pending_sets] == EMPTY_BIN).any(axis=1)]
        start_round = end_round
    return sketches


def lsh_band_keys(sets: PackedSets, n_bands: int, band_width: int) -> np.ndarray:
    """Return one key per set and band, hashed from the band index and its sketch coordinates."""
    bands = compute_sketches(sets, n_bands * band_width).reshape(
        -1, band_width, n_bands
    )
    keys = mix64(np.arange(n_bands, dtype=np.uint64))
    for coordinate in range(band_width):
        keys = mix64(keys + bands[:, coordinate])
    return keys.view(np.int64)


def choose_band_width(threshold: float, n_bands: int, max_miss_rate: float) -> int:
    """Return the largest width with a false negative rate within `max_miss_rate` at `threshold`."""
    for width in range(_MAX_BAND_WIDTH, 0, -1):
        if (1 - threshold**width) ** n_bands <= max_miss_rate:
            return width
    raise ValueError(f"{n_bands} bands are too few for a similarity of {threshold}")
