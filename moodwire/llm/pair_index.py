"""Vectorized byte-pair encoding (BPE) merges over many words, using an index of pair positions."""

import heapq

import numpy as np

from moodwire.llm.batches import run_starts

# Sentinel symbols for a word boundary and for a position removed by a merge.
BOUNDARY = -1
_TOMBSTONE = -2


class MergeRules:
    """A vocabulary's merge rules as `(left, right, merged)` token ids, in rank order."""

    def __init__(self, rules: np.ndarray) -> None:
        ranks = np.arange(len(rules))
        last_producer_rank = np.full(rules.max(initial=0) + 1, -1)
        np.maximum.at(last_producer_rank, rules[:, 2], ranks)
        if (last_producer_rank[rules[:, :2]] >= ranks[:, None]).any():
            raise ValueError("a merge uses a token that a later merge makes")
        self.rules = rules
        keys = _pair_keys(rules[:, 0], rules[:, 1])
        self._ranks = np.argsort(keys)
        self._keys = np.append(keys[self._ranks], np.iinfo(np.int64).max)

    def find(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the pairs that have a merge rule, and the ranks of those rules."""
        keys = _pair_keys(left, right)
        indices = np.searchsorted(self._keys, keys)
        found = self._keys[indices] == keys
        return found, self._ranks[indices[found]]


class PairIndex:
    """A doubly linked list of symbols, with the positions of mergeable pairs indexed by rank.

    A merge only creates pairs of higher rank, so applying each active rank globally in ascending
    order is equivalent to tokenizing each word separately. Stale positions stay in the index and
    are skipped when their rank is processed. Positions are packed as 32-bit integers, since most
    merges add only a few to each list.
    """

    def __init__(self, symbols: np.ndarray, merges: MergeRules) -> None:
        """`symbols` holds words with a `BOUNDARY` on both sides and is modified in place."""
        self._symbols, self._merges = symbols, merges
        self._next = np.arange(1, len(symbols) + 1, dtype=np.int32)
        self._previous = self._next - 2
        self._positions: dict[int, bytearray] = {}
        self._active_ranks: list[int] = []
        self._file(np.arange(len(symbols) - 1))

    def merge_all(self) -> np.ndarray:
        """Merge until no rule applies and return the remaining symbols, including boundaries."""
        while self._active_ranks:
            self._apply(heapq.heappop(self._active_ranks))
        return self._symbols[self._symbols != _TOMBSTONE]

    def _apply(self, rank: int) -> None:
        left, right, merged = self._merges.rules[rank]
        symbols, next_index = self._symbols, self._next
        indices = np.frombuffer(self._positions.pop(rank), np.int32).astype(np.intp)
        indices = indices[
            (symbols[indices] == left) & (symbols[next_index[indices]] == right)
        ]
        if not len(indices):
            return
        if left == right:
            indices = self._without_overlaps(np.unique(indices))
        right_indices = next_index[indices]
        symbols[indices], symbols[right_indices] = merged, _TOMBSTONE
        next_index[indices] = successors = next_index[right_indices]
        self._previous[successors] = indices
        self._file(np.concatenate([self._previous[indices], indices]))

    def _without_overlaps(self, indices: np.ndarray) -> np.ndarray:
        """Keep every other pair in a run like `a a a a a`, starting with the leftmost."""
        ordinals = np.arange(len(indices))
        overlaps_previous = np.append(False, self._next[indices[:-1]] == indices[1:])
        run_start = np.maximum.accumulate(np.where(overlaps_previous, 0, ordinals))
        return indices[(ordinals - run_start) % 2 == 0]

    def _file(self, indices: np.ndarray) -> None:
        found, ranks = self._merges.find(
            self._symbols[indices], self._symbols[self._next[indices]]
        )
        entries = np.sort(ranks << 32 | indices[found])
        ranks = entries >> 32
        indices = entries.astype(np.int32)
        offsets = run_starts(ranks)
        packed = indices.tobytes()
        starts = (offsets * indices.itemsize).tolist()
        for rank, start, stop in zip(
            ranks[offsets].tolist(), starts, [*starts[1:], len(packed)]
        ):
            if rank not in self._positions:
                heapq.heappush(self._active_ranks, rank)
                self._positions[rank] = bytearray()
            self._positions[rank] += packed[start:stop]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
