"""A linear-chain conditional random field with binary labels (Lafferty et al., ICML 2001).

A label sequence's score is the sum of the feature weights of its positive items, plus a transition
weight for each adjacent pair. Transitions depend on both labels and on the edge type between them.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

# Training splits longer chains into chunks of this length so that they fit in one padded array.
_CHUNK_LENGTH = 64
_STEPS = 150
_LEARNING_RATE = 0.15


class ChainItem(NamedTuple):
    """A labelled item in a chain. `edge` is the type (0 or 1) of its incoming edge."""

    features: Sequence[str]
    edge: int
    label: int


class ChainCrf(NamedTuple):
    """Feature weights, plus transition weights indexed by edge type, previous label and label."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def score(self, features: Iterable[str]) -> float:
        return sum(self.weights.get(feature, 0.0) for feature in features)

    def viterbi(self, scores: Sequence[float], edges: Sequence[int]) -> list[bool]:
        """Return the best label sequence for the item scores. Ties go to the negative label."""
        if not scores:
            return []
        neg_score = 0.0
        pos_score = scores[0]
        backpointers = []
        for score, edge in zip(scores[1:], edges[1:]):
            (t00, t01), (t10, t11) = self.transitions[edge]
            to_negative = neg_score + t00, pos_score + t10
            to_positive = neg_score + t01, pos_score + t11
            backpointers.append(
                (to_negative[1] > to_negative[0], to_positive[1] > to_positive[0])
            )
            neg_score = max(to_negative)
            pos_score = max(to_positive) + score
        labels = [pos_score > neg_score]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def fit_chain_crf(chains: Iterable[Sequence[ChainItem]], l2: float = 1.0) -> ChainCrf:
    """Maximize the L2-regularized conditional likelihood with Adam. Requires at least one item."""
    chunks = [
        c[i : i + _CHUNK_LENGTH]
        for c in chains
        for i in range(0, len(c), _CHUNK_LENGTH)
    ]
    items = [item for chunk in chunks for item in chunk]
    mask = (
        np.arange(max(map(len, chunks)))
        < np.array([len(chunk) for chunk in chunks])[:, None]
    )
    vocab: dict[str, int] = {}
    columns = np.array(
        [vocab.setdefault(f, len(vocab)) for i in items for f in i.features]
    )
    rows = np.repeat(np.arange(len(items)), [len(item.features) for item in items])
    edges, labels = np.zeros((2, *mask.shape), np.int64)
    edges[mask], labels[mask] = [i.edge for i in items], [i.label for i in items]
    transition_ids = (4 * edges[:, 1:] + 2 * labels[:, :-1] + labels[:, 1:])[
        mask[:, 1:]
    ]
    observed_counts = np.bincount(transition_ids, minlength=8)

    parameters = np.zeros(8 + len(vocab))
    mean = 0.0
    variance = 0.0
    scores = np.zeros(mask.shape)
    for step in range(1, _STEPS + 1):
        scores[mask] = np.bincount(rows, parameters[8:][columns], len(items))
        marginals, expected_counts = compute_marginals(
            scores, edges, mask, parameters[:8].reshape(2, 2, 2)
        )
        feature_grad = np.bincount(columns, (marginals - labels)[mask][rows])
        grad = (
            np.append(expected_counts.ravel() - observed_counts, feature_grad)
            + l2 * parameters
        )
        mean = 0.9 * mean + 0.1 * grad
        variance = 0.9 * variance + 0.1 * grad**2
        learning_rate = _LEARNING_RATE * (1 - step / (_STEPS + 1))
        parameters -= (
            learning_rate * mean / np.sqrt((variance + 1e-12) * (1 - 0.9**step))
        )
    weights = dict(zip(vocab, parameters[8:].tolist()))
    return ChainCrf(weights, parameters[:8].reshape(2, 2, 2).tolist())


def compute_marginals(
    scores: np.ndarray, edges: np.ndarray, mask: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's positive-label probability and the expected count of each transition.

    Runs the forward-backward algorithm on one padded chain per row; `mask` is false for padding.
    With binary labels, each message is a scalar: the odds of the positive label.
    """
    (t00, t01), (t10, t11) = np.where(
        mask.T, np.exp(transitions).transpose(1, 2, 0)[:, :, edges.T], 1
    )
    odds = np.exp(np.clip(scores.T, -50, 50))
    forward, backward = odds.copy(), odds.copy()
    for i in range(1, len(odds)):
        forward[i] *= (t01[i] + forward[i - 1] * t11[i]) / (
            t00[i] + forward[i - 1] * t10[i]
        )
    for i in range(len(odds) - 1, 0, -1):
        backward[i - 1] *= (t10[i] + backward[i] * t11[i]) / (
            t00[i] + backward[i] * t01[i]
        )

    prev_odds, next_odds = forward[:-1], backward[1:]
    pair_probs = np.stack(
        [
            t00[1:],
            t01[1:] * next_odds,
            prev_odds * t10[1:],
            prev_odds * t11[1:] * next_odds,
        ]
    )
    pair_probs *= mask.T[1:] / pair_probs.sum(axis=0)
    counts = [
        (pair_probs * (edges.T[1:] == edge_type)).sum(axis=(1, 2))
        for edge_type in (0, 1)
    ]
    return (forward * backward / (odds + forward * backward)).T, np.reshape(
        counts, (2, 2, 2)
    )
