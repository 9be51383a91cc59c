"""Logistic regression on sparse binary features, for small training tables."""

from __future__ import annotations

import numpy as np


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``offsets``; empty rows give 0."""
    total = np.concatenate([[0.0], np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def probability(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


class SparseLogistic:
    """Weights over feature slots, over a few dense columns, and an intercept.

    Only the ``chosen`` slots whose frequency differs most between the classes
    get a weight; these are fitted by Newton steps with a ridge penalty.
    """

    def __init__(self, slots: int, dense: int):
        self.weights, self.dense, self.intercept = np.zeros(slots), np.zeros(dense), 0.0

    def scores(self, slots: np.ndarray, offsets: np.ndarray, dense: np.ndarray) -> np.ndarray:
        return row_sums(self.weights[slots], offsets) + dense @ self.dense + self.intercept

    def fit(
        self,
        slots: np.ndarray,
        offsets: np.ndarray,
        dense: np.ndarray,
        target: np.ndarray,
        chosen: int = 400,
        ridge: float = 0.5,
        steps: int = 25,
    ) -> SparseLogistic:
        n, width = len(target), len(self.weights)
        rows = np.repeat(np.arange(n), np.diff(offsets))
        seen = np.bincount(slots, minlength=width)
        with_class = np.bincount(slots, target[rows], minlength=width)
        share = target.mean()
        surprise = np.abs(with_class - seen * share) / np.sqrt(seen * share * (1 - share) + 1)
        best = np.sort(np.argsort(-surprise, kind="stable")[:chosen])
        place = np.full(width, -1)
        place[best] = np.arange(len(best))
        inputs = np.zeros((n, len(best)))
        used = place[slots] >= 0
        inputs[rows[used], place[slots[used]]] = 1
        inputs = np.column_stack([inputs, dense, np.ones(n)])
        penalty = np.full(inputs.shape[1], ridge)
        penalty[-1] = 1e-6
        found = np.zeros(inputs.shape[1])
        for _ in range(steps):
            chance = probability(inputs @ found)
            slope = inputs.T @ (chance - target) + penalty * found
            curve = (inputs * (chance * (1 - chance) + 1e-9)[:, None]).T @ inputs + np.diag(penalty)
            move = np.linalg.solve(curve, slope)
            found -= move * min(1.0, 5 / (np.abs(move).max() + 1e-12))
            if np.abs(move).max() < 1e-4:
                break
        self.weights[best] = found[: len(best)]
        self.dense, self.intercept = found[len(best) : -1], float(found[-1])
        return self
