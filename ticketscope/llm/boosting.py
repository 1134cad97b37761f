"""A small gradient-boosted tree classifier for two classes, on numpy."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of fixed depth fitted to the gradient of the log loss.

    Each tree is three arrays in heap order: feature and threshold of the
    inner nodes (left if value <= threshold) and value of the leaves.
    """

    depth: int = 4
    rounds: int = 40
    rate: float = 0.3
    cuts: int = 24
    start: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start, self.trees = float(np.log(share / (1 - share))), []
        margin = np.full(len(y), self.start)
        grid = [np.unique(np.quantile(column, np.linspace(0, 1, self.cuts + 2)[1:-1])) for column in x.T]
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-margin))
            tree = self._tree(x, y - p, p * (1 - p), grid)
            self.trees.append(tree)
            margin += self._value(tree, x)
        return self

    def _tree(self, x, gradient, hessian, grid):
        inner = 2**self.depth - 1
        feature, threshold, at = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(len(x), int)
        for node in range(inner):
            here = np.flatnonzero(at == node)
            best, g, h = 1e-6, gradient[here], hessian[here]
            whole = g.sum() ** 2 / (h.sum() + 1)
            for f, cuts in enumerate(grid):
                if len(here) < 20 or not len(cuts):
                    continue
                side = np.searchsorted(cuts, x[here, f])
                left_g = np.bincount(side, g, len(cuts) + 1).cumsum()[:-1]
                left_h = np.bincount(side, h, len(cuts) + 1).cumsum()[:-1]
                gain = left_g**2 / (left_h + 1) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + 1) - whole
                k = int(gain.argmax())
                if gain[k] > best:
                    best, feature[node], threshold[node] = gain[k], f, cuts[k]
            at[here] = 2 * node + 1 + (x[here, feature[node]] > threshold[node])
        leaf = at - inner
        total = np.bincount(leaf, gradient, inner + 1)
        return feature, threshold, self.rate * total / (np.bincount(leaf, hessian, inner + 1) + 1)

    def _value(self, tree, x: np.ndarray) -> np.ndarray:
        feature, threshold, value = tree
        at, rows = np.zeros(len(x), int), np.arange(len(x))
        for _ in range(self.depth):
            at = 2 * at + 1 + (x[rows, feature[at]] > threshold[at])
        return value[at - len(feature)]

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log odds of class 1."""
        return self.start + sum((self._value(t, x) for t in self.trees), np.zeros(len(x)))
