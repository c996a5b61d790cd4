"""Small gradient-boosted trees for two classes, in numpy."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of a fixed depth as flat arrays: node i has the children 2i + 1 and 2i + 2."""

    depth: int = 3
    rounds: int = 40
    rate: float = 0.3
    bins: int = 16
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, self.bins + 1)[1:-1])) for j in range(x.shape[1])]
        odds = np.zeros(len(y))
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-odds))
            self.trees.append(self._grow(x, y - p, p * (1 - p), cuts))
            odds += self._leaf(self.trees[-1], x)
        return self

    def _grow(self, x: np.ndarray, slope: np.ndarray, curve: np.ndarray, cuts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        size = 2 ** (self.depth + 1) - 1
        feature, cut, value = np.zeros(size, int), np.full(size, np.inf), np.zeros(size)
        node = np.zeros(len(x), int)
        for i in range(size):
            own = node == i
            g, h = slope[own].sum(), curve[own].sum()
            value[i] = self.rate * g / (h + 1)
            if i >= size // 2 or own.sum() < 8:
                continue
            best = 1e-6
            for j, at in enumerate(cuts):
                for c in at:
                    left = own & (x[:, j] <= c)
                    gl, hl = slope[left].sum(), curve[left].sum()
                    gain = gl**2 / (hl + 1) + (g - gl) ** 2 / (h - hl + 1) - g**2 / (h + 1)
                    if gain > best:
                        best, feature[i], cut[i] = gain, j, c
            if np.isfinite(cut[i]):
                node[own] = 2 * i + 1 + (x[own, feature[i]] > cut[i])
        return feature, cut, value

    def _leaf(self, tree: tuple[np.ndarray, np.ndarray, np.ndarray], x: np.ndarray) -> np.ndarray:
        feature, cut, value = tree
        node = np.zeros(len(x), int)
        for _ in range(self.depth):
            inner = np.isfinite(cut[node])
            node = np.where(inner, 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > cut[node]), node)
        return value[node]

    def odds(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of the second class."""
        return sum((self._leaf(t, x) for t in self.trees), np.zeros(len(x)))
