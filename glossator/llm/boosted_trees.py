"""Small gradient-boosted trees in numpy: fitted on a bounded sample, scored in whole batches.

All trees are complete and of equal depth, so a model is three flat arrays of nodes and
a batch is scored by a few array look-ups per level.  Features can be held monotonic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class BoostedTrees:
    """Nodes of each tree in level order, then its leaves; a row goes right if its feature exceeds the threshold."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Score of each row of features."""
        trees, inner = self.feature.shape
        if not trees:
            return np.full(len(rows), self.base)
        which, node, at = np.arange(trees), np.zeros((len(rows), trees), np.int64), np.arange(len(rows))[:, None]
        while node[0, 0] < inner if len(rows) else False:
            node = 2 * node + 1 + (rows[at, self.feature[which, node]] > self.threshold[which, node])
        return self.base + self.leaf[which, node - inner].sum(axis=1)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        return 1 / (1 + np.exp(-self.log_odds(rows)))


def fit(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None, monotone: tuple[int, ...] = (),
        trees: int = 80, depth: int = 3, rate: float = 0.15, shrink: float = 2.0) -> BoostedTrees:
    """Boosted trees for 0/1 labels by second-order boosting of the logistic loss over binned features.

    ``monotone`` has +1, -1 or 0 for each feature: with rising feature the score never
    falls, never rises, or is free.  Rows of one label only give a constant model.
    """
    n, width = rows.shape
    weights = np.ones(n) if weights is None else weights
    share = np.clip((weights * labels).sum() / max(weights.sum(), 1e-9), 1e-4, 1 - 1e-4) if n else 0.5
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if n == 0 or labels.min() == labels.max():
        return BoostedTrees(base, feature[:0], threshold[:0], leaf[:0])
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(width)]
    bins = [np.searchsorted(edges[f], rows[:, f], "left") for f in range(width)]  # a value equal to an edge stays left of it
    signs = list(monotone) + [0] * (width - len(monotone))
    score = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = weights * (labels - p), weights * np.maximum(p * (1 - p), 1e-6)
        node = np.zeros(n, np.int64)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            best = np.full(count, 1e-6)
            middle = np.zeros(count)
            for f in range(width):
                cell = (node - first) * BINS + bins[f]
                g = np.bincount(cell, slope, count * BINS).reshape(count, BINS)
                h = np.bincount(cell, curve, count * BINS).reshape(count, BINS)
                gl, hl = g.cumsum(axis=1)[:, :-1], h.cumsum(axis=1)[:, :-1]
                gr, hr = g.sum(axis=1)[:, None] - gl, h.sum(axis=1)[:, None] - hl
                left, right = (np.clip(a / (b + shrink), low[first:first + count, None], high[first:first + count, None])
                               for a, b in ((gl, hl), (gr, hr)))
                whole = (gl + gr) ** 2 / (hl + hr + shrink)
                gain = 2 * (gl * left + gr * right) - (hl + shrink) * left**2 - (hr + shrink) * right**2 - whole
                gain[(hl < 1e-3) | (hr < 1e-3) | (signs[f] * (right - left) < 0)] = 0
                cut = gain[:, :len(edges[f])].argmax(axis=1) if len(edges[f]) else np.zeros(count, np.int64)
                top = gain[np.arange(count), cut] if len(edges[f]) else np.zeros(count)
                for k in np.flatnonzero(top > best):
                    best[k], middle[k] = top[k], (left[k, cut[k]] + right[k, cut[k]]) / 2
                    feature[t, first + k], threshold[t, first + k] = f, edges[f][cut[k]]
            for k in range(count):
                at, sign = first + k, signs[feature[t, first + k]] if np.isfinite(threshold[t, first + k]) else 0
                low[2 * at + 1:2 * at + 3], high[2 * at + 1:2 * at + 3] = low[at], high[at]
                if sign:  # what lies below on either side stays on its side of the middle
                    (high if sign > 0 else low)[2 * at + 1] = (low if sign > 0 else high)[2 * at + 2] = middle[k]
            node = 2 * node + 1 + (rows[np.arange(n), feature[t, node]] > threshold[t, node])
        g, h = np.bincount(node - inner, slope, inner + 1), np.bincount(node - inner, curve, inner + 1)
        leaf[t] = rate * np.clip(g / (h + shrink), low[inner:], high[inner:])
        score += leaf[t, node - inner]
    return BoostedTrees(base, feature, threshold, leaf)


def fit_isotonic(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising step function from scores to label shares, by pooling neighbours that are out of order.

    Returns the mean score and the share of each pool, for use with ``numpy.interp``.
    """
    pools: list[list[float]] = []
    for i in np.argsort(scores, kind="stable"):
        pools.append([weights[i], weights[i] * labels[i], weights[i] * scores[i]])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    w, y, x = np.array(pools).reshape(-1, 3).T
    return x / w, y / w
