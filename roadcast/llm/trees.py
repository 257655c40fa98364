"""Small gradient-boosted trees for numeric features, fitted in memory on a bounded number of rows.

Trees are complete and stored as arrays, so a batch is scored level by level without walking
single rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """``features`` and ``limits`` have one row per tree and one entry per inner node in breadth-first
    order; ``leaves`` has the scores. A row goes right where its value exceeds the limit. ``gains`` is
    the total gain of the splits on each feature."""

    start: float
    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    gains: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of the positive class, or the expected number if numbers were fitted."""
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            at = np.zeros(len(rows), dtype=np.int64)
            while len(at) and at[0] < len(features):
                at = 2 * at + 1 + (rows[every, features[at]] > limits[at])
            total += leaves[at - len(features)]
        return total


def _split_gains(g: np.ndarray, h: np.ndarray, all_g: np.ndarray, all_h: np.ndarray, penalty: float) -> np.ndarray:
    """Gain of sending the rows summed up in ``g`` and ``h`` left and the others right."""
    return g**2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty) - all_g**2 / (all_h + penalty)


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray | None = None,
    trees: int = 60,
    depth: int = 4,
    rate: float = 0.2,
    penalty: float = 1.0,
    row_share: float = 1.0,
    feature_share: float = 1.0,
    seed: int = 0,
    numeric: bool = False,
) -> BoostedTrees:
    """Fit log-loss trees, or with ``numeric`` trees of squared loss; splits maximise the
    second-order gain.

    Columns of zeros and ones are summed by matrix products, all others over quantile bins.
    ``row_share`` and ``feature_share`` are the parts of the rows and features drawn for each tree.
    """
    dice = np.random.default_rng(seed)
    weights = np.ones(len(rows)) if weights is None else weights
    flags = np.flatnonzero(((rows == 0) | (rows == 1)).all(axis=0))
    others = np.setdiff1d(np.arange(rows.shape[1]), flags)
    zeros = (1 - rows[:, flags]).T.astype(np.float32)
    cuts = {f: np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in others}
    binned = {f: np.searchsorted(cut, rows[:, f], side="left") for f, cut in cuts.items()}
    names = np.concatenate([flags, *[np.full(len(cut), f) for f, cut in cuts.items()]]).astype(np.int64)
    values = np.concatenate([np.full(len(flags), 0.5), *cuts.values()])
    mean = np.average(labels, weights=weights)
    chance = np.clip(mean, 1e-3, 1 - 1e-3)
    start = float(mean if numeric else np.log(chance / (1 - chance)))
    score = np.full(len(rows), start)
    inner = (1 << depth) - 1
    features, limits = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves, importance = np.zeros((trees, inner + 1)), np.zeros(rows.shape[1])
    every = np.arange(len(rows))
    for tree in range(trees):
        drawn = weights if row_share >= 1 else weights * (dice.random(len(rows)) < row_share)
        usable = np.ones(rows.shape[1], dtype=bool) if feature_share >= 1 else dice.random(rows.shape[1]) < feature_share
        if numeric:
            slope, bend = drawn * (labels - score), drawn
        else:
            chance = 1 / (1 + np.exp(-score))
            slope, bend = drawn * (labels - chance), drawn * chance * (1 - chance)
        at = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            node = at - first
            all_g, all_h = np.bincount(node, slope, width), np.bincount(node, bend, width)
            spread = np.zeros((len(rows), 2 * width), dtype=np.float32)
            spread[every, node], spread[every, width + node] = slope, bend
            sums = (zeros @ spread).astype(np.float64)
            gains = [_split_gains(sums[:, :width], sums[:, width:], all_g, all_h, penalty)]
            for feature, cut in cuts.items():
                cell = node * BINS + binned[feature]
                g = np.bincount(cell, slope, width * BINS).reshape(width, BINS).cumsum(axis=1)[:, : len(cut)].T
                h = np.bincount(cell, bend, width * BINS).reshape(width, BINS).cumsum(axis=1)[:, : len(cut)].T
                gains.append(_split_gains(g, h, all_g, all_h, penalty))
            gain = np.where(usable[names][:, None], np.concatenate(gains), 0.0)
            best = gain.argmax(axis=0) if len(gain) else np.zeros(width, np.int64)
            top = gain[best, np.arange(width)] if len(gain) else np.zeros(width)
            useful = top > 1e-6
            if len(gain):
                features[tree, first : first + width] = names[best]
                limits[tree, first : first + width] = np.where(useful, values[best], np.inf)
                np.add.at(importance, names[best][useful], top[useful])
            at = 2 * at + 1 + (rows[every, features[tree][at]] > limits[tree][at])
        g = np.bincount(at - inner, slope, inner + 1)
        h = np.bincount(at - inner, bend, inner + 1)
        leaves[tree] = rate * g / (h + penalty)
        score += leaves[tree][at - inner]
    return BoostedTrees(start, features, limits, leaves, importance)
