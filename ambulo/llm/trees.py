"""Gradient-boosted trees on few inputs, scored as flat numpy arrays."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Full binary trees of one depth: arrays of (tree, node) and, for leaves, (tree, leaf)."""

    start: float
    inputs: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of inputs."""
        total, everyone = np.full(len(rows), self.start), np.arange(len(rows))
        for inputs, thresholds, leaves in zip(self.inputs, self.thresholds, self.leaves):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < len(inputs):
                node = 2 * node + 1 + (rows[everyone, inputs[node]] > thresholds[node])
            total += leaves[node - len(inputs)]
        return 1 / (1 + np.exp(-total))


def _best_split(bins, slope, bend, low, high, signs, penalty):
    """(gain, input, bin, left value, right value) of the best allowed split, or None."""
    value = lambda g, h: np.clip(-g / (h + penalty), low, high)
    gain_of = lambda g, h, v: -(g * v + 0.5 * (h + penalty) * v * v)
    whole = gain_of(slope.sum(), bend.sum(), value(slope.sum(), bend.sum()))
    best = None
    for i, sign in enumerate(signs):
        g = np.bincount(bins[:, i], slope, minlength=256).cumsum()
        h = np.bincount(bins[:, i], bend, minlength=256).cumsum()
        left, right = value(g, h), value(g[-1] - g, h[-1] - h)
        gain = gain_of(g, h, left) + gain_of(g[-1] - g, h[-1] - h, right) - whole
        gain[(sign * (right - left) < 0) | (h < 1) | (h[-1] - h < 1)] = 0
        at = int(gain.argmax())
        if gain[at] > 1e-6 and (best is None or gain[at] > best[0]):
            best = (gain[at], i, at, left[at], right[at])
    return best


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    monotonic: Mapping[int, int] | None = None,
    trees: int = 60,
    depth: int = 4,
    rate: float = 0.15,
    penalty: float = 1.0,
) -> BoostedTrees:
    """Boost trees for a 0/1 label.

    ``monotonic`` maps an input to 1 if the chance may only rise with it, -1 if
    it may only fall: splits against that are barred, and the two sides of an
    allowed one stay on their side of its middle further down.
    """
    signs = [(monotonic or {}).get(i, 0) for i in range(rows.shape[1])]
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 129)[1:-1], method="lower")) for column in rows.T]
    bins = np.stack([np.searchsorted(cut, column, "left") for cut, column in zip(cuts, rows.T)], axis=1)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    inner = 2**depth - 1
    model = BoostedTrees(
        float(np.log(share / (1 - share))),
        np.zeros((trees, inner), np.int64),
        np.full((trees, inner), np.inf),
        np.zeros((trees, inner + 1)),
    )
    total = np.full(len(rows), model.start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = chance - labels, np.maximum(chance * (1 - chance), 1e-6)
        work = [(0, np.arange(len(rows)), -np.inf, np.inf, 0.0)]
        while work:
            node, members, low, high, value = work.pop()
            if node >= inner:
                model.leaves[tree, node - inner] = rate * value
                total[members] += rate * value
                continue
            split = _best_split(bins[members], slope[members], bend[members], low, high, signs, penalty)
            if split is None:  # all rows go left, down to a leaf with this node's value
                work += [(2 * node + 1, members, value, value, value), (2 * node + 2, members[:0], value, value, value)]
                continue
            _, i, at, left, right = split
            middle = (left + right) / 2
            goes_left = bins[members, i] <= at
            model.inputs[tree, node] = i
            model.thresholds[tree, node] = cuts[i][at] if at < len(cuts[i]) else np.inf
            bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
            (low_left, high_left), (low_right, high_right) = bounds[signs[i]]
            work.append((2 * node + 1, members[goes_left], low_left, high_left, left))
            work.append((2 * node + 2, members[~goes_left], low_right, high_right, right))
    return model
