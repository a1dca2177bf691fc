"""Gradient-boosted regression trees for two classes, for training sets that fit one machine."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    """A full binary tree: node k has the children 2 k + 1 and 2 k + 2."""

    feature: np.ndarray
    most: np.ndarray  #: rows go left if their feature is not above this
    leaf: np.ndarray  #: value of each node of the last level

    def value(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), dtype=np.int64)
        rows = np.arange(len(x))
        while len(x) and node[0] < len(self.feature):
            node = 2 * node + 1 + (x[rows, self.feature[node]] > self.most[node])
        return self.leaf[node - len(self.feature)] if len(x) else np.zeros(0)


class BoostedTrees(NamedTuple):
    start: float
    trees: list[Tree]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return self.start + sum((tree.value(x) for tree in self.trees), np.zeros(len(x)))


def _best_split(bins: np.ndarray, cuts: list[np.ndarray], gradient: np.ndarray, weight: np.ndarray) -> tuple[int, int]:
    """The feature and cut that best separate rows with different gradients; without a gain all rows go left."""
    best = (1e-9, 0, len(cuts[0]))
    for feature, cut in enumerate(cuts):
        g, h = (np.cumsum(np.bincount(bins[feature], v, minlength=len(cut) + 1)) for v in (gradient, weight))
        gain = g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1) - g[-1] ** 2 / (h[-1] + 1)
        if gain.max() > best[0]:
            best = (gain.max(), feature, int(gain.argmax()))
    return best[1:]


def boost(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3) -> BoostedTrees:
    """Fit trees to labels 0 and 1, each to what the trees before it still get wrong."""
    share = np.clip(y.mean(), 0.01, 0.99)
    model = BoostedTrees(float(np.log(share / (1 - share))), [])
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[:-1], method="lower")) for column in x.T]
    bins = np.array([np.searchsorted(cut, column) for cut, column in zip(cuts, x.T, strict=True)])
    odds = np.full(len(y), model.start)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-odds))
        gradient, weight = y - p, p * (1 - p)
        feature, most = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, np.inf)
        node = np.zeros(len(y), dtype=np.int64)
        for k in range(len(feature)):
            own = np.flatnonzero(node == k)
            if len(own):
                feature[k], cut = _best_split(bins[:, own], cuts, gradient[own], weight[own])
                most[k] = np.append(cuts[feature[k]], np.inf)[cut]
                node[own] = 2 * k + 1 + (bins[feature[k], own] > cut)
        leaf = node - len(feature)
        value = rate * np.bincount(leaf, gradient, minlength=2**depth) / (np.bincount(leaf, weight, minlength=2**depth) + 1)
        model.trees.append(Tree(feature, most, value))
        odds += value[leaf]
    return model
