"""Gradient-boosted trees over yes/no features, fitted on counts and applied as a SQL expression.

With a dozen yes/no features any number of rows collapses into a few thousand counts per feature combination. Spark
makes that table from all rows; the trees are fitted on it and scored inside the query as CASE expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BoostedTrees:
    """Trees of depth two, each (feature, (feature, score if no, score if yes) for no, the same for yes)."""

    bias: float
    trees: tuple
    threshold: float

    def score(self, features: Column) -> Column:
        """Log odds for an array of booleans."""
        def leaf(node: tuple) -> Column:
            feature, no, yes = node
            return F.when(features[feature], F.lit(yes)).otherwise(F.lit(no))
        total = F.lit(self.bias)
        for feature, no, yes in self.trees:
            total = total + F.when(features[feature], leaf(yes)).otherwise(leaf(no))
        return total

    def accepts(self, features: Column) -> Column:
        return self.score(features) >= F.lit(self.threshold)


def fit(features: np.ndarray, positive: np.ndarray, total: np.ndarray, *, rounds: int = 12, rate: float = 0.5,
        precision: float = 0.9, held_out: tuple[np.ndarray, np.ndarray] | None = None) -> BoostedTrees:
    """Fit on one row per feature combination: ``positive`` of its ``total`` rows carry the label.

    The threshold is the lowest score from which on at least ``precision`` of the ``held_out`` rows (positive, total) are
    positive; without held-out counts the fitted ones serve. Without any positive row nothing is accepted.
    """
    if not positive.sum():
        return BoostedTrees(0.0, (), float("inf"))
    features, total = features.astype(bool), total.astype(float)
    share = np.clip(positive.sum() / total.sum(), 1e-6, 1 - 1e-6)
    bias, trees = float(np.log(share / (1 - share))), []
    score = np.full(len(total), bias)

    def split(rows: np.ndarray) -> tuple[float, int, tuple[float, float]]:
        """Best (gain, feature, leaf values) for the rows of one branch."""
        best = (-1.0, 0, (0.0, 0.0))
        for j in range(features.shape[1]):
            gain, leaves = 0.0, []
            for side in (rows & ~features[:, j], rows & features[:, j]):
                g, h = gradient[side].sum(), hessian[side].sum() + 1.0
                gain += g * g / h
                leaves.append(float(rate * g / h))
            best = max(best, (gain, j, tuple(leaves)))
        return best

    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        gradient, hessian = positive - total * p, total * p * (1 - p)
        options = []
        for j in range(features.shape[1]):
            no, yes = split(~features[:, j]), split(features[:, j])
            options.append((no[0] + yes[0], j, (no[1], *no[2]), (yes[1], *yes[2])))
        _, root, no, yes = max(options)
        trees.append((root, no, yes))
        for side, (feature, low, high) in ((~features[:, root], no), (features[:, root], yes)):
            score[side] += np.where(features[side, feature], high, low)
    positive, total = held_out or (positive, total)
    order = np.argsort(-score, kind="stable")
    hit = np.cumsum(positive[order]) / np.maximum(np.cumsum(total[order]), 1)
    last = np.r_[score[order][1:] != score[order][:-1], True]  # rows of equal score are accepted together
    good = np.flatnonzero((hit >= precision) & last)
    return BoostedTrees(bias, tuple(trees), float(score[order][good[-1]] - 1e-9) if len(good) else float("inf"))
