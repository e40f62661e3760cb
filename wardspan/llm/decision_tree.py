"""A binary decision tree (CART with the entropy criterion) for small datasets."""

from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """A node that routes rows with ``feature`` <= ``threshold`` to ``below``, others to ``above``."""

    feature: int
    threshold: float
    below: "Split | bool"
    above: "Split | bool"


Tree = Split | bool


def _entropy(n_positive: np.ndarray, n_samples: np.ndarray) -> np.ndarray:
    return -sum(
        count * np.log(np.maximum(count, 1) / n_samples)
        for count in (n_positive, n_samples - n_positive)
    )


def fit_tree(
    features: np.ndarray,
    labels: np.ndarray,
    max_depth: int,
    min_samples_leaf: int,
    leaf_cost: float = 0.0,
) -> Tree:
    """Fit a tree to a feature matrix and boolean labels. Tied or empty leaves predict True.

    Branches are pruned unless each leaf they add removes more than ``leaf_cost`` errors.
    """
    return _grow_subtree(features, labels, max_depth, min_samples_leaf, leaf_cost)[0]


def _grow_subtree(
    features: np.ndarray,
    labels: np.ndarray,
    max_depth: int,
    min_samples_leaf: int,
    leaf_cost: float,
) -> tuple[Tree, float]:
    """Return a pruned subtree and its cost: the error count plus ``leaf_cost`` per leaf."""
    n_samples = len(labels)
    n_positive = int(labels.sum())
    n_errors = min(n_positive, n_samples - n_positive)
    leaf = 2 * n_positive >= n_samples, n_errors + leaf_cost
    if (
        max_depth == 0
        or n_errors <= leaf_cost
        or not (best_split := _find_best_split(features, labels, min_samples_leaf))
    ):
        return leaf
    feature, threshold = best_split
    below_mask = features[:, feature] <= threshold
    (below, cost_below), (above, cost_above) = (
        _grow_subtree(
            features[mask], labels[mask], max_depth - 1, min_samples_leaf, leaf_cost
        )
        for mask in (below_mask, ~below_mask)
    )
    cost = cost_below + cost_above
    return (Split(feature, threshold, below, above), cost) if cost < leaf[1] else leaf


def _find_best_split(
    features: np.ndarray, labels: np.ndarray, min_samples_leaf: int
) -> tuple[int, float] | None:
    """Return the lowest-entropy feature and threshold with ``min_samples_leaf`` per side, or None."""
    n_below = np.arange(1, len(labels))
    n_above = len(labels) - n_below
    candidates = []
    for feature, column in enumerate(features.T):
        order = np.argsort(column, kind="stable")
        values = column[order]
        cum_positives = np.cumsum(labels[order])
        impurity = _entropy(cum_positives[:-1], n_below) + _entropy(
            cum_positives[-1] - cum_positives[:-1], n_above
        )
        is_valid = (values[:-1] < values[1:]) & (
            np.minimum(n_below, n_above) >= min_samples_leaf
        )
        if is_valid.any():
            index = np.where(is_valid, impurity, np.inf).argmin()
            candidates.append(
                (
                    impurity[index],
                    index,
                    feature,
                    float(values[index : index + 2].mean()),
                )
            )
    return min(candidates)[2:] if candidates else None


def classify(tree: Tree, row) -> bool:
    """Predict the label for one row of features."""
    while not isinstance(tree, bool):
        tree = tree.below if row[tree.feature] <= tree.threshold else tree.above
    return tree
