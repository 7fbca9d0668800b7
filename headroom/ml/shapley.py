"""Exact Shapley values for boosted trees (Lundberg et al., 2020), marginalising absent features by training row counts.

A leaf's contribution is a product with one factor per feature on its path. For a present feature, the factor indicates
whether the row satisfies that feature's conditions; for an absent one, it is the fraction of training rows that did.
The Shapley value of this product is the integral of a polynomial (Owen, 1972), which Gauss-Legendre quadrature
evaluates exactly with a few nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from headroom.ml.blocks import to_numpy
from headroom.ml.boosting import BoostedTrees
from headroom.ml.trees import Tree, is_in_bitmask

# Maps each feature on a path to a bitmask of excluded bins and the fraction of training rows that satisfied its splits.
Conditions = dict[int, tuple[int, float]]


def expected_prediction(model: BoostedTrees) -> float:
    """Return the mean training prediction. A row's contributions sum to its prediction minus this baseline."""
    tree_means = (
        np.average(tree.values, weights=np.take(tree.rows, tree.leaves))
        for tree in model.trees
    )
    return float(model.base + sum(tree_means))


def feature_contributions(model: BoostedTrees) -> Column:
    """Return an array column with each feature's contribution to the prediction, in the model's feature order."""

    @F.arrow_udf("array<double>")
    def compute_contributions(vectors: pa.Array) -> pa.Array:
        values = shapley_values(model.trees, model.binning.apply(to_numpy(vectors)))
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * len(values), values.T.ravel()
        )

    return compute_contributions(model.features.vector())


def shapley_values(trees: list[Tree], bins: np.ndarray) -> np.ndarray:
    """Return Shapley values with shape (features, rows).

    A leaf's contribution depends only on which of its conditions a row satisfies, so it is computed once per pattern.
    """
    all_bins_mask = (2 << int(bins.max(initial=0))) - 1
    paths = [
        path
        for tree in trees
        for path in zip(tree.values, _leaf_conditions(tree, all_bins_mask))
    ]
    max_conditions = max((len(conditions) for _, conditions in paths), default=0)
    nodes, weights = np.polynomial.legendre.leggauss(max_conditions // 2 + 1)
    inclusion_probs = (nodes[:, None, None] + 1) / 2
    weights = weights[:, None, None] / 2
    patterns = [
        (np.arange(2**depth) >> np.arange(depth)[:, None]) & 1
        for depth in range(max_conditions + 1)
    ]

    contributions = np.zeros(bins.shape)
    for leaf_value, conditions in paths:
        is_satisfied = patterns[len(conditions)]
        fractions = np.array([fraction for _, fraction in conditions.values()])[:, None]
        factors = inclusion_probs * is_satisfied + (1 - inclusion_probs) * fractions
        integrals = (weights * factors.prod(axis=1, keepdims=True) / factors).sum(
            axis=0
        )
        pattern_ids = np.zeros(bins.shape[1], dtype=np.intp)
        for bit, (feature, (excluded_mask, _)) in enumerate(conditions.items()):
            pattern_ids += ~is_in_bitmask(bins[feature], excluded_mask) * (1 << bit)
        for feature, pattern_contributions in zip(
            conditions, leaf_value * (is_satisfied - fractions) * integrals
        ):
            contributions[feature] += pattern_contributions.take(pattern_ids)
    return contributions


def _leaf_conditions(tree: Tree, all_bins_mask: int) -> Iterator[Conditions]:
    paths: list[Conditions] = [{}]
    for node, feature, right_mask in tree.splits:
        excluded_mask, fraction = paths[node].get(feature, (0, 1.0))
        for sibling_mask in (right_mask, all_bins_mask & ~right_mask):
            child_fraction = tree.rows[len(paths)] / tree.rows[node]
            paths.append(
                {
                    **paths[node],
                    feature: (excluded_mask | sibling_mask, fraction * child_fraction),
                }
            )
    return (paths[leaf] for leaf in tree.leaves)
