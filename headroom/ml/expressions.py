"""Tree scoring with native Spark expressions, without a Python worker.

With hundreds of trees, nested CASE expressions would take far longer in query optimisation and code generation than in
scoring. Instead, the trees are stored in a small broadcast table and traversed with one generic expression per level.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom.ml.binning import Binning
from headroom.ml.trees import Tree
from headroom.sources.storage import create_local_table

_TREE_SCHEMA = "_tree int, _forest string, _tested array<int>, _thresholds array<double>, _lefts array<int>, _values array<double>"


def predict_ensembles(
    df: DataFrame,
    key_cols: Sequence[str],
    vector: Column,
    binning: Binning,
    ensembles: Mapping[str, Sequence[Tree]],
) -> DataFrame:
    """Return ``key_cols`` and one column per ensemble with the sum of its trees' predictions for ``vector``.

    ``key_cols`` must uniquely identify each row.
    """
    trees = [(name, tree) for name, ensemble in ensembles.items() for tree in ensemble]
    subsets = {
        feature: sorted(
            {
                mask
                for _, tree in trees
                for _, split_feature, mask in tree.splits
                if split_feature == feature
            }
        )
        for feature in binning.categorical
    }
    flat_subsets = (
        (feature, mask) for feature, masks in subsets.items() for mask in masks
    )
    subset_conditions = {
        subset: (index, 0.5)
        for index, subset in enumerate(flat_subsets, 2 * len(binning.edges))
    }
    tree_rows, max_depth = [], 0
    for tree_id, (name, tree) in enumerate(trees):
        # Leaves point to themselves and use a NaN threshold. No value is greater than NaN, so traversal stops there.
        conditions = [(0, math.nan)] * len(tree.rows)
        left_children = list(range(len(tree.rows)))
        depths = [0]
        for node, *split in tree.splits:
            conditions[node], left_children[node] = subset_conditions.get(
                tuple(split)
            ) or _encode_split_condition(binning, *split), len(depths)
            depths += [depths[node] + 1] * 2
        tree_rows.append(
            (tree_id, name, *zip(*conditions), left_children, tree.value_of_node)
        )
        max_depth = max(max_depth, *depths)
    tree_ids = F.explode(F.sequence(F.lit(0), F.lit(len(trees) - 1)))
    inputs = _inputs(F.col("_vector"), binning, subsets).alias("_inputs")
    exploded_df = (
        df.withColumn("_vector", vector)
        .select(*key_cols, inputs)
        .withColumn("_tree", tree_ids)
    )
    traversal_df = exploded_df.join(
        F.broadcast(create_local_table(df.sparkSession, tree_rows, _TREE_SCHEMA)),
        "_tree",
    )
    for node_expr in [
        "0",
        *["_lefts[_node] + int(_inputs[_tested[_node]] > _thresholds[_node])"]
        * max_depth,
    ]:
        traversal_df = traversal_df.withColumn("_node", F.expr(node_expr))
    agg_exprs = (
        F.sum(F.when(F.col("_forest") == name, F.expr("_values[_node]"))).alias(name)
        for name in ensembles
    )
    return traversal_df.groupBy(*key_cols).agg(*agg_exprs)


def _inputs(vector: Column, binning: Binning, subsets: dict[int, list[int]]) -> Column:
    """Expand the feature vector so that every split is a single threshold comparison.

    Concatenates the vector with missing values ordered lowest, the vector with missing values ordered highest, and a
    0/1 indicator for each category subset.
    """
    missing_low = F.transform(
        vector, lambda value: F.coalesce(F.nanvl(value, F.lit(None)), F.lit(-math.inf))
    )
    missing_high = F.transform(vector, lambda value: F.coalesce(value, F.lit(math.nan)))
    indicators = []
    for feature, masks in subsets.items():
        lookup = [
            [mask >> level & 1 for mask in masks]
            for level in range(len(binning.edges[feature]) + 2)
        ]
        indicators_by_level = F.from_json(
            F.lit(json.dumps(lookup)), "array<array<double>>"
        )
        indicators.append(
            indicators_by_level[F.coalesce(vector[feature].cast("int"), F.lit(0))]
        )
    return F.concat(missing_low, missing_high, *indicators)


def _encode_split_condition(
    binning: Binning, feature: int, right_mask: int
) -> tuple[int, float]:
    value_mask = right_mask >> 1
    threshold = (
        binning.edges[feature][(value_mask & -value_mask).bit_length() - 2]
        if value_mask
        else math.inf
    )
    return feature + len(binning.edges) * (right_mask & 1), threshold
