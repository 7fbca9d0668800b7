"""Score funding candidates by volume lift, boosted by their Huff share of the total attraction of nearby outlets.

Exact shares require evaluating every pair of neighbours, which is quadratic in outlet density. A plan needs only a few,
so it starts from bounds whose cost is independent of density and computes exact shares on demand.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom.config import BudgetRules
from headroom.operators.estimates import BoundedEstimates
from headroom.operators.neighbours import (
    CountWithin,
    MassWithin,
    aggregate_neighbours,
    with_mass_bounds,
)
from headroom.operators.skew import with_join_hint
from headroom.operators.spacing import CELL_COLS, with_grid_cell
from headroom.sources.storage import materialize

_ITEM_EXPRS = [
    "outlet_id AS item",
    "distributor_id AS group",
    "investment_cost AS price",
    "x",
    "y",
]
# Up to this neighbour count, the bounds are loosest and the exact share is cheap to compute.
_FEW_NEIGHBOURS = 256


def score_candidates(outlets: DataFrame, rules: BudgetRules) -> DataFrame:
    """Compute ``neighbours`` and the exact ``huff_share`` and ``strategic_score`` for every candidate."""
    return _with_exact_scores(outlets.filter("is_candidate"), outlets, rules)


def compute_candidate_bounds(outlets: DataFrame, rules: BudgetRules) -> DataFrame:
    """Compute each candidate's ``most_neighbours``, ``least_score`` and ``most_score`` from grid cell masses."""

    def distance_decay(distance: Column) -> Column:
        return F.pow(F.greatest(distance, F.lit(rules.dominance_min_distance)), -2)

    candidates = outlets.filter("is_candidate")
    own_attraction = _own_attraction_sql(rules)
    bounded = with_mass_bounds(
        candidates,
        "outlet_id",
        _select_masses(outlets),
        rules.dominance_radius,
        distance_decay,
    )
    # Only negative potentials can bring the total attraction near zero, where the share is unbounded.
    min_share = f"IF(least_mass > 0, {own_attraction} / most_mass, 0)"
    max_share = f"IF(least_mass > 0, {own_attraction} / least_mass, double('infinity'))"
    return bounded.withColumns(
        {
            "least_score": _strategic_score(min_share, rules),
            "most_score": _strategic_score(max_share, rules),
        }
    )


def build_exact_estimates(scored: DataFrame) -> BoundedEstimates:
    """Convert candidates with exact scores into items for budget allocation."""
    return BoundedEstimates(scored.selectExpr(*_ITEM_EXPRS, "strategic_score AS value"))


def build_lazy_estimates(outlets: DataFrame, rules: BudgetRules) -> BoundedEstimates:
    """Build budget allocation items from score bounds, deferring expensive exact scores until a plan needs them."""

    def compute_exact_values(items: DataFrame) -> DataFrame:
        scored = _with_exact_scores(
            items.withColumnRenamed("item", "outlet_id"), outlets, rules
        )
        return scored.selectExpr("outlet_id AS item", "strategic_score AS value")

    bound_exprs = [
        "least_score AS least_value",
        "most_score AS value",
        "most_neighbours",
    ]
    items = compute_candidate_bounds(outlets, rules).selectExpr(
        *_ITEM_EXPRS, *bound_exprs, "volume_lift", "is_isolated_goldmine"
    )
    estimates = BoundedEstimates(
        materialize(with_grid_cell(items, rules.spacing)),
        compute_exact_values,
        contests=[CELL_COLS, ["group", "price"]],
    )
    estimates.refine(
        estimates.table.filter(
            f"most_neighbours <= {_FEW_NEIGHBOURS} OR value >= double('infinity')"
        )
    )
    return estimates


def goldmine_weight(rules: BudgetRules) -> str:
    return f"IF(is_isolated_goldmine = 1, {rules.goldmine_weight}D, 1)"


def _with_exact_scores(
    candidates: DataFrame, outlets: DataFrame, rules: BudgetRules
) -> DataFrame:
    def distance_decay(distance: np.ndarray) -> np.ndarray:
        return 1 / np.maximum(distance, rules.dominance_min_distance) ** 2

    radius = rules.dominance_radius
    measures = [
        CountWithin("neighbours", [0], radius),
        MassWithin("total_pull", [0], radius, distance_decay),
    ]
    return (
        with_join_hint(candidates)
        .join(
            aggregate_neighbours(
                candidates, "outlet_id", _select_masses(outlets), measures
            ),
            "outlet_id",
        )
        .withColumn(
            "huff_share",
            F.expr(f"IF(total_pull > 0, {_own_attraction_sql(rules)} / total_pull, 1)"),
        )
        .withColumn("strategic_score", _strategic_score("huff_share", rules))
    )


def _select_masses(outlets: DataFrame) -> DataFrame:
    return outlets.selectExpr(
        "0 AS kind", "x", "y", "maximum_monthly_liters + 1 AS mass"
    )


def _own_attraction_sql(rules: BudgetRules) -> str:
    return f"(volume_lift + 1) / {rules.dominance_min_distance**2}"


def _strategic_score(share: str, rules: BudgetRules) -> Column:
    return F.expr(f"volume_lift * (1 + {share}) * {goldmine_weight(rules)}")
