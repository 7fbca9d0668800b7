"""Allocation of marketing packages to outlets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headroom.config import BudgetRules, CatchmentRules, ScenarioGrid
from headroom.operators.estimates import BoundedEstimates
from headroom.operators.knapsack import Constraints, solve_knapsacks
from headroom.operators.ranking import top_n_per_group, with_rank
from headroom.operators.spaced_knapsack import solve_spaced_knapsack
from headroom.operators.spacing import (
    self_join_within_radius,
    thin_by_distance,
    join_within_radius,
)
from headroom.plans.catchment import on_plane
from headroom.plans.scoring import goldmine_weight, build_exact_estimates
from headroom.plans.serving import with_spend
from headroom.sources.storage import create_local_table, materialize

# Ascending sort keys that put the highest score per unit cost first.
_PRIORITY_ORDER = ["minus_density", "minus_score", "outlet_id"]
_AUDIT_COLS = ["rule_name", "limit_value", "actual"]


def package_cost(lift_col: str, rules: BudgetRules) -> Column:
    """Return the package cost: new cooler (no coolers, high lift), refurbishment (a few coolers) or else promotion."""
    return F.expr(
        f"CASE WHEN cooler_count = 0 AND {lift_col} > {rules.new_cooler_lift} THEN {rules.new_cooler.cost} "
        f"WHEN cooler_count = 0 OR cooler_count >= {rules.well_equipped_coolers} THEN {rules.promotion.cost} "
        f"ELSE {rules.refurbishment.cost} END"
    )


def price_outlets(
    mart: DataFrame, rules: BudgetRules, catchment: CatchmentRules
) -> DataFrame:
    """Filter to the funded distributors' outlets and add their package cost and ``is_candidate`` flag."""
    outlets = on_plane(
        mart.filter(F.col("distributor_id").isin(*rules.distributors)), catchment
    )
    is_candidate = F.expr(
        f"volume_lift > {rules.min_lift} AND coalesce(poi_total_catchment, 0) > 0"
    )
    return outlets.withColumns(
        {
            "investment_cost": package_cost("volume_lift", rules),
            "is_candidate": is_candidate,
        }
    )


def find_conflict_pairs(outlets: DataFrame, rules: BudgetRules) -> DataFrame:
    """Return outlet pairs within the spacing radius, where funding both would target the same customers twice."""
    points = outlets.filter("x IS NOT NULL").select("outlet_id", "x", "y")
    return self_join_within_radius(points, rules.spacing, "outlet_id").selectExpr(
        "least(outlet_id, other.outlet_id) AS outlet_a",
        "greatest(outlet_id, other.outlet_id) AS outlet_b",
        "distance AS distance_m",
    )


def thin_candidates(scores: BoundedEstimates, rules: BudgetRules) -> DataFrame:
    """Greedily retain candidates in priority order, dropping any that conflict with one already retained."""
    return scores.settle(
        lambda items: thin_by_distance(
            _with_priority_columns(items), rules.spacing, _PRIORITY_ORDER
        )
    )


def explain_thinning(
    scored: DataFrame, retained: DataFrame, rules: BudgetRules
) -> DataFrame:
    """Return each candidate's priority and blocking outlet, if any. Spacing in ``retained`` limits the join fan-out."""
    candidates = _with_priority_columns(build_exact_estimates(scored).table)
    ranked = with_rank(candidates, "priority", _PRIORITY_ORDER).select(
        "outlet_id", "priority", "x", "y"
    )
    pairs = join_within_radius(
        ranked, retained.select(*_PRIORITY_ORDER, "x", "y"), rules.spacing, "outlet_id"
    )
    best_matches = pairs.groupBy("outlet_id", "priority").agg(
        F.min("other")["outlet_id"].alias("winner")
    )
    return best_matches.selectExpr(
        "outlet_id",
        "priority",
        "winner = outlet_id AS is_kept",
        "nullif(winner, outlet_id) AS blocked_by",
    )


def greedy_plan(
    priced: DataFrame, retained: DataFrame, rules: BudgetRules
) -> DataFrame:
    """Build an easily audited plan: fund each floor's top candidates first, then the rest until the budget runs out."""
    shortlist = top_n_per_group(
        retained,
        ["distributor_id", "investment_cost"],
        _PRIORITY_ORDER,
        _max_queue_length(rules),
    )
    package_window = Window.partitionBy("investment_cost").orderBy(*_PRIORITY_ORDER)
    distributor_window = Window.partitionBy("distributor_id").orderBy(*_PRIORITY_ORDER)
    prior_spend = F.sum("investment_cost").over(distributor_window) - F.col(
        "investment_cost"
    )
    is_floor = (F.row_number().over(package_window) <= _package_minimum(rules)) | (
        prior_spend < rules.distributor_floor
    )
    queue = _build_spending_queue(
        shortlist.withColumn("is_floor", is_floor),
        [F.desc("is_floor"), *_PRIORITY_ORDER],
        rules,
    )
    funded = queue.filter(f"spent <= {rules.budget}").select("outlet_id", "is_floor")
    return priced.join(F.broadcast(funded), "outlet_id", "left").selectExpr(
        *priced.columns,
        "IF(is_floor IS NULL, 0, investment_cost) AS trade_spend",
        "CASE is_floor WHEN true THEN 'floor' WHEN false THEN 'fill' ELSE 'none' END AS funded_by",
    )


def optimised_plan(
    priced: DataFrame, scores: BoundedEstimates, rules: BudgetRules
) -> DataFrame:
    """Build a plan with a near-optimal strategic score under the budget, spacing and floor constraints.

    Every row carries ``floors_met``, ``floors_ruled_out`` and ``proven_share``, the guaranteed fraction of the optimum.
    """
    constraints = _build_constraints(rules, rules.budget, rules.distributor_floor)
    # Casting the score to float drops the digits that depend on summation order, making reruns reproducible.
    selection = solve_spaced_knapsack(
        scores,
        constraints,
        rules.spacing,
        rules.search_widenings,
        "double(float(value))",
    )
    selected_ids = create_local_table(
        priced.sparkSession, zip(selection.items), "item string"
    )
    return priced.join(selected_ids, F.expr("outlet_id = item"), "left").select(
        *priced.columns,
        F.expr("IF(item IS NULL, 0, investment_cost) AS trade_spend"),
        F.lit(bool(selection.floors_met)).alias("floors_met"),
        F.lit(bool(selection.floors_ruled_out)).alias("floors_ruled_out"),
        F.lit(float(selection.proven_share)).alias("proven_share"),
    )


def compute_score_bound(
    scores: BoundedEstimates, plan: DataFrame, rules: BudgetRules
) -> DataFrame:
    """Compare a plan's score with the fractional knapsack upper bound, which enforces only the budget."""
    outlet_spend = plan.filter("trade_spend > 0").selectExpr(
        "outlet_id AS item", "trade_spend"
    )
    scores.settle(lambda items: items.join(outlet_spend, "item"))
    queue = scores.settle(
        lambda items: _build_spending_queue(
            _with_priority_columns(items), _PRIORITY_ORDER, rules
        )
    )
    funded_fraction = f"least(1, greatest(0, ({rules.budget} - spent + investment_cost) / investment_cost))"
    relaxed_scores = queue.selectExpr(f"-minus_score * {funded_fraction} AS bought")
    plan_scores = scores.table.join(outlet_spend, "item", "left")
    totals = plan_scores.unionByName(
        relaxed_scores, allowMissingColumns=True
    ).selectExpr(
        "count(item) AS candidates",
        "coalesce(sum(bought), 0) AS upper_bound",
        "coalesce(sum(trade_spend), 0) AS plan_spend",
        "coalesce(sum(value) FILTER (WHERE trade_spend > 0), 0) AS plan_score",
    )
    return totals.selectExpr(
        "*",
        "IF(candidates > 0, least(1, plan_score / upper_bound), NULL) AS attained_share",
    )


def apply_demand_shock(
    outlets: DataFrame, grid: ScenarioGrid, rules: BudgetRules
) -> DataFrame:
    """Adjust each mart row's ``volume_lift`` by its ``shock_pct``, then recompute package cost and eligibility."""
    shocked = outlets.withColumn(
        "volume_lift", F.expr("volume_lift * (1 + shock_pct / 100)")
    )
    is_candidate = (F.col("province") == grid.province) & (
        F.col("volume_lift") > rules.min_lift
    )
    return shocked.withColumns(
        {
            "investment_cost": package_cost("volume_lift", rules),
            "is_candidate": is_candidate,
        }
    )


def build_scenario_plans(
    mart: DataFrame, grid: ScenarioGrid, rules: BudgetRules
) -> DataFrame:
    """Return the funded outlets for each budget and demand shock. Shocks change lift, which can change the package."""
    shocked = apply_demand_shock(
        mart.withColumn("shock_pct", F.explode(F.lit(list(grid.shocks_pct)))),
        grid,
        rules,
    )
    items = shocked.filter("is_candidate").selectExpr(
        "shock_pct",
        "volume_lift AS shocked_lift",
        "outlet_id AS item",
        "distributor_id AS group",
        "investment_cost AS price",
        f"volume_lift * {goldmine_weight(rules)} AS value",
    )
    constraint_sets = [
        _build_constraints(rules, budget, budget * grid.distributor_floor_pct / 100)
        for budget in grid.budgets
    ]
    return solve_knapsacks(items, ["shock_pct"], constraint_sets).selectExpr(
        "budget",
        "shock_pct",
        "item AS outlet_id",
        "group AS distributor_id",
        "shocked_lift",
        "price AS trade_spend",
        "floors_met",
    )


def run_scenario(
    mart: DataFrame, budget: int, shock_pct: int, grid: ScenarioGrid, rules: BudgetRules
) -> DataFrame:
    """Return every outlet after ``apply_demand_shock``, with its ``trade_spend`` and the plan's ``floors_met`` flag."""
    funded = materialize(
        build_scenario_plans(
            mart, replace(grid, budgets=(budget,), shocks_pct=(shock_pct,)), rules
        )
    )
    outlets = apply_demand_shock(
        mart.withColumn("shock_pct", F.lit(shock_pct)), grid, rules
    )
    # An empty plan meets the floors only if none apply, i.e. there are no candidates.
    first_row = funded.first()
    floors_met = (
        first_row.floors_met if first_row else outlets.filter("is_candidate").isEmpty()
    )
    return with_spend(outlets, funded).withColumn("floors_met", F.lit(floors_met))


def audit_plan(plan: DataFrame, rules: BudgetRules) -> DataFrame:
    """Return one row per applicable rule, with its limit, the plan's actual value and whether the rule is met."""
    budget_check = plan.selectExpr(
        "'budget'", f"{rules.budget}L", "coalesce(sum(trade_spend), 0)"
    )
    spacing_check = find_conflict_pairs(
        plan.filter("trade_spend > 0"), rules
    ).selectExpr("'spacing'", "0L", "count(*)")
    ceiling_checks = (
        budget_check.union(spacing_check)
        .toDF(*_AUDIT_COLS)
        .selectExpr("*", "actual <= limit_value AS is_met")
    )
    return ceiling_checks.union(audit_floors(plan, rules))


def audit_floors(plan: DataFrame, rules: BudgetRules) -> DataFrame:
    """Return the floor checks of ``audit_plan``, omitting distributors and packages with no candidates."""
    candidates = plan.filter("is_candidate")
    distributor_checks = candidates.groupBy("distributor_id").agg(
        F.expr(f"{rules.distributor_floor}L"), F.sum("trade_spend")
    )
    package_checks = (
        candidates.groupBy(
            F.expr("concat('package_', investment_cost)"),
            _package_minimum(rules).alias("minimum"),
        )
        .agg(F.expr("count_if(trade_spend > 0)"))
        .filter("minimum > 0")
    )
    return (
        distributor_checks.union(package_checks)
        .toDF(*_AUDIT_COLS)
        .selectExpr("*", "actual >= limit_value AS is_met")
    )


def _package_minimum(rules: BudgetRules) -> Column:
    map_entries = ", ".join(
        f"{package.cost}, {package.minimum}" for package in rules.packages
    )
    return F.expr(f"map({map_entries})[investment_cost]")


def _build_constraints(
    rules: BudgetRules, budget: int, distributor_floor: float
) -> Constraints:
    prices = tuple(package.cost for package in rules.packages)
    return Constraints(
        budget,
        distributor_floor,
        prices,
        (rules.refurbishment.minimum, rules.new_cooler.minimum),
    )


def _with_priority_columns(items: DataFrame) -> DataFrame:
    return items.selectExpr(
        *(
            "item",
            "item AS outlet_id",
            "group AS distributor_id",
            "price AS investment_cost",
            "x",
            "y",
        ),
        "-value / price AS minus_density",
        "-value AS minus_score",
    )


def _max_queue_length(rules: BudgetRules) -> int:
    """Return the maximum number of affordable packages plus one. No later row can be funded under any sort order."""
    return rules.budget // rules.promotion.cost + 1


def _build_spending_queue(
    candidates: DataFrame, order: Sequence[Column | str], rules: BudgetRules
) -> DataFrame:
    """Return the top candidates with cumulative cost as ``spent``. The limit keeps the unpartitioned window small."""
    top_candidates = candidates.orderBy(*order).limit(_max_queue_length(rules))
    return top_candidates.withColumn(
        "spent", F.sum("investment_cost").over(Window.orderBy(*order))
    )
