"""Budget plan reports. A plan is a DataFrame of outlets with their mart columns and ``trade_spend``."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom.config import BudgetRules, ScenarioGrid
from headroom.operators.quantiles import grouped_quantiles
from headroom.operators.ranking import top_n_per_group, with_share
from headroom.sources.storage import create_local_table, materialize

_LIFT_PER_1000 = "try_divide(total_lift, total_spend / 1000)"


def funding_aggs(
    lift_col: str = "volume_lift", where: str = "trade_spend > 0"
) -> list[Column]:
    """Return the ``funded_outlets``, ``total_spend`` and ``total_lift`` aggregates (all 0 if nothing is funded)."""
    return [
        F.expr(f"count_if({where}) AS funded_outlets"),
        F.expr(f"coalesce(sum(trade_spend) FILTER (WHERE {where}), 0) AS total_spend"),
        F.expr(f"coalesce(sum({lift_col}) FILTER (WHERE {where}), 0) AS total_lift"),
    ]


def build_plan_report(plan: DataFrame, rules: BudgetRules) -> DataFrame:
    """Return one row with an optimised plan's totals, floor constraint status, optimality bound and input digest."""
    return plan.agg(
        *funding_aggs(),
        F.expr("coalesce(bool_and(floors_met), true) AS floors_met"),
        F.expr("coalesce(bool_and(floors_ruled_out), false) AS floors_ruled_out"),
        F.expr("coalesce(min(proven_share), 1) AS proven_share"),
        inputs_digest(rules),
    )


def inputs_digest(rules: BudgetRules) -> Column:
    """Return an aggregate over priced outlets that hashes the rules and every input a plan depends on.

    Doubles are cast to float before hashing because their last digits depend on summation order.
    """
    exact_cols = [
        "outlet_id",
        "distributor_id",
        "investment_cost",
        "is_candidate",
        "is_isolated_goldmine",
        "x",
        "y",
    ]
    rounded_cols = (
        F.col(name).cast("float") for name in ("maximum_monthly_liters", "volume_lift")
    )
    return F.xxhash64(
        F.bit_xor(F.xxhash64(*exact_cols, *rounded_cols)), F.lit(repr(rules))
    ).alias("inputs_digest")


def summarise_by_distributor(plan: DataFrame) -> DataFrame:
    goldmine_count = F.expr("sum(is_isolated_goldmine) AS goldmines")
    totals = (
        plan.filter("trade_spend > 0")
        .groupBy("distributor_id")
        .agg(*funding_aggs(), goldmine_count)
    )
    return with_share(totals, "spend_share", "total_spend")


def summarise_by_package(plan: DataFrame, rules: BudgetRules) -> DataFrame:
    """Summarise uptake and return per package.

    ``spend_remaining`` is the spend on more expensive packages, for use in a waterfall chart.
    """
    package_structs = (
        F.struct(
            F.lit(package.cost).alias("package_cost"),
            F.lit(package.name).alias("package_name"),
            F.expr(
                f"count_if(is_candidate AND investment_cost = {package.cost}) AS candidates"
            ),
            *funding_aggs(where=f"trade_spend = {package.cost}"),
            F.expr(
                f"coalesce(sum(trade_spend) FILTER (WHERE trade_spend > {package.cost}), 0) AS spend_remaining"
            ),
        )
        for package in rules.packages
    )
    summary = plan.agg(F.array(*package_structs).alias("packages")).select(
        F.inline("packages")
    )
    return summary.selectExpr(
        "* EXCEPT (spend_remaining)",
        f"{_LIFT_PER_1000} AS lift_per_1000",
        "spend_remaining",
    )


def filter_outlets(
    outlets: DataFrame,
    provinces: Sequence[str] | None,
    distributors: Sequence[str] | None,
    funded_only: bool,
) -> DataFrame:
    """Apply the dashboard filters to the outlets. A filter set to None is skipped."""
    for col_name, allowed_values in (
        ("province", provinces),
        ("distributor_id", distributors),
    ):
        if allowed_values is not None:
            outlets = outlets.filter(F.col(col_name).isin(list(allowed_values)))
    return outlets.filter("trade_spend > 0") if funded_only else outlets


def compute_kpis(outlets: DataFrame, rules: BudgetRules) -> DataFrame:
    """Compute spend, lift, revenue and payback by distributor, province and overall. Rollups are labelled ``All``."""
    aggs = [F.count("*").alias("outlets"), *funding_aggs()]
    by_region = outlets.groupingSets(
        [["province", "distributor_id"], ["province"]], "province", "distributor_id"
    )
    totals = (
        by_region.agg(*aggs)
        .unionByName(outlets.agg(*aggs), allowMissingColumns=True)
        .fillna("All")
    )
    revenue_expr = f"{rules.revenue_per_liter} * total_lift"
    return totals.selectExpr(
        "*",
        f"coalesce({_LIFT_PER_1000}, 0) AS lift_per_1000",
        f"{revenue_expr} AS monthly_revenue",
        f"coalesce(try_divide(total_spend, {revenue_expr}), 0) AS payback_months",
    )


def compare_funded_to_unfunded(plan: DataFrame) -> DataFrame:
    """Return the mean lift and the five-number summary of potential for funded and unfunded outlets."""
    quartiles = {"q25_potential": 0.25, "median_potential": 0.5, "q75_potential": 0.75}
    summary = grouped_quantiles(
        _with_funding_status(plan),
        ["status"],
        "maximum_monthly_liters",
        quartiles,
        F.expr("count(*) AS outlets"),
        F.expr("avg(volume_lift) AS mean_lift"),
        F.expr("min(maximum_monthly_liters) AS min_potential"),
        F.expr("max(maximum_monthly_liters) AS max_potential"),
    )
    return summary.select(
        "status", "outlets", "mean_lift", "min_potential", *quartiles, "max_potential"
    )


def flag_potential_outliers(plan: DataFrame) -> DataFrame:
    """Flag outlets whose potential is a low or high outlier for their funding status, and add box plot whiskers.

    Outliers lie more than 1.5 * IQR beyond the quartiles. Each whisker ends at the most extreme non-outlier.
    """
    quartiles = compare_funded_to_unfunded(plan).selectExpr(
        "status", "q25_potential AS q25", "q75_potential AS q75"
    )
    threshold_expr = "1.5D * (q75 - q25) + 1e-6"
    flagged = (
        _with_funding_status(plan)
        .join(F.broadcast(materialize(quartiles)), "status")
        .selectExpr(
            *("outlet_id", "status", "maximum_monthly_liters", "q25", "q75"),
            f"CASE WHEN q25 - maximum_monthly_liters > {threshold_expr} THEN 'low' "
            f"WHEN maximum_monthly_liters - q75 > {threshold_expr} THEN 'high' ELSE 'none' END AS outlier_side",
        )
    )
    inlier = "IF(outlier_side = 'none', maximum_monthly_liters, NULL)"
    whiskers = flagged.groupBy("status").agg(
        F.expr(f"min(least(q25, {inlier})) AS lower_whisker"),
        F.expr(f"max(greatest(q75, {inlier})) AS upper_whisker"),
    )
    return flagged.join(F.broadcast(whiskers), "status").select(
        "outlet_id",
        "status",
        "maximum_monthly_liters",
        "lower_whisker",
        "upper_whisker",
        "outlier_side",
    )


def compute_goldmine_mix(plan: DataFrame) -> DataFrame:
    target_type = F.expr(
        "IF(is_isolated_goldmine = 1, 'Isolated Goldmines', 'Strategic Urban Hubs') AS target_type"
    )
    counts = (
        plan.filter("trade_spend > 0")
        .groupBy(target_type)
        .agg(F.count("*").alias("funded_outlets"))
    )
    return with_share(counts, "funded_pct", "funded_outlets", 100)


def build_spot_check_list(plan: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` funded outlets per package, ordered by outlet ID."""
    top_outlets = top_n_per_group(
        plan.filter("trade_spend > 0"), ["trade_spend"], ["outlet_id"], limit
    )
    return top_outlets.selectExpr(
        "trade_spend AS package_cost",
        "position AS list_position",
        "outlet_id",
        "distributor_id",
        "volume_lift",
    )


def compute_scenario_deltas(
    scenario_plans: DataFrame,
    baseline: DataFrame,
    grid: ScenarioGrid,
    rules: BudgetRules,
) -> DataFrame:
    """Return each scenario's totals, the baseline plan's totals and the deltas between them."""
    baseline_totals = baseline.agg(*funding_aggs()).first()
    scenarios = create_local_table(
        baseline.sparkSession,
        [
            (*scenario, *baseline_totals)
            for scenario in product(grid.budgets, grid.shocks_pct)
        ],
        "budget bigint, shock_pct int, base_outlets bigint, base_spend bigint, base_lift double",
    )
    totals = scenario_plans.groupBy("budget", "shock_pct").agg(
        *funding_aggs("shocked_lift")
    )
    comparison = scenarios.join(totals, ["budget", "shock_pct"], "left").fillna(0)
    return comparison.selectExpr(*totals.columns, *_baseline_delta_exprs(rules))


def compute_selection_deltas(
    scenario_plans: DataFrame,
    outlets: DataFrame,
    funded_only: bool,
    grid: ScenarioGrid,
    rules: BudgetRules,
) -> DataFrame:
    """Return the selected outlets' scenario totals, baseline totals and deltas.

    There is one row per scenario and ``compute_kpis`` row. The baseline is the plan already in ``outlets``.
    """
    scenario_key = ["budget", "shock_pct"]
    region_key = ["province", "distributor_id"]
    grid_sql = ", ".join(
        f"({budget}L, {shock})"
        for budget, shock in product(grid.budgets, grid.shocks_pct)
    )
    base_cols = ["outlets", "base_outlets", "base_spend", "base_lift"]
    kpis = compute_kpis(outlets, rules).select(
        *region_key, "outlets", "funded_outlets", "total_spend", "total_lift"
    )
    spine = kpis.toDF(*region_key, *base_cols).selectExpr(
        "*", f"inline(array({grid_sql})) AS (budget, shock_pct)"
    )

    baseline = outlets.selectExpr(
        "outlet_id", *region_key, "volume_lift", "trade_spend AS own_spend"
    )
    funded = scenario_plans.drop("distributor_id").join(baseline, "outlet_id")
    grouped = funded.groupingSets(
        [scenario_key + region_key, scenario_key + region_key[:1], scenario_key],
        *scenario_key,
        *region_key,
    )
    totals = grouped.agg(
        *funding_aggs("shocked_lift"),
        F.expr("count(*) AS outlets"),
        F.expr("count_if(own_spend > 0) AS base_outlets"),
        F.expr("sum(own_spend) AS base_spend"),
        F.expr("sum(IF(own_spend > 0, volume_lift, 0)) AS base_lift"),
    ).fillna("All")
    spine, totals = (
        (spine.drop(*base_cols), totals)
        if funded_only
        else (spine, totals.drop(*base_cols))
    )
    comparison = spine.join(totals, scenario_key + region_key, "left").fillna(0)
    payback_expr = f"coalesce(try_divide(total_spend, {rules.revenue_per_liter} * total_lift), 0) AS payback_months"
    metrics = [
        "outlets",
        "funded_outlets",
        "total_spend",
        "total_lift",
        *_baseline_delta_exprs(rules),
        payback_expr,
    ]
    return comparison.selectExpr(*scenario_key, *region_key, *metrics)


def _baseline_delta_exprs(rules: BudgetRules) -> tuple[str, ...]:
    return (
        *("base_outlets", "base_spend", "base_lift"),
        "funded_outlets - base_outlets AS delta_outlets",
        "total_spend - base_spend AS delta_spend",
        "total_lift - base_lift AS delta_lift",
        f"{rules.revenue_per_liter} * (total_lift - base_lift) AS delta_revenue",
    )


def _with_funding_status(plan: DataFrame) -> DataFrame:
    return plan.withColumn(
        "status", F.expr("IF(trade_spend > 0, 'Funded', 'Unfunded')")
    )
