"""Jobs that allocate the trade-marketing budget and audit the resulting plans."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from headroom.config import BudgetRules
from headroom.market import Source, open_market
from headroom.operators.spaced_knapsack import GOOD_ENOUGH
from headroom.plans import allocation, scoring, spend_reports
from headroom.session import run_concurrently

logger = logging.getLogger(__name__)

ALLOCATIONS = "output/allocations"
REPORT = "output/allocation_report"


def spend_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Return every outlet of the funded distributors with its package cost and eligibility flag."""
    return open_market(spark, source).priced_outlets.select(
        "outlet_id",
        "distributor_id",
        "cooler_count",
        "volume_lift",
        "investment_cost",
        "is_candidate",
    )


def candidate_conflict_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return candidate pairs too close for both to be funded. The result can be large; no planning job depends on it."""
    market = open_market(spark, source)
    return allocation.find_conflict_pairs(
        market.priced_outlets.filter("is_candidate"), market.config.spend
    )


def candidate_strategic_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each candidate by its lift, boosted for dominance over nearby outlets and for isolation."""
    return open_market(spark, source).scored_candidates.select(
        "outlet_id",
        "volume_lift",
        "investment_cost",
        "neighbours",
        "huff_share",
        "strategic_score",
    )


def candidate_score_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Compute lower and upper bounds on each candidate's score without pairwise outlet comparisons."""
    market = open_market(spark, source)
    bounds = scoring.compute_candidate_bounds(
        market.priced_outlets, market.config.spend
    )
    return bounds.select(
        "outlet_id", "volume_lift", "most_neighbours", "least_score", "most_score"
    )


def spaced_candidate_selection(spark: SparkSession, source: Source) -> DataFrame:
    """Rank candidates by score per cost, keeping each unless a higher-ranked kept one (``blocked_by``) is too close."""
    market = open_market(spark, source)
    return allocation.explain_thinning(
        market.scored_candidates, market.spaced_candidates, market.config.spend
    )


def greedy_spend_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Return the deterministic greedy plan and write it as CSV.

    Spaced candidates are funded to meet the floors first, then to fill the remaining budget.
    """
    market = open_market(spark, source)
    market.lake.write_csv(
        "output/greedy_allocations",
        market.greedy_plan.select("outlet_id", "trade_spend"),
    )
    return market.greedy_plan.select(
        "outlet_id", "distributor_id", "volume_lift", "trade_spend", "funded_by"
    )


def allocate_trade_spend(
    spark: SparkSession, source: Source, predictions_csv: str | None = None
) -> DataFrame:
    """Build a plan with a near-optimal strategic score, subject to the budget, spacing and floor constraints.

    Potentials default to the peer ceilings unless ``predictions_csv`` is given. Floors that cannot be met are relaxed
    and logged as warnings. The plan is written to the allocations CSV. Its totals are logged and written to a report,
    which also records the proven fraction of the optimal score and whether relaxed floors are proven infeasible.
    """
    market = open_market(spark, source).with_predictions(predictions_csv)
    plan = market.optimised_plan
    run_concurrently(
        spark,
        lambda: market.lake.write_csv(
            ALLOCATIONS, plan.select("outlet_id", "trade_spend")
        ),
        lambda: _log_plan(plan, market.config.spend),
        lambda: _log_solver_report(
            market.lake.write(
                REPORT, spend_reports.build_plan_report(plan, market.config.spend)
            ).first()
        ),
    )
    return plan.select("outlet_id", "distributor_id", "trade_spend", "floors_met")


def allocation_upper_bound(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with an upper bound on any plan's score and the fraction of it that the greedy plan achieves."""
    market = open_market(spark, source)
    return allocation.compute_score_bound(
        market.scores, market.plan, market.config.spend
    )


def allocation_constraint_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Audit the greedy plan against the budget, spacing and floor constraints."""
    market = open_market(spark, source)
    return allocation.audit_plan(market.plan, market.config.spend)


def scenario_allocation_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Return the funded outlets for every budget and demand shock combination, applying floors but not spacing."""
    market = open_market(spark, source)
    return allocation.build_scenario_plans(
        market.mart, market.config.scenarios, market.config.spend
    )


def scenario_kpi_deltas(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each scenario's outlet count, spend, lift and revenue with the greedy plan."""
    market = open_market(spark, source)
    plans = scenario_allocation_sweep(spark, market)
    return spend_reports.compute_scenario_deltas(
        plans, market.plan, market.config.scenarios, market.config.spend
    )


def scenario_selection_deltas(
    spark: SparkSession,
    source: Source,
    provinces: Sequence[str] | None = None,
    distributors: Sequence[str] | None = None,
    funded_only: bool = False,
    allocations_csv: str | None = None,
    predictions_csv: str | None = None,
) -> DataFrame:
    """Compute each scenario's deltas from the baseline per distributor, per province and for the whole selection.

    The baseline is the greedy plan unless ``allocations_csv`` overrides it. ``predictions_csv`` overrides the
    potentials on both sides. Filters apply only to the comparison, not to planning; with ``funded_only``, both sides
    are restricted to the outlets that the scenario funds.
    """
    market = (
        open_market(spark, source)
        .with_predictions(predictions_csv)
        .with_allocations(allocations_csv)
    )
    outlets = spend_reports.filter_outlets(
        market.mart_with_spend, provinces, distributors, funded_only=False
    )
    plans = scenario_allocation_sweep(spark, market)
    return spend_reports.compute_selection_deltas(
        plans, outlets, funded_only, market.config.scenarios, market.config.spend
    )


def _log_solver_report(report: Row) -> None:
    level = logging.INFO if report.proven_share >= GOOD_ENOUGH else logging.WARNING
    logger.log(
        level,
        "The plan is proven to reach %.1f%% of the best possible score",
        100 * report.proven_share,
    )
    if not (report.floors_met or report.floors_ruled_out):
        logger.warning(
            "No plan that meets the floors was found, but one may exist; try more search_widenings"
        )


def _log_plan(plan: DataFrame, rules: BudgetRules) -> None:
    (outlet_count, spend, lift), packages, distributors, unmet_floors = (
        run_concurrently(
            plan.sparkSession,
            plan.agg(*spend_reports.funding_aggs()).first,
            spend_reports.summarise_by_package(plan, rules).collect,
            plan.groupBy("distributor_id").agg(*spend_reports.funding_aggs()).collect,
            allocation.audit_floors(plan, rules).filter("NOT is_met").collect,
        )
    )
    logger.info(
        "Funded %d outlets: %d spent, %d left, %.0f liters of lift",
        outlet_count,
        spend,
        rules.budget - spend,
        lift,
    )
    summaries = {row.package_name: row for row in packages} | {
        row.distributor_id: row for row in sorted(distributors)
    }
    for name, summary in summaries.items():
        metrics = summary.funded_outlets, summary.total_spend, summary.total_lift
        logger.info("%s: %d outlets, %d spent, %.0f liters of lift", name, *metrics)
    for floor in unmet_floors:
        logger.warning(
            "The floor %s is not met: %d instead of %d",
            floor.rule_name,
            floor.actual,
            floor.limit_value,
        )
