"""Tests that planning from score bounds matches exact scoring and is much cheaper at high outlet density."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from headroom.config import BudgetRules
from headroom.jobs import budget
from headroom.market import Market
from headroom.operators import estimates
from headroom.operators.spacing import join_within_radius
from headroom.plans import allocation, scoring
from headroom.session import run_concurrently
from headroom.sources.storage import estimate_input_bytes, materialize
from tests.support import (
    assert_matches_sql_spec,
    assert_same_rows,
    recorded_stages,
    collect_rows,
)

RULES = BudgetRules(budget=300_000, distributor_floor=0, search_widenings=0)


def generate_priced_outlets(spark, num_outlets):
    """Generate priced outlets in a 3 x 3 km area. A third share one location; one has a large negative potential."""
    uniform_expr = "pmod(xxhash64(id, {}), 1000000) / 1000000"
    outlets_df = spark.range(num_outlets).selectExpr(
        "string(id) AS outlet_id",
        *(
            f"IF(id % 3 = 0, 100, 3000 * {uniform_expr.format(seed)}) AS {axis}"
            for seed, axis in enumerate("xy")
        ),
        f"20 / pow(1 - {uniform_expr.format(2)}, 0.4) AS volume_lift",
        "IF(id = 1, -1e6, volume_lift + 100) AS maximum_monthly_liters",
    )
    constant_exprs = (
        "'west' AS distributor_id",
        "15000 AS investment_cost",
        "0 AS is_isolated_goldmine",
    )
    return materialize(
        outlets_df.selectExpr("*", *constant_exprs, "true AS is_candidate")
    )


def funded(plan_df):
    return sorted(row.outlet_id for row in plan_df.filter("trade_spend > 0").collect())


def test_exact_scores_are_within_bounds(spark, sample, awkward):
    synthetic_df = generate_priced_outlets(spark, 3_000)
    pairs = [
        (
            scoring.compute_candidate_bounds(synthetic_df, RULES),
            scoring.score_candidates(synthetic_df, RULES),
        )
    ]
    pairs += [
        (budget.candidate_score_bounds(spark, market), market.scored_candidates)
        for market in (sample, awkward)
    ]
    for bounds_df, exact_df in pairs:
        rows = bounds_df.join(exact_df, "outlet_id", "full").collect()
        assert rows and all(
            row.least_score <= row.strategic_score <= row.most_score for row in rows
        )
        assert all(row.neighbours <= row.most_neighbours for row in rows)


def test_bounds_do_not_collect_or_shuffle_cell_pairs(spark):
    coord_exprs = {
        "x": F.expr("300D * (int(outlet_id) % 100)"),
        "y": F.expr("300D * (int(outlet_id) DIV 100)"),
    }
    priced_df = materialize(
        generate_priced_outlets(spark, 10_000).withColumns(coord_exprs)
    )
    with recorded_stages(spark) as stages:
        assert (
            materialize(scoring.compute_candidate_bounds(priced_df, RULES)).count()
            == 10_000
        )
    assert sum(stage.resultSize() for stage in stages) < 3_000_000
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 20 * 10_000


def test_plans_from_bounds_match_plans_from_exact_scores(spark):
    def build_plans(scores):
        candidates_df = allocation.thin_candidates(scores, RULES)
        greedy_df = materialize(allocation.greedy_plan(priced_df, candidates_df, RULES))
        funded_ids = funded(greedy_df), funded(
            allocation.optimised_plan(priced_df, scores, RULES)
        )
        return (
            collect_rows(candidates_df),
            collect_rows(allocation.compute_score_bound(scores, greedy_df, RULES)),
            [funded_ids],
        )

    priced_df = generate_priced_outlets(spark, 3_000)
    from_bounds, from_exact = run_concurrently(
        spark,
        lambda: build_plans(scoring.build_lazy_estimates(priced_df, RULES)),
        lambda: build_plans(
            scoring.build_exact_estimates(
                materialize(scoring.score_candidates(priced_df, RULES))
            )
        ),
    )
    for actual, expected in zip(from_bounds, from_exact):
        assert_same_rows(actual, expected)


def test_evaluated_pairs_grow_subquadratically_with_density(spark):
    def count_evaluated_pairs(num_outlets):
        priced_df = generate_priced_outlets(spark, num_outlets).filter(
            "maximum_monthly_liters > 0"
        )
        scores = scoring.build_lazy_estimates(priced_df, RULES)
        allocation.thin_candidates(scores, RULES)
        return (
            scores.table.filter("least_value = value")
            .agg(F.sum("most_neighbours"))
            .first()[0]
        )

    sparse_pairs, dense_pairs = run_concurrently(
        spark,
        lambda: count_evaluated_pairs(5_000),
        lambda: count_evaluated_pairs(50_000),
    )
    assert dense_pairs < 15 * sparse_pairs


def test_large_market_plans_from_bounds(spark, awkward, monkeypatch):
    monkeypatch.setattr(scoring, "_FEW_NEIGHBOURS", 0)
    config = replace(awkward.config, spend=BudgetRules(score_all_up_to=0))
    market = Market(spark, config, mart=awkward.mart)
    assert_matches_sql_spec(
        budget.greedy_spend_plan(spark, market), "greedy_spend_plan", config.raw_dir
    )
    assert "scored_candidates" not in vars(market)


@pytest.mark.parametrize("rounds", [1, 12])
def test_uninformative_bounds_converge_to_exact_selection(spark, monkeypatch, rounds):
    monkeypatch.setattr(estimates, "_SELECTIVE_ROUNDS", rounds)
    items_df = spark.range(6).selectExpr(
        "id AS item", "0D AS least_value", "100D - id AS value"
    )
    loose_estimates = estimates.BoundedEstimates(
        items_df, lambda df: df.selectExpr("item", "double(item) AS value")
    )
    top_two_df = loose_estimates.settle(lambda df: df.orderBy(F.desc("value")).limit(2))
    assert sorted(top_two_df.collect()) == [(4, 4, 4), (5, 5, 5)]


def test_radius_join_does_not_broadcast_points_per_neighbouring_cell(spark):
    points_df = materialize(
        spark.range(20_000).selectExpr(
            "id", "600D * (id % 200) AS x", "600D * (id DIV 200) AS y"
        )
    )
    replicated_df = points_df.union(points_df).union(points_df).union(points_df)
    spark.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", 9 * estimate_input_bytes(points_df)
    )
    try:
        with recorded_stages(spark) as stages:
            assert (
                join_within_radius(replicated_df, points_df, 500, "id").count()
                == 80_000
            )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(stage.resultSize() for stage in stages) < 800_000
