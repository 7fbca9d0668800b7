import logging
import sys
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from headroom.jobs import budget, dashboard, evaluation, publishing
from tests.support import run_sql_spec


@pytest.fixture(scope="module")
def scenarios(spark, sample):
    return budget.scenario_allocation_sweep(spark, sample).toPandas()


def compute_reference_upper_bound(candidates):
    """The best score with the package minimums but no distributor floors, if only some of the conflicts counted.

    Candidates are parted into groups that all conflict, and a dynamic program takes at most one of each.
    """
    groups = []
    for row in candidates.sort_values("strategic_score", ascending=False).itertuples():
        rivals = next(
            (
                g
                for g in groups
                if all(np.hypot(row.x - o.x, row.y - o.y) <= 500 for o in g)
            ),
            None,
        )
        if rivals is None:
            groups.append(rivals := [])
        rivals.append(row)
    # By money in steps of 5000, and by the least numbers of middle and top packages.
    best = np.full((1001, 21, 11), -np.inf)
    best[:, 0, 0] = 0
    for group in groups:
        before = best.copy()
        for row in group:
            steps = row.investment_cost // 5000
            middle = (np.arange(21) - (steps == 8)).clip(0)
            top = (np.arange(11) - (steps == 18)).clip(0)
            best[steps:] = np.maximum(
                best[steps:], before[:-steps, middle][:, :, top] + row.strategic_score
            )
    return best[-1, -1, -1]


def test_optimised_plan_keeps_every_rule_and_beats_the_greedy_one(
    spark, sample, sample_dir, caplog
):
    caplog.set_level(logging.INFO, "headroom")
    plan = budget.allocate_trade_spend(spark, sample).toPandas()
    funded = plan[plan.trade_spend > 0].merge(
        budget.candidate_strategic_scores(spark, sample).toPandas(), how="left"
    )
    chosen = set(funded.outlet_id)
    assert len(plan) == sample.priced_outlets.count() and plan.floors_met.all()
    assert (
        funded.trade_spend.equals(funded.investment_cost)
        and funded.trade_spend.sum() <= 5_000_000
    )
    assert not any(
        {a, b} <= chosen
        for a, b, _ in run_sql_spec("candidate_conflict_pairs", sample_dir)[1]
    )
    assert (plan.groupby("distributor_id").trade_spend.sum() >= 1_000_000).all()
    assert (funded.trade_spend == 90_000).sum() >= 10 and (
        funded.trade_spend == 40_000
    ).sum() >= 20
    assert (
        funded.strategic_score.sum()
        > budget.allocation_upper_bound(spark, sample).first().plan_score
    )
    assert f"Funded {len(funded)} outlets" in caplog.text
    assert funded.strategic_score.sum() >= 0.95 * compute_reference_upper_bound(
        sample.scored_candidates.toPandas()
    )
    assert sample.lake.read(budget.REPORT).first().proven_share >= 0.95

    figures = dashboard.spend_kpis(
        spark, sample, allocations_csv=sample.lake.csv_path(budget.ALLOCATIONS)
    )
    assert figures.where("province = 'All'").first().total_lift == pytest.approx(
        funded.volume_lift.sum()
    )


def test_floors_that_cannot_be_met_are_waived_and_named(spark, awkward, caplog):
    plan = budget.allocate_trade_spend(spark, awkward).toPandas()
    assert plan.trade_spend.sum() > 0 and not plan.floors_met.any()
    assert "The floor DIST_W_02 is not met" in caplog.text


def solve_knapsack_dp(candidates, money):
    """The most that a budget buys without floors, by the textbook dynamic program in steps of 5000."""
    best = np.zeros(money // 5000 + 1)
    for steps, value in zip(candidates.cost // 5000, candidates.value):
        best[steps:] = np.maximum(best[steps:], best[:-steps] + value)
    return best[-1]


def test_every_scenario_is_fair_and_near_the_best(sample, scenarios):
    outlets = (
        sample.mart.where("province = 'Western'").toPandas().set_index("outlet_id")
    )
    plans = scenarios.groupby(["budget", "shock_pct"])
    assert plans.ngroups == 171
    for (money, shock), plan in plans:
        lift = outlets.volume_lift * (1 + shock / 100)
        coolers = outlets.cooler_count
        cost = np.select(
            [(coolers == 0) & (lift > 500), (coolers == 0) | (coolers >= 3)],
            [90_000, 15_000],
            40_000,
        )
        candidates = outlets.assign(
            cost=cost, value=lift * (1 + 0.2 * outlets.is_isolated_goldmine)
        )[lift > 10]
        funded = candidates.loc[plan.outlet_id]
        assert (
            funded.cost.tolist() == plan.trade_spend.tolist()
            and funded.cost.sum() <= money
        )
        assert set(plan.floors_met) == {money >= 2_000_000}
        required = candidates.iloc[:0]
        if plan.floors_met.all():
            assert (funded.groupby("distributor_id").cost.sum() >= money / 5).sum() == 3
            assert (funded.cost == 90_000).sum() >= 10 and (
                funded.cost == 40_000
            ).sum() >= 20
            place = candidates.groupby("cost").value.rank(
                method="first", ascending=False
            )
            required = candidates[
                place <= candidates.cost.map({15_000: 0, 40_000: 20, 90_000: 10})
            ]
        bound = required.value.sum() + solve_knapsack_dp(
            candidates.drop(required.index), money - required.cost.sum()
        )
        assert funded.value.sum() >= 0.95 * bound


def test_scenario_deltas_sum_up_the_sweep(spark, sample, scenarios):
    deltas = (
        budget.scenario_kpi_deltas(spark, sample)
        .toPandas()
        .sort_values(["budget", "shock_pct"])
    )
    plans = scenarios.groupby(["budget", "shock_pct"])
    base = sample.plan.where("trade_spend > 0").toPandas()
    assert deltas.delta_outlets.tolist() == (plans.size() - len(base)).tolist()
    assert (
        deltas.delta_spend.tolist()
        == (plans.trade_spend.sum() - base.trade_spend.sum()).tolist()
    )
    gained = plans.shocked_lift.sum() - base.volume_lift.sum()
    assert deltas.delta_revenue.tolist() == pytest.approx((250 * gained).tolist())


@pytest.mark.parametrize("funded_only", [False, True])
def test_selection_deltas_compare_the_selected_outlets_only(
    spark, sample, scenarios, funded_only
):
    chosen = ["DIST_W_01", "DIST_W_03", "DIST_C_01"]
    deltas = budget.scenario_selection_deltas(
        spark, sample, distributors=chosen, funded_only=funded_only
    ).toPandas()
    outlets = sample.mart_with_spend.toPandas().query("distributor_id in @chosen")
    assert len(deltas) == 171 * 6
    for row in deltas.query(
        "budget in (1_000_000, 7_500_000) and shock_pct == -15"
    ).itertuples():
        here = outlets[(outlets.province == row.province) | (row.province == "All")]
        here = here[
            (here.distributor_id == row.distributor_id) | (row.distributor_id == "All")
        ]
        plan = scenarios[
            (scenarios.budget == row.budget) & (scenarios.shock_pct == -15)
        ]
        funded = plan[plan.outlet_id.isin(here.outlet_id)]
        here = here[here.outlet_id.isin(funded.outlet_id)] if funded_only else here
        base = here[here.trade_spend > 0]
        assert (row.outlets, row.funded_outlets, row.base_outlets) == (
            len(here),
            len(funded),
            len(base),
        )
        assert row.delta_spend == funded.trade_spend.sum() - base.trade_spend.sum()
        assert row.delta_revenue == pytest.approx(
            250 * (funded.shocked_lift.sum() - base.volume_lift.sum())
        )
        assert row.payback_months * 250 * row.total_lift == pytest.approx(
            row.total_spend
        )


def test_one_scenario_is_that_of_the_sweep_and_has_views_of_its_own(
    spark, sample, scenarios
):
    outlets = (
        publishing.simulate_budget_scenario(spark, sample)
        .toPandas()
        .set_index("outlet_id")
        .sort_index()
    )
    mart = sample.mart.toPandas().set_index("outlet_id").sort_index()
    funded = outlets[outlets.trade_spend > 0]
    swept = scenarios.query("budget == 3_000_000 and shock_pct == -10")
    assert (
        funded.trade_spend.to_dict() == dict(zip(swept.outlet_id, swept.trade_spend))
        and outlets.floors_met.all()
    )
    assert outlets.shocked_lift.to_numpy() == pytest.approx(
        0.9 * mart.volume_lift.to_numpy()
    )
    assert outlets.layer.isna().equals(mart.latitude.isna())
    assert outlets.package_name.notna().equals(outlets.trade_spend > 0)
    package_means = funded.groupby("package_name").lift_per_1000.transform("mean")
    assert funded.package_lift_per_1000.to_numpy() == pytest.approx(
        package_means.to_numpy()
    )
    packages = sample.lake.read(
        "scenarios/budget_3000000_shock_-10/allocation_by_package"
    ).toPandas()
    assert packages.candidates.sum() == len(
        outlets.query("province == 'Western' and shocked_lift > 10")
    )


def test_an_outlet_listed_twice_in_an_allocations_file_counts_once(
    spark, awkward, tmp_path
):
    path = tmp_path / "allocations.csv"
    path.write_text("outlet_id,trade_spend\nOUT_00001,15000\nOUT_00001,40000\n")
    overall = (
        dashboard.spend_kpis(spark, awkward, allocations_csv=str(path))
        .where("province = 'All'")
        .first()
    )
    assert (overall.outlets, overall.funded_outlets, overall.total_spend) == (
        awkward.mart.count(),
        1,
        40_000,
    )


def test_predictions_file_replaces_the_peer_ceilings(spark, awkward, tmp_path):
    path = tmp_path / "predictions.csv"
    path.write_text(
        "outlet_id,maximum_monthly_liters\nOUT_00001,90000.5\nOUT_00002,0\nOUT_88888,5\n"
    )
    mart = sorted(dashboard.outlet_serving_mart(spark, awkward, str(path)).collect())
    assert [row.volume_lift for row in mart] == [
        90000.5 - mart[0].avg_monthly_volume,
        0,
    ]
    assert (
        evaluation.network_growth_check(spark, awkward, str(path))
        .first()
        .potential_total
        == 90000.5
    )
    ranking = sorted(evaluation.growth_gap_ranking(spark, awkward, str(path)).collect())
    assert [row.has_gap for row in ranking] == [True, False]


def test_dashboard_filters(spark, sample):
    figures = dashboard.spend_kpis(
        spark,
        sample,
        provinces=["Western"],
        distributors=["DIST_W_02", "DIST_C_01"],
        funded_only=True,
    )
    rows = sorted(figures.collect())
    assert [row[:2] for row in rows] == [
        ("All", "All"),
        ("Western", "All"),
        ("Western", "DIST_W_02"),
    ]
    assert (
        len({row[2:4] for row in rows}) == 1
        and rows[0].outlets == rows[0].funded_outlets > 0
    )


def test_scatter_sample_holds_mart_rows(spark, sample):
    drawn = dashboard.outlet_scatter_sample(spark, sample, size=100)
    assert (
        drawn.distinct().count() == 100
        and drawn.exceptAll(sample.mart.select(drawn.columns)).isEmpty()
    )
    assert dashboard.outlet_scatter_sample(spark, sample).count() == sample.mart.count()


def test_narratives_state_each_outlets_own_facts(spark, sample):
    context = dashboard.outlet_explanation_context(spark, sample)
    rows = (
        dashboard.outlet_narratives(spark, sample).join(context, "outlet_id").collect()
    )
    assert {row.market_class for row in rows} == {"goldmine", "saturated", "balanced"}
    for row in rows:
        strongest = zip(row.top_drivers[:2], row.top_driver_scores)
        assert row.named_drivers == [name for name, score in strongest if score > 0]
        facts = [
            row.outlet_id,
            row.dynamic_tier,
            row.market_class,
            row.risk_class,
            *row.named_drivers,
        ]
        assert all(fact in row.narrative for fact in facts)
        assert row.narrative.count(" Traffic") == len(row.named_drivers)
        assert (
            str(row.trade_spend) if row.is_funded else "no budget was allocated"
        ) in row.narrative
        assert row.risk_class.startswith("Low") == (
            row.is_funded and row.market_class == "goldmine"
        )


def test_language_model_failures_fall_back_to_the_rules(spark, awkward):
    # A stand-in for a language model; its answers are made up for this test.
    def write(prompt):
        if "OUT_00001" in prompt:
            raise TimeoutError
        return " " if "OUT_00002" in prompt else "A fine outlet."

    by_rules = dict(
        dashboard.outlet_narratives(spark, awkward)
        .select("outlet_id", "narrative")
        .collect()
    )
    for row in dashboard.outlet_narratives_llm(spark, awkward, lambda: write).collect():
        failed = row.outlet_id in ("OUT_00001", "OUT_00002")
        assert row[2:] == (
            (by_rules[row.outlet_id], "rules")
            if failed
            else ("A fine outlet.", "model")
        )
    assert (
        dict(
            dashboard.outlet_narratives_llm(spark, awkward)
            .select("outlet_id", "narrative")
            .collect()
        )
        == by_rules
    )


def test_the_configuration_can_name_the_language_model(spark, awkward, monkeypatch):
    # A stand-in for a user's module; its answer is made up for this test.
    monkeypatch.setitem(
        sys.modules,
        "our_models",
        SimpleNamespace(connect=lambda: lambda prompt: "A fine outlet."),
    )
    monkeypatch.setattr(
        awkward,
        "config",
        replace(awkward.config, narrative_writer="our_models:connect"),
    )
    assert {
        row.narrative_source
        for row in dashboard.outlet_narratives_llm(spark, awkward).collect()
    } == {"model"}
