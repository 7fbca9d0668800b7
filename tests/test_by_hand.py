"""Edge-case tests for the business rules, using small synthetic inputs and hand-computed expected results."""

from dataclasses import replace
from datetime import date
from math import inf, nan, sqrt

from pyspark.sql import functions as F

from headroom.config import (
    BudgetRules,
    CatchmentRules,
    DemandRules,
    Package,
    QualityRules,
)
from headroom.jobs import data_audits
from headroom.operators.profiling import profile_columns, value_counts
from headroom.plans import (
    allocation,
    catchment,
    ceilings,
    cleaning,
    diagnostics,
    features,
    portfolio,
    serving,
)
from headroom.plans import spend_reports as reports
from headroom.plans.scoring import build_exact_estimates
from headroom.sources.schemas import RAW_TABLE_SCHEMAS, SALES_LINE_SCHEMA
from headroom.sources.storage import create_local_table
from tests.support import assert_same_numbers, collect_rows

DEMAND, BUDGET = DemandRules(), BudgetRules()


def assert_rows(df, columns, expected):
    assert_same_numbers(collect_rows(df.select(*columns.split())), expected)


def create_sales_df(spark, rows):
    """Build a net sales DataFrame from tuples of (outlet, month offset from January 2024, liters, optional SKU)."""
    sales_rows = [
        (
            outlet,
            2024 + month // 12,
            month % 12 + 1,
            "D",
            *(sku or ["S"]),
            liters,
            1.0,
            liters < 0,
            False,
        )
        for outlet, month, liters, *sku in rows
    ]
    return create_local_table(
        spark,
        sales_rows,
        f"{SALES_LINE_SCHEMA}, is_return boolean, lazy_rep_flag boolean",
    )


def create_month_panel(spark, rows):
    empty_gaps = create_local_table(
        spark, [], "outlet_id string, median_monthly_volume double"
    )
    return features.build_monthly_panel(
        create_sales_df(spark, rows), empty_gaps, DEMAND
    )


def test_smoothing_uses_row_window_and_cv_uses_unsmoothed_volume(spark):
    rows = [
        ("a", 0, 30),
        ("a", 1, 60),
        ("a", 7, 0),
        ("a", 12, 30),
        ("once", 0, 9),
        ("back", 0, -1),
        ("back", 1, -3),
    ]
    cv = sqrt((0 + 900 + 900 + 0) / 3) / 30
    expected = [
        ("a", 30, cv),
        ("a", 45, cv),
        ("a", 30, cv),
        ("a", 30, cv),
        ("once", 9, 0),
    ]
    expected += [("back", -1, -sqrt(2) / 2), ("back", -2, -sqrt(2) / 2)]
    assert_rows(
        create_month_panel(spark, rows), "outlet_id total_volume volume_cv", expected
    )


def test_censoring_requires_cv_below_and_footfall_above_thresholds(spark):
    # 30, 40 and 50 liters have a coefficient of variation of exactly 0.25.
    volumes = {
        "flat": (31, 40, 49),
        "edge": (30, 40, 50),
        "quiet": (40, 40, 40),
        "school": (5,),
        "idle": (0, 0),
    }
    panel = create_month_panel(
        spark,
        [
            (outlet, *month)
            for outlet in volumes
            for month in enumerate(volumes[outlet])
        ],
    )
    spatial_rows = [
        ("flat", 0.5001, 0),
        ("edge", 9.0, 1),
        ("quiet", 0.5, 0),
        ("school", 0.1, 1),
        ("idle", 9.0, 1),
    ]
    spatial = create_local_table(
        spark,
        spatial_rows,
        "outlet_id string, total_driver_gravity double, has_youth_catchment int",
    )
    missing_cols = {
        *catchment.CATCHMENT_FLAG_COLS,
        *catchment.SPATIAL_SUMMARY_COLS,
    } - set(spatial.columns)
    seasonality = create_local_table(
        spark, [], RAW_TABLE_SCHEMAS["distributor_seasonality"]
    )
    calendar = features.Calendar(
        seasonality, create_local_table(spark, [], "dt date"), DEMAND
    )
    spatial = spatial.withColumns(dict.fromkeys(missing_cols, F.lit(0)))
    model_input = features.model_input(
        panel, spatial.select("outlet_id"), spatial, calendar, DEMAND
    )
    assert_rows(
        model_input.filter("is_censored = 1"),
        "outlet_id",
        [("flat",)] * 3 + [("school",)],
    )


def test_monthly_calendar_features(spark):
    seasonality = create_local_table(
        spark,
        [(1, "D", 2024, 3, "Favorable")],
        RAW_TABLE_SCHEMAS["distributor_seasonality"],
    )
    holidays = create_local_table(
        spark,
        [(date(2024, 3, 8),), (date(2024, 3, 8),), (date(2025, 3, 1),)],
        "dt date",
    )
    months = features.Calendar(seasonality, holidays, DEMAND).describe(
        create_sales_df(spark, [("a", 1, 1), ("a", 2, 1)])
    )
    columns = "mon seasonality_index holiday_count number_of_weekends is_cultural_month is_high_season"
    assert_rows(
        months, columns, [(2, "Moderate", 0, 8, 0, 0), (3, "Favorable", 2, 10, 1, 1)]
    )


def test_sku_sold_by_exactly_half_of_peers_is_not_imputed(spark):
    core_sku_rows = [
        ("a", 0, 10, "most"),
        ("b", 0, 20, "most"),
        ("c", 0, 70, "most"),
        ("c", 1, -5, "most"),
    ]
    sales = create_sales_df(
        spark,
        [*core_sku_rows, ("a", 0, 8, "half"), ("d", 0, 8, "half"), ("d", 3, 8, "half")],
    )
    peers = create_local_table(
        spark,
        [(outlet, "all") for outlet in "abcd"],
        "outlet_id string, peer_group string",
    )
    ranges = portfolio.product_ranges(sales)
    penetration = portfolio.compute_sku_penetration(sales, peers, ranges, DEMAND)
    columns = "sku_id penetration is_core median_monthly_volume"
    assert_rows(
        penetration, columns, [("most", 0.75, True, 15), ("half", 0.5, False, 8)]
    )
    imputed = portfolio.impute_gaps(
        sales, portfolio.range_gaps(peers, ranges, penetration)
    ).filter("is_cf_imputed")
    assert_rows(
        imputed,
        "outlet_id mon sku_id volume_liters",
        [("d", 1, "most", 15), ("d", 4, "most", 15)],
    )


def test_catchment_features_for_pois_on_radius_boundaries(spark, monkeypatch):
    monkeypatch.setattr(catchment, "on_plane", lambda points, rules: points)
    categories = [
        ("bar", "competitor", "liquor"),
        ("park", "driver", "leisure"),
        ("school", "driver", "youth"),
    ]
    categories += [("zoo", "driver", "tourist")]
    taxonomy = catchment.Taxonomy.read(
        create_local_table(spark, categories, RAW_TABLE_SCHEMAS["poi_taxonomy"])
    )
    distances = {
        "bar": (0, 9, 1000, 1001),
        "park": (1499,),
        "school": (0, 1000, 1500),
        "zoo": (1500,),
    }
    rows = [(name, float(x), 0.0) for name in distances for x in distances[name]] + [
        ("bar", 300.0, 400.0)
    ] * 28
    pois = create_local_table(spark, rows, "poi_category string, x double, y double")
    inputs = (
        create_local_table(
            spark, [("a", 0.0, 0.0)], "outlet_id string, x double, y double"
        ),
        pois,
        taxonomy,
    )

    # exp(-3) is 0.0498 and exp(-4.497) is 0.0111. The 28 bars at 500 m would add 0.0001 to the saturation.
    gravity = catchment.compute_gravity_by_category(*inputs, CatchmentRules()).filter(
        "poi_category <> 'bar'"
    )
    assert_rows(
        gravity,
        "poi_category gravity poi_count",
        [("park", 0.0111, 0), ("school", 1.0498, 2)],
    )
    high_decay_gravity = catchment.compute_gravity_by_category(
        *inputs, CatchmentRules(gravity_decay=1.0)
    )
    assert_rows(
        high_decay_gravity.filter("poi_category = 'park'"),
        "gravity poi_count",
        [(0, 0)],
    )
    columns = "competitive_saturation_index comp_saturation_liquor comp_saturation_food competitor_count_flat"
    assert_rows(
        catchment.compute_competition_features(*inputs, CatchmentRules()),
        columns,
        [(1.01, 1.01, 0, 31)],
    )
    columns = "has_youth_catchment has_leisure_catchment has_cannibalization_risk"
    assert_rows(
        catchment.flag_catchments(*inputs, CatchmentRules()), columns, [(1, 0, 1)]
    )
    columns = "total_driver_gravity poi_total_catchment latent_opportunity_ratio"
    assert_rows(
        catchment.compute_catchment_features(*inputs, CatchmentRules()),
        columns,
        [(1.0609, 33, 0.9558)],
    )


def test_goldmine_flag_requires_above_median_footfall_and_no_competitors(spark):
    rows = [
        ("none", 0.0, 0),
        ("low", 1.0, 0),
        ("less", 0.5, 0),
        ("mid", 2.0, 0),
        ("gold", 3.0, 0),
        ("busy", 9.0, 1),
    ]
    outlets = create_local_table(
        spark,
        rows,
        "outlet_id string, total_driver_gravity double, competitor_count_flat int",
    )
    assert_rows(
        catchment.with_goldmine_flag(outlets).filter("is_isolated_goldmine = 1"),
        "outlet_id",
        [("gold",)],
    )


def test_tied_outlets_share_highest_percentile_rank(spark):
    outlets = create_local_table(
        spark, [(outlet, 1) for outlet in "abcde"], "outlet_id string, weight int"
    )
    gravity = create_local_table(
        spark, zip("abcd", (0.0, 2.0, 2.0, 5.0)), "outlet_id string, gravity double"
    )
    spatial = gravity.withColumns(
        dict.fromkeys(catchment.GROUP_GRAVITY_COLS, F.col("gravity"))
    ).drop("gravity")
    ranks = serving.compute_footfall_percentiles(outlets, spatial).filter(
        "driver_group = 'youth'"
    )
    assert_rows(ranks, "outlet_id percentile_rank", zip("abcde", (40, 80, 80, 100, 40)))


def test_outlet_on_quartile_boundary_gets_lower_tier(spark):
    outlets = create_local_table(
        spark,
        [(volume,) for volume in (0.0, 10.0, 20.0, 30.0, 40.0)],
        "avg_monthly_volume double",
    )
    expected = [(0, cleaning.TIERS[0]), *zip((10, 20, 30, 40), cleaning.TIERS)]
    assert_rows(
        cleaning.with_exact_tier(outlets), "avg_monthly_volume dynamic_tier", expected
    )


def test_lazy_rep_flag_requires_above_median_volume_and_at_most_two_skus(spark):
    rows = [
        ("low", 1, 1.0),
        ("lower", 1, 0.0),
        ("median", 1, 5.0),
        ("lazy", 2, 6.0),
        ("careful", 3, 9.0),
    ]
    activity = create_local_table(
        spark,
        [*rows, (None, 1, 99.0)],
        "outlet_id string, sku_count int, total_volume double",
    )
    assert_rows(
        cleaning.find_lazy_reps(activity, QualityRules()).filter("lazy_rep_flag"),
        "outlet_id",
        [("lazy",)],
    )


def test_peer_ceiling_ignores_censored_months_and_never_lowers_peak_volume(spark):
    rows = [
        ("a", "Kiosk", 10.0, 0),
        ("a", "Kiosk", 20.0, 0),
        ("b", "Kiosk", 5.0, 1),
        ("c", "Hotel", 7.0, 1),
    ]
    months = create_local_table(
        spark,
        rows,
        "outlet_id string, outlet_type string, total_volume double, is_censored int",
    )
    expected = [("a", 19, 20), ("b", 19, 19), ("c", 19, 19)]
    assert_rows(
        ceilings.estimate_peer_potential(months, 0.9),
        "outlet_id peer_ceiling maximum_monthly_liters",
        expected,
    )


def test_last_uncensored_month_is_held_out(spark):
    rows = [
        (2024, 12, 0, "train"),
        (2025, 1, 0, "validation"),
        (2025, 1, 1, "excluded"),
        (2025, 2, 1, "excluded"),
    ]
    months = create_local_table(spark, rows, "yr int, mon int, is_censored int")
    assert_rows(
        features.with_holdout_split(months), "yr mon is_censored split_name", rows
    )


def test_package_prices(spark):
    rows = [
        (0, 500.5, 90_000),
        (0, 500.0, 15_000),
        (1, 900.0, 40_000),
        (2, 11.0, 40_000),
        (3, 900.0, 15_000),
    ]
    outlets = create_local_table(spark, rows, "cooler_count int, lift double")
    assert_rows(
        outlets.withColumn("cost", allocation.package_cost("lift", BUDGET)),
        "cooler_count lift cost",
        rows,
    )


def test_greedy_fill_stops_at_first_package_over_budget(spark):
    rules = replace(
        BUDGET,
        budget=145_000,
        distributor_floor=15_000,
        refurbishment=Package("refurbish", 40_000),
        new_cooler=Package("cooler", 90_000, minimum=1),
    )
    # Outlets rank a to f by score-to-cost ratio. Outlet b is exactly 500 m from a, and e would fit if d were skipped.
    rows = zip(
        "abcdef",
        (15, 15, 15, 40, 15, 90),
        (90.0, 75.0, 60.0, 120.0, 30.0, 90.0),
        (0, 500, 1000, 2e3, 3e3, 4e3),
    )
    scored = create_local_table(
        spark, rows, "outlet_id string, thousands int, strategic_score double, x double"
    ).selectExpr(
        "*",
        "0D AS y",
        "1000 * thousands AS investment_cost",
        "'D' AS distributor_id",
        "true AS is_candidate",
    )
    pairs = allocation.find_conflict_pairs(scored, rules)
    assert_rows(
        pairs, "outlet_a outlet_b distance_m", [("a", "b", 500), ("b", "c", 500)]
    )
    plan = allocation.greedy_plan(
        scored, allocation.thin_candidates(build_exact_estimates(scored), rules), rules
    )
    assert_rows(
        plan,
        "outlet_id funded_by",
        zip("abcdef", ("floor", "none", "fill", "none", "none", "floor")),
    )
    # In the fractional knapsack relaxation, the budget covers a to e and half of f.
    bound = allocation.compute_score_bound(build_exact_estimates(scored), plan, rules)
    assert_rows(bound, "upper_bound plan_spend plan_score", [(420, 120_000, 240)])
    expected_audit = [
        ("budget", 120_000),
        ("spacing", 0),
        ("D", 120_000),
        ("package_90000", 1),
    ]
    assert_rows(
        allocation.audit_plan(plan, rules).filter("is_met"),
        "rule_name actual",
        expected_audit,
    )


def test_spend_reports_for_small_plan(spark):
    rows = [("a", "W1", 15_000, 30.0, 1), ("b", "W1", 15_000, 90.0, 0)]
    rows += [("c", "W2", 90_000, 120.0, 0), ("d", "W2", 0, 8.0, 1)]
    schema = "outlet_id string, distributor_id string, trade_spend int, volume_lift double, is_isolated_goldmine int"
    plan = create_local_table(spark, rows, schema).selectExpr(
        "*",
        "'West' AS province",
        "trade_spend AS investment_cost",
        "true AS is_candidate",
        "2 * volume_lift AS maximum_monthly_liters",
    )
    kpis = reports.compute_kpis(plan, BUDGET).filter("province = 'West'")
    columns = "distributor_id outlets funded_outlets lift_per_1000 monthly_revenue payback_months"
    assert_rows(
        kpis,
        columns,
        [
            ("W1", 2, 2, 4, 30e3, 1),
            ("W2", 2, 1, 4 / 3, 30e3, 3),
            ("All", 4, 3, 2, 60e3, 2),
        ],
    )
    expected_shares = [("W1", 1, 0.25), ("W2", 0, 0.75)]
    assert_rows(
        reports.summarise_by_distributor(plan),
        "distributor_id goldmines spend_share",
        expected_shares,
    )
    expected_packages = [
        (15_000, 2, 4, 90_000),
        (40_000, 0, None, 90_000),
        (90_000, 1, 4 / 3, 0),
    ]
    assert_rows(
        reports.summarise_by_package(plan, BUDGET),
        "package_cost funded_outlets lift_per_1000 spend_remaining",
        expected_packages,
    )
    expected_by_status = [("Funded", 80, 120, 180, 210), ("Unfunded", 8, 16, 16, 16)]
    columns = "status mean_lift q25_potential median_potential q75_potential"
    assert_rows(reports.compare_funded_to_unfunded(plan), columns, expected_by_status)
    assert_rows(
        reports.compute_goldmine_mix(plan),
        "funded_outlets funded_pct",
        [(1, 100 / 3), (2, 200 / 3)],
    )
    assert_rows(
        reports.build_spot_check_list(plan, 1),
        "package_cost outlet_id",
        [(15_000, "a"), (90_000, "c")],
    )


def test_cv_histogram_separates_candidate_thresholds_despite_outliers(spark):
    rows = [
        (cv, 1.0) for cv in (-15.1, 0.0, 0.15, 0.25, 0.25, 0.29, 0.35, 1.0, 6.0)
    ] + [(0.5, 0.0)]
    histogram = diagnostics.compute_cv_histogram(
        create_local_table(spark, rows, "volume_cv double, total_volume double")
    )
    expected = [
        (None, 0, 1),
        (0, 0.01, 1),
        (0.15, 0.16, 1),
        (0.25, 0.26, 2),
        (0.29, 0.3, 1),
        (0.35, 0.36, 1),
    ]
    assert_rows(
        histogram.filter("panel_rows > 0"),
        "lower_edge upper_edge panel_rows",
        [*expected, (1, None, 2)],
    )


def test_plateaus_span_year_boundary_and_end_at_missing_month(spark):
    volumes = {
        10: 5,
        11: 5,
        12: 5,
        14: 5,
        15: 5,
        16: 8,
        17: 8,
        18: 8,
        19: 8,
        20: 0,
        21: 0,
        22: 0,
    }
    sales = create_sales_df(
        spark,
        [
            *(("a", *month) for month in volumes.items()),
            ("a", 11, 2, "T"),
            ("a", 11, -2, "U"),
        ],
    )
    columns = "start_yr start_mon end_yr end_mon months plateau_volume is_at_peak"
    expected = [(2024, 11, 2025, 1, 3, 5, False), (2025, 5, 2025, 8, 4, 8, True)]
    assert_rows(diagnostics.find_volume_plateaus(sales, 3), columns, expected)
    assert_rows(
        diagnostics.find_volume_plateaus(sales, 2),
        columns,
        [*expected, (2025, 3, 2025, 4, 2, 5, False)],
    )


def test_outlier_z_score_must_exceed_threshold(spark):
    # Fifteen sales of 1 and a return of 15 have mean 0 and standard deviation 4.
    rows = [
        ("a", 0, -15),
        *(("a", month, 1) for month in range(15)),
        ("a", 0, 900, "T"),
        *[("b", 0, 0.1)] * 30,
    ]
    sales = create_sales_df(spark, rows)
    columns = "volume_liters group_lines mean_volume std_volume z_score"
    assert_rows(
        diagnostics.find_volume_outliers(sales, 3.5), columns, [(-15, 16, 0, 4, -3.75)]
    )
    assert diagnostics.find_volume_outliers(sales, 3.76).isEmpty()


def test_profiles_string_and_numeric_columns(spark):
    rows = zip(
        ["b", "b", "B", "B", "nan", " \t", "", None],
        [0.0, -0.0, 0.0, 7.0, nan, inf, -inf, None],
    )
    df = create_local_table(spark, rows, "name string, amount double").withColumn(
        "void", F.lit(None).cast("string")
    )
    columns = "column_name row_count missing_values distinct_values top_count top_text blank_values min_value max_value"
    expected = [
        ("name", 8, 1, 5, 2, "B", 2, None, None),
        ("amount", 8, 4, 2, 3, None, None, 0, 7),
        ("void", 8, 8, 0, 0, None, 0, None, None),
    ]
    assert_rows(profile_columns(df, value_counts(df)), columns, expected)


def test_raw_profile_writes_counts_for_every_categorical_value(spark, awkward):
    profile = (
        data_audits.raw_data_profile(spark, awkward)
        .filter("column_name = 'outlet_size'")
        .first()
    )
    size_counts = awkward.lake.read("audits/raw_value_counts").filter(
        "column_name = 'outlet_size'"
    )
    assert_rows(
        size_counts,
        "text row_count",
        awkward.raw("outlet_master").groupBy("outlet_size").count().collect(),
    )
    assert profile.distinct_values == size_counts.dropna().count()
