"""Tests for supply constraint signals, box-plot outliers and the backtest against hand-computed or pandas results."""

from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pytest

from headroom.config import BoostingParams
from headroom.jobs import evaluation
from headroom.market import Market
from headroom.plans import censoring
from headroom.plans.spend_reports import flag_potential_outliers
from headroom.session import run_concurrently
from headroom.sources.schemas import RAW_TABLE_SCHEMAS
from headroom.sources.storage import create_local_table


def test_purchase_gaps_span_year_boundaries_and_ignore_invalid_months(spark):
    months = [
        ("a", 2024, 10),
        ("a", 2024, 10),
        ("a", 2025, 2),
        ("a", 2025, 4),
        ("a", 2024, 13),
        ("b", 2025, 1),
    ]
    gaps_df = censoring.compute_purchase_gaps(
        create_local_table(spark, months, "outlet_id string, yr int, mon int")
    )
    assert sorted(gaps_df.collect()) == [("a", 3, 4, 3), ("b", 1, None, None)]


def test_outlet_at_peer_median_is_not_flagged(spark):
    rows = [
        ("a", "p", 0, 10.0, 9.0),
        ("b", "p", 1, 20.0, 9.0),
        ("c", "p", 2, 30.0, 1.0),
    ]
    rows += [("d", "q", 1, 1.0, 2.0), ("e", "q", 2, 5.0, 1.0), ("f", None, 0, 0.0, 0.0)]
    metrics_schema = (
        "cooler_count int, avg_monthly_volume double, total_driver_gravity double"
    )
    outlets_df = create_local_table(
        spark, rows, f"outlet_id string, peer_group string, {metrics_schema}"
    )
    actual = censoring.compare_to_peers(
        outlets_df.drop("peer_group"), outlets_df, outlets_df
    ).collect()
    assert sorted(row for row in actual if any(row[1:])) == [
        ("a", True, True),
        ("d", True, False),
    ]


def test_whiskers_end_at_most_extreme_values_within_iqr_fences(spark):
    # Unfunded outlets have Q1 = 10 and Q3 = 20, so the IQR fences are -5 and 35.
    unfunded = [-5.1, 10, 10, 12, 15, 18, 20, 35.0000005, 36]
    rows = [
        ("funded", 15_000, 1e9),
        *((str(liters), 0, float(liters)) for liters in unfunded),
    ]
    plan_df = create_local_table(
        spark, rows, "outlet_id string, trade_spend int, maximum_monthly_liters double"
    )
    actual = flag_potential_outliers(
        plan_df.selectExpr("*", "0D AS volume_lift")
    ).collect()
    assert {row[1:2] + row[3:5] for row in actual} == {
        ("Funded", 1e9, 1e9),
        ("Unfunded", 10, 35.0000005),
    }
    outliers = {
        row.outlet_id: row.outlier_side for row in actual if row.outlier_side != "none"
    }
    assert outliers == {"-5.1": "low", "36": "high"}


def test_backtest_covers_months_after_cutoff(spark, sample):
    backtest_pdf = evaluation.potential_backtest(spark, sample).toPandas()
    panel_pdf = sample.panel.toPandas()
    observed = backtest_pdf.dropna().set_index(["outlet_id", "yr", "mon"])
    assert set(backtest_pdf.groupby("outlet_id").mon.agg(frozenset)) == {
        frozenset({10, 11, 12})
    }
    assert observed.actual_volume.equals(
        panel_pdf.groupby(observed.index.names).total_volume.max()[observed.index]
    )
    assert observed.unrealised_liters.equals(
        observed[["historical_max", "p90"]].max(axis=1) - observed.actual_volume
    )

    def pinball_loss(predicted):
        return np.maximum(
            0.9 * (observed.actual_volume - predicted),
            0.1 * (predicted - observed.actual_volume),
        )

    assert 0.8 <= (observed.actual_volume <= observed.p90).mean() <= 0.98
    assert (
        pinball_loss(observed.p90).mean()
        < 0.7 * pinball_loss(panel_pdf.total_volume.quantile(0.9)).mean()
    )
    scores = (
        sample.lake.read("audits/backtest_2025_10_01")
        .where("alpha_pct = 90")
        .orderBy("mon")
        .toPandas()
    )
    assert scores.pinball_loss.tolist() == pytest.approx(
        pinball_loss(observed.p90).groupby("mon").mean().tolist()
    )


def test_uploads_after_cutoff_do_not_affect_predictions(spark, awkward):
    def run_backtest(*extra_rows):
        sales_df = awkward.raw("transactions_history")
        sales_df = sales_df.union(
            create_local_table(
                spark, extra_rows, RAW_TABLE_SCHEMAS["transactions_history"]
            )
        )
        config = replace(awkward.config, boosting=BoostingParams(max_trees=3))
        shared_tables = {
            name: getattr(awkward, name) for name in ("spatial_features", "panel")
        }
        market = Market(
            spark,
            config,
            raw_overrides={"transactions_history": sales_df},
            **shared_tables,
        )
        return sorted(
            evaluation.potential_backtest(
                spark, market, date(2030, 12, 1), months=2
            ).collect()
        )

    late_row = (
        "OUT_00002",
        2025,
        1,
        "DIST_W_01",
        "SKU_01",
        9_000.0,
        1.0,
        datetime(2030, 12, 1),
    )
    baseline, with_late_row = run_concurrently(
        spark, run_backtest, lambda: run_backtest(late_row)
    )
    assert baseline == with_late_row and {row[1:3] for row in baseline} == {
        (2030, 12),
        (2031, 1),
    }
