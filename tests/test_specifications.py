"""Test that every job with an exact result matches its SQL specification on realistic, edge-case and empty tables."""

from functools import partial

import pytest

from headroom.jobs import sql
from headroom.operators.quantiles import grouped_quantiles
from headroom.session import run_concurrently
from tests.support import JOBS, assert_matches_sql_spec

EXACT_JOB_NAMES = sorted(JOBS.keys() & sql.definitions().keys())


@pytest.mark.parametrize("name", EXACT_JOB_NAMES)
def test_job_matches_sql_spec(spark, sample, awkward, empty, name):
    def check_job(market):
        assert_matches_sql_spec(JOBS[name](spark, market), name, market.config.raw_dir)

    run_concurrently(
        spark,
        partial(check_job, sample),
        partial(check_job, awkward),
        partial(check_job, empty),
    )


def test_serving_mart_matches_sql_spec_on_large_input_code_paths(
    spark, awkward_dir, monkeypatch, no_broadcasts
):
    monkeypatch.setitem(grouped_quantiles.__kwdefaults__, "small_input_bytes", 0)
    assert_matches_sql_spec(
        JOBS["outlet_serving_mart"](spark, awkward_dir),
        "outlet_serving_mart",
        awkward_dir,
    )


@pytest.mark.parametrize("name", sorted(JOBS.keys() - set(EXACT_JOB_NAMES)))
def test_jobs_without_sql_spec_handle_empty_tables(spark, empty, name):
    expected_row_counts = {
        "alpha_sensitivity": 3,
        "cluster_elbow_sweep": 7,
        "feature_gain_importance": 54,
        "permutation_importance": 54,
        "quantile_holdout_scores": 3,
        "raw_data_profile": 26,
        "scenario_kpi_deltas": 171,
        "scenario_selection_deltas": 171,
    }
    assert len(JOBS[name](spark, empty).collect()) == expected_row_counts.get(name, 0)
