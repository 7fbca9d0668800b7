import numpy as np
import pytest
from pyspark.sql import functions as F

from headroom.operators import ranking
from headroom.operators.quantiles import (
    SMALL_INPUT_BYTES,
    grouped_quantiles,
    compute_quantiles,
)
from headroom.operators.statistics import compute_histogram, estimate_kernel_density
from headroom.sources.storage import create_local_table
from tests.support import assert_matches_exact_kde

QUANTILE_LEVELS = {"lowest": 0.0, "q25": 0.25, "q50": 0.5, "q90": 0.9, "highest": 1.0}


@pytest.mark.parametrize(
    "small_input_bytes", [SMALL_INPUT_BYTES, 0], ids=["gathered", "cornered"]
)
def test_quantiles_are_exact(spark, small_input_bytes):
    rng = np.random.default_rng(3)
    groups = {
        "smooth": rng.lognormal(3, 2, 5001).tolist(),
        "tied": [0.0] * 3000 + rng.integers(-3, 4, 1000).astype(float).tolist(),
        "huddled": [-1e12, 1e12, *(1 + rng.random(500) * 1e-3).tolist()],
        "single": [7.5],
        None: [1.0, 2.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("unknown", None)]
    df = create_local_table(spark, rows, "name string, value double")
    count_expr = F.count("value").alias("size")
    result_df = grouped_quantiles(
        df,
        ["name"],
        "value",
        QUANTILE_LEVELS,
        count_expr,
        small_input_bytes=small_input_bytes,
    )
    actual = {name: stats for name, *stats in result_df.collect()}
    assert actual.pop("unknown") == [0, *[None] * len(QUANTILE_LEVELS)]
    assert actual == {
        name: pytest.approx(
            [len(values), *np.quantile(values, list(QUANTILE_LEVELS.values()))],
            rel=1e-13,
        )
        for name, values in groups.items()
    }


def test_quantiles_of_empty_input_are_none(spark):
    assert compute_quantiles(spark.range(0), "id", [0.1, 0.9]) == [None, None]


def test_running_total_spans_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        df = spark.range(2000).selectExpr(
            "id", "IF(id < 1500, 0, id % 7) AS lead", "id % 5 AS weight"
        )
        totals = ranking.with_running_total(
            df, "total", F.col("weight"), [F.desc("lead"), "id"]
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ordered = sorted(totals, key=lambda row: (-row.lead, row.id))
    assert [row.total for row in ordered] == np.cumsum(
        [row.weight for row in ordered]
    ).tolist()


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_group(spark, count):
    df = spark.range(4000).selectExpr("id", "id % 2 AS parity")
    top_df = ranking.top_n_per_group(df, ["parity"], ["id"], count)
    assert sorted(top_df.select("id", "position").collect()) == [
        (id_, id_ // 2 + 1) for id_ in range(2 * count)
    ]


def test_sample_is_uniform_and_ignores_row_order(spark):
    df = spark.range(20_000)
    sampled_ids = {
        row.id for row in ranking.sample_rows(df, "id", 2000, seed=42).collect()
    }
    assert sampled_ids == {
        row.id
        for row in ranking.sample_rows(df.repartition(5), "id", 2000, seed=42).collect()
    }
    assert sampled_ids != {
        row.id for row in ranking.sample_rows(df, "id", 2000, seed=43).collect()
    }
    assert np.bincount(np.array(list(sampled_ids)) // 5000) == pytest.approx(
        [500] * 4, abs=75
    )


@pytest.mark.parametrize("values", [[step / 10 for step in range(101)], [3.0, 3.0]])
def test_histogram_matches_numpy(spark, values):
    bins = sorted(
        compute_histogram(
            create_local_table(spark, zip(values), "v double"), "v", 50
        ).collect()
    )
    counts, edges = np.histogram(values, 50)
    assert [(row.lower_edge, row.value_count) for row in bins] == list(
        zip(edges, counts)
    )


def test_kernel_density_approximates_exact_kde(spark):
    rng = np.random.default_rng(4)
    series = {
        "outlier": [*rng.normal(size=20_000).tolist(), 1e5],
        "pair": [0.0, 1.0],
        "flat": [2.0, 2.0, None],
    }
    rows = [(name, value) for name, values in series.items() for value in values]
    df = create_local_table(spark, rows, "name string, v double")
    curves = sorted(estimate_kernel_density(df, "name", "v").collect())
    assert len(curves) == 400
    assert_matches_exact_kde(curves[:200], series["outlier"])
    assert_matches_exact_kde(curves[200:], series["pair"])
