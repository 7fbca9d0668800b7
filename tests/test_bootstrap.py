import numpy as np
import pytest

from headroom.jobs import evaluation
from headroom.operators.bootstrap import (
    bootstrap_regression_bands,
    build_poisson_lookup,
    generate_poisson_weights,
)
from headroom.sources.storage import create_local_table
from tests.support import assert_same_rows, collect_rows


def test_weights_are_independent_poisson_draws():
    weights = generate_poisson_weights(
        np.random.default_rng(0).integers(-(2**63), 2**63, 20_000),
        50,
        build_poisson_lookup(),
    )
    frequencies = np.bincount(weights.astype(int).ravel()) / weights.size
    assert frequencies[:4] == pytest.approx(1 / np.e / np.array([1, 1, 2, 6]), abs=2e-3)
    assert np.cov(weights.T) == pytest.approx(np.eye(50), abs=0.05)


def test_bands_match_row_resampling_bootstrap(spark, sample):
    bands = (
        evaluation.catchment_trend_bands(spark, sample)
        .toPandas()
        .sort_values("grid_index")
    )
    rng = np.random.default_rng(0)
    assert set(bands.feature_name) == {"poi_driver_catchment", "poi_cannibal_risk"}
    for feature, band in bands.groupby("feature_name"):
        x, y = (
            sample.model_input.select(feature, "total_volume")
            .dropna()
            .toPandas()
            .to_numpy(float)
            .T
        )
        grid = np.linspace(x.min(), x.max(), 100)
        resamples = (rng.integers(0, len(x), len(x)) for _ in range(2_000))
        low, high = np.quantile(
            [fitted(x[indices], y[indices], grid) for indices in resamples],
            [0.025, 0.975],
            axis=0,
        )
        assert set(band.rows_used) == {
            len(x)
        } and band.feature_value.to_numpy() == pytest.approx(grid)
        assert band.fitted_volume.to_numpy() == pytest.approx(
            np.polyval(np.polyfit(x, y, 1), grid)
        )
        assert (
            np.maximum(abs(band.band_low - low), abs(band.band_high - high))
            < 0.1 * (high - low)
        ).all()


def fitted(x, y, grid):
    x_centred = x - x.mean()
    return (
        y.mean()
        + (grid - x.mean()) * (x_centred * y).sum() / (x_centred * x_centred).sum()
    )


def test_bands_do_not_depend_on_partitioning(spark):
    input_df = spark.range(3_000).selectExpr(
        "id", "id % 17 AS x", "id % 17 + sin(id) AS y"
    )
    coalesced, repartitioned = (
        bootstrap_regression_bands(df, ["id"], "y", ["x"], points=5)
        for df in (input_df.coalesce(1), input_df.repartition(7))
    )
    assert_same_rows(collect_rows(coalesced), collect_rows(repartitioned))


def test_skips_nulls_constant_features_and_degenerate_resamples(spark):
    rows = [
        (1, 1.0, 5, None, 10.0),
        (2, 3.0, 5, None, 30.0),
        (3, None, 5, None, 99.0),
        (4, 50.0, 6, None, None),
    ]
    input_df = create_local_table(
        spark, rows, "id int, x double, constant int, absent int, y double"
    )
    bands = bootstrap_regression_bands(
        input_df, ["id"], "y", ["x", "constant", "absent"], points=3
    )
    assert_same_rows(
        collect_rows(bands),
        [("x", i, 2, i + 1.0, *[10.0 * (i + 1)] * 3) for i in range(3)],
    )
