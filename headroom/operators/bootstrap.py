"""Confidence bands for linear regressions, using a single-pass Poisson bootstrap.

When sampling n of n rows with replacement, the per-row counts are approximately independent and Poisson with mean 1.
Resamples are therefore never materialized: each row derives its weight in every resample from a hash of its key, and
tasks accumulate five weighted sums per resample. The weights are deterministic across partitionings and retries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.sources.storage import create_local_table

_BAND_SCHEMA = (
    "feature_name string, grid_index int, rows_used bigint, feature_value double, fitted double, band_low double, "
    "band_high double"
)
_WEIGHTS_PER_CHUNK = 1 << 17


def bootstrap_regression_bands(
    table: DataFrame,
    key_cols: Sequence[str],
    target: str,
    features: Sequence[str],
    *,
    confidence: float = 0.95,
    resamples: int = 1000,
    points: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Return the least-squares fit of ``target`` on each feature, with its confidence band, on an evenly spaced grid.

    ``key_cols`` must uniquely identify rows, and ``table`` should be materialized. Each fit uses the rows where both
    feature and target are non-null. Constant features yield no rows, and resamples with a constant feature are ignored.
    """
    stats_exprs = (
        f"(regr_count({target}, {x}) AS rows, min(double({x})) FILTER (WHERE {target} IS NOT NULL) AS low, "
        f"max(double({x})) FILTER (WHERE {target} IS NOT NULL) AS high, regr_avgx({target}, {x}) AS x, "
        f"regr_avgy({target}, {x}) AS y, regr_slope({target}, {x}) AS slope)"
        for x in features
    )
    all_fits = zip(features, table.selectExpr(*stats_exprs).first())
    fits = {name: fit for name, fit in all_fits if fit.rows and fit.low < fit.high}
    if not fits:
        return create_local_table(table.sparkSession, [], _BAND_SCHEMA)
    centred = [
        F.col(name) - mean
        for x, fit in fits.items()
        for name, mean in ((x, fit.x), (target, fit.y))
    ]
    columns = [F.xxhash64(*key_cols, F.lit(seed)), *centred]
    seeded_df = table.select(
        *(column.alias(f"c{i}") for i, column in enumerate(columns))
    )
    partials_df = seeded_df.mapInArrow(
        partial(_compute_weighted_sums, len(fits), resamples),
        "cell bigint, total double",
    )
    sums = np.array(
        [
            total
            for _, total in sorted(partials_df.groupBy("cell").sum("total").collect())
        ]
    )

    def generate_band_rows() -> Iterator[tuple]:
        for (name, fit), (n, x, y, xx, xy) in zip(
            fits.items(), sums.reshape(len(fits), 5, resamples)
        ):
            grid = np.linspace(fit.low, fit.high, points)
            scaled_variance = n * xx - x * x
            valid = scaled_variance > 1e-12 * n * xx
            slopes = (n * xy - x * y)[valid] / scaled_variance[valid]
            predictions = (
                fit.y
                + y[valid] / n[valid]
                + slopes * (grid[:, None] - fit.x - x[valid] / n[valid])
            )
            bounds = np.quantile(
                predictions, [(1 - confidence) / 2, (1 + confidence) / 2], axis=1
            )
            band_points = np.column_stack(
                [grid, fit.y + fit.slope * (grid - fit.x), *bounds]
            ).tolist()
            yield from (
                (name, index, fit.rows, *point)
                for index, point in enumerate(band_points)
            )

    return create_local_table(table.sparkSession, generate_band_rows(), _BAND_SCHEMA)


def generate_poisson_weights(
    seeds: np.ndarray, resamples: int, lookup: np.ndarray
) -> np.ndarray:
    """Return (rows, resamples) weights from 16-bit draws of per-row SplitMix64 (Steele, Lea and Flood, 2014)."""
    state = (
        seeds.view(np.uint64)[:, None]
        + np.arange(-(-resamples // 4), dtype=np.uint64) * 0x9E3779B97F4A7C15
    )
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        state = (state ^ state >> shift) * factor
    return lookup.take(state.view(np.uint16)[:, :resamples])


def build_poisson_lookup() -> np.ndarray:
    """Build a lookup table that maps each 16-bit draw to a Poisson(1) weight."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return np.searchsorted(cdf, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(float)


def _compute_weighted_sums(
    lines: int, resamples: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((5 * lines, resamples))
    lookup = build_poisson_lookup()
    step = -(-_WEIGHTS_PER_CHUNK // resamples)
    for batch in batches:
        seeds, *values = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        pairs = zip(values[::2], values[1::2])
        terms = np.vstack(
            [
                np.where(np.isnan(x + y), 0, [np.ones_like(x), x, y, x * x, x * y])
                for x, y in pairs
            ]
        )
        for start in range(0, len(seeds), step):
            sums += terms[:, start : start + step] @ generate_poisson_weights(
                seeds[start : start + step], resamples, lookup
            )
    yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})
