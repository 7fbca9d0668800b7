"""Histograms, kernel density estimation, linear regression and standardisation using map-side aggregation."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom.sources.storage import create_local_table, materialize

# Replacing values with their mean in bins of 1/50 of a bandwidth changes the density by less than 0.1%.
_BINS_PER_BANDWIDTH = 50
# Ten bandwidths away, the Gaussian kernel is below 1e-21 of its peak.
_KERNEL_CUTOFF = 10


def compute_histogram(df: DataFrame, value: str, num_bins: int) -> DataFrame:
    """Return ``bin_no, lower_edge, upper_edge, value_count`` for equal-width bins over the range, including empty bins.

    The last bin includes its upper edge. A zero-width range is widened by 0.5 on each side.
    """
    low, high = df.agg(F.min(value), F.max(value)).first()
    schema = "bin_no int, lower_edge double, upper_edge double"
    if low is None:
        return create_local_table(df.sparkSession, [], f"{schema}, value_count bigint")
    if low == high:
        low, high = low - 0.5, high + 0.5
    edges = np.linspace(low, high, num_bins + 1).tolist()
    # Find the nearest edge by division, then compare against it directly so rounding error cannot change the bin.
    edge_idx = F.rint((F.col(value) - low) / (high - low) * num_bins).cast("int")
    bin_no = F.least(
        edge_idx + (F.col(value) >= F.lit(edges)[edge_idx]).cast("int"), F.lit(num_bins)
    )
    counts = df.groupBy(bin_no.alias("bin_no")).agg(F.count("*").alias("value_count"))
    bins = create_local_table(
        df.sparkSession, zip(range(1, num_bins + 1), edges, edges[1:]), schema
    )
    return bins.join(counts, "bin_no", "left").fillna({"value_count": 0})


def estimate_kernel_density(
    df: DataFrame, series_col: str, value: str, num_points: int = 200
) -> DataFrame:
    """Compute a Gaussian KDE per series, using Scott's rule, on a uniform grid extending 3 bandwidths past its range.

    Values are pre-aggregated into narrow bins, each contributing only to grid points within the kernel cutoff. Nulls
    and series with fewer than two distinct values are skipped. The number of series must be small enough to plot.
    """
    values = df.selectExpr(series_col, f"double({value}) AS v").filter("v IS NOT NULL")
    series_stats = materialize(
        values.groupBy(series_col)
        .agg(
            F.count("*").alias("value_count"),
            F.expr("stddev_samp(v) * pow(count(*), -0.2) AS bandwidth"),
            F.min("v").alias("low"),
            F.max("v").alias("high"),
        )
        .filter("low < high")
        .selectExpr(
            "*",
            "low - 3 * bandwidth AS start",
            f"(high - low + 6 * bandwidth) / {num_points - 1} AS step",
        )
    )
    bins = (
        values.join(series_stats, series_col)
        .groupBy(
            series_col, F.expr(f"floor((v - low) / bandwidth * {_BINS_PER_BANDWIDTH})")
        )
        .agg(F.count("*").alias("n"), F.avg("v").alias("v"))
    )
    first_point = (
        f"greatest(0, floor((v - {_KERNEL_CUTOFF} * bandwidth - start) / step))"
    )
    last_point = f"least({num_points - 1}, ceil((v + {_KERNEL_CUTOFF} * bandwidth - start) / step))"
    kernel_sums = (
        bins.join(series_stats, series_col)
        .withColumn(
            "point", F.expr(f"explode(sequence(int({first_point}), int({last_point})))")
        )
        .groupBy(series_col, "point")
        .agg(
            F.expr(
                "sum(n * exp(-pow((start + point * step - v) / bandwidth, 2) / 2)) AS kernel_sum"
            )
        )
    )
    grid = series_stats.withColumn(
        "point", F.expr(f"explode(sequence(0, {num_points - 1}))")
    )
    return grid.join(kernel_sums, [series_col, "point"], "left").selectExpr(
        series_col,
        "point + 1 AS grid_no",
        "value_count",
        "bandwidth",
        "start + point * step AS x",
        f"coalesce(kernel_sum, 0) / (value_count * bandwidth * {math.sqrt(2 * math.pi)!r}D) AS density",
    )


def regression_aggs(y: str, x: str) -> list[Column]:
    """Return ``correlation``, ``slope`` and ``intercept`` aggregates, each null if zero variance makes it undefined."""
    x_varies = f"min({x}) < max({x})"
    paired_y = f"IF({x} IS NULL, NULL, {y})"
    pearson = (
        f"try_divide(regr_sxy({y}, {x}), sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))"
    )
    return [
        F.expr(
            f"IF({x_varies} AND min({paired_y}) < max({paired_y}), {pearson}, NULL) AS correlation"
        ),
        F.expr(f"IF({x_varies}, regr_slope({y}, {x}), NULL) AS slope"),
        F.expr(f"IF({x_varies}, regr_intercept({y}, {x}), NULL) AS intercept"),
    ]


@dataclass(frozen=True)
class ColumnStats:
    """A column's mean, population standard deviation and range."""

    mean: float
    deviation: float
    low: float
    high: float

    def apply(self, value: Column | float) -> Column | float:
        """Return the z-score of ``value``, or 0 for a constant column."""
        return (value - self.mean) / self.deviation if self.deviation else 0.0


def compute_column_stats(
    df: DataFrame, columns: Mapping[str, Column]
) -> dict[str, ColumnStats]:
    """Compute statistics in one pass for columns that contain no nulls. Return an empty dict if ``df`` is empty."""
    long_df = df.select(
        F.posexplode(F.array(*columns.values()).cast("array<double>")).alias(
            "position", "v"
        )
    )
    agg_exprs = ("avg(v)", "IF(min(v) < max(v), stddev_pop(v), 0)", "min(v)", "max(v)")
    rows = sorted(long_df.groupBy("position").agg(*map(F.expr, agg_exprs)).collect())
    # Round off the last digits, which depend on summation order, so standardisation is reproducible across runs.
    return {
        name: ColumnStats(*(float(f"{stat:.13g}") for stat in row[1:]))
        for name, row in zip(columns, rows)
    }


def standardise(
    columns: Mapping[str, Column], column_stats: Mapping[str, ColumnStats]
) -> Column:
    """Return an array column of each row's standardised values."""
    return F.array(
        *(F.lit(stats.apply(columns[name])) for name, stats in column_stats.items())
    ).cast("array<double>")
