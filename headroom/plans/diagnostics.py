"""Data and methodology diagnostics that do not require a fitted model."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headroom.functions.scalars import finite_or_null
from headroom.operators.quantiles import grouped_quantiles
from headroom.operators.ranking import with_rank, with_share
from headroom.operators.skew import skew_safe_join
from headroom.operators.statistics import (
    compute_histogram,
    estimate_kernel_density,
    regression_aggs,
)
from headroom.plans.catchment import POI_TOTAL_COLS
from headroom.plans.cleaning import QUARTILES, TIERS
from headroom.plans.features import FLAG_INTERACTION_COLS
from headroom.sources.schemas import SALES_LINE_COLS
from headroom.sources.storage import create_local_table, materialize

_CORRELATED_FEATURES = [
    *POI_TOTAL_COLS,
    *FLAG_INTERACTION_COLS,
    *(
        "has_high_footfall_catchment",
        "has_cannibalization_risk",
        "has_youth_catchment",
        "holiday_count",
    ),
]


def profile_volumes(transactions: DataFrame) -> DataFrame:
    """Profile raw volumes per distributor: missing, negative and zero counts, plus summary statistics."""
    profile = grouped_quantiles(
        transactions.select(
            "distributor_id", finite_or_null("volume_liters").alias("volume")
        ),
        ["distributor_id"],
        "volume",
        QUARTILES,
        F.expr("count(*) AS line_count"),
        F.expr("count_if(volume IS NULL) AS missing_volumes"),
        F.expr("count_if(volume < 0) AS negative_volumes"),
        F.expr("count_if(volume = 0) AS zero_volumes"),
        F.expr("min(volume) AS min_volume"),
        F.expr("max(volume) AS max_volume"),
        F.expr("avg(volume) AS mean_volume"),
        F.expr("stddev_samp(volume) AS std_volume"),
    )
    trailing_cols = ["max_volume", "mean_volume", "std_volume"]
    return profile.select(*profile.drop(*trailing_cols).columns, *trailing_cols)


def detect_stale_master_records(checked_master: DataFrame) -> DataFrame:
    """Cross-tabulate recorded size against sales tier, flagging top-tier outlets recorded as small as stale."""
    size = F.expr("coalesce(nullif(outlet_size, ''), 'Unknown') AS outlet_size")
    counts = checked_master.groupBy(size, "dynamic_tier").agg(
        F.count("*").alias("master_rows")
    )
    return counts.withColumns(
        {
            "share_of_size": F.col("master_rows")
            / F.sum("master_rows").over(Window.partitionBy("outlet_size")),
            "is_decayed": F.expr(
                f"outlet_size = 'Small' AND dynamic_tier = '{TIERS[-1]}'"
            ),
        }
    )


def compute_log_volume_density(**series: DataFrame) -> DataFrame:
    """Estimate the kernel density of ln(1 + ``volume_liters``) for each named DataFrame."""
    log_volumes = (
        df.select(
            F.lit(name).alias("series"),
            F.log1p(finite_or_null("volume_liters")).alias("log_volume"),
        )
        for name, df in series.items()
    )
    return estimate_kernel_density(
        reduce(DataFrame.unionByName, log_volumes), "series", "log_volume"
    )


def compute_smoothing_density(sales: DataFrame, panel: DataFrame) -> DataFrame:
    """Estimate the density of ``bought`` and ``smoothed`` log monthly volume. Smoothing should dampen bulk purchases."""
    return compute_log_volume_density(
        bought=materialize(_aggregate_monthly_volume(sales)),
        smoothed=panel.selectExpr("total_volume AS volume_liters"),
    )


def compute_cv_histogram(panel: DataFrame, bins: int = 100) -> DataFrame:
    """Bin positive-volume months by coefficient of variation. A good flatline threshold lies between the modes.

    The bins span 0 to 1 regardless of outliers. Additional underflow and overflow bins each have one null edge.
    """
    edges = [None, *(step / bins for step in range(bins + 1)), None]
    all_bins = create_local_table(
        panel.sparkSession,
        [(index, *bounds) for index, bounds in enumerate(pairwise(edges))],
        "bin_no int, lower_edge double, upper_edge double",
    )
    cv_counts = panel.filter("total_volume > 0").groupBy("volume_cv").count()
    bin_no = F.size(
        F.filter(F.lit(edges[1:-1]), lambda edge: edge <= F.col("volume_cv"))
    ).alias("bin_no")
    bin_counts = cv_counts.groupBy(bin_no).agg(F.sum("count").alias("panel_rows"))
    return all_bins.join(bin_counts, "bin_no", "left").fillna({"panel_rows": 0})


def find_volume_plateaus(sales: DataFrame, min_months: int) -> DataFrame:
    """Find maximal runs of at least ``min_months`` consecutive months in which an outlet bought the same volume.

    Sales are aggregated to outlet-months first, so window partitions stay small regardless of line count.
    """
    monthly_volumes = _aggregate_monthly_volume(
        sales.filter("mon BETWEEN 1 AND 12")
    ).selectExpr(
        "outlet_id",
        "yr * 12L + mon - 1 AS month_no",
        "round(volume_liters, 6) AS plateau_volume",
    )
    outlet_window = Window.partitionBy("outlet_id")
    # Gaps and islands: month_no minus row number is constant across consecutive months with the same volume.
    run_id = F.col("month_no") - F.row_number().over(
        outlet_window.orderBy("plateau_volume", "month_no")
    )
    is_at_peak = F.col("plateau_volume") == F.max("plateau_volume").over(outlet_window)
    with_run_ids = monthly_volumes.withColumns(
        {"run": run_id, "is_at_peak": is_at_peak}
    ).filter("plateau_volume > 0")
    runs = with_run_ids.groupBy("outlet_id", "plateau_volume", "is_at_peak", "run").agg(
        F.min("month_no").alias("start"),
        F.max("month_no").alias("end"),
        F.expr("int(count(*)) AS months"),
    )
    return runs.filter(F.col("months") >= min_months).selectExpr(
        "outlet_id",
        "int(floor(`start` / 12)) AS start_yr",
        "int(pmod(`start`, 12) + 1) AS start_mon",
        "int(floor(`end` / 12)) AS end_yr",
        "int(pmod(`end`, 12) + 1) AS end_mon",
        *("months", "plateau_volume", "is_at_peak"),
    )


def find_volume_outliers(lines: DataFrame, threshold: float) -> DataFrame:
    """Filter materialized sales lines to those whose absolute z-score per outlet and SKU exceeds ``threshold``."""
    group_cols = ["outlet_id", "sku_id"]
    group_stats = lines.groupBy(*group_cols).agg(
        F.count("*").alias("group_lines"),
        F.avg("volume_liters").alias("mean_volume"),
        F.stddev_samp("volume_liters").alias("std_volume"),
        F.min("volume_liters").alias("least"),
        F.max("volume_liters").alias("most"),
    )

    def is_outlier(volume_col: str) -> Column:
        return (
            F.abs(F.try_divide(F.col(volume_col) - F.col("mean_volume"), "std_volume"))
            > threshold
        )

    # Only the few groups that have an outlier are joined back to their lines.
    outlier_groups = group_stats.filter(
        (F.col("least") < F.col("most")) & (is_outlier("least") | is_outlier("most"))
    )
    candidates = skew_safe_join(
        lines,
        materialize(outlier_groups),
        group_cols,
        spread_by=", ".join(SALES_LINE_COLS),
    )
    z_score_sql = "(volume_liters - mean_volume) / std_volume AS z_score"
    return candidates.filter(is_outlier("volume_liters")).selectExpr(
        *SALES_LINE_COLS, "group_lines", "mean_volume", "std_volume", z_score_sql
    )


def compute_stddev_histogram(
    sales: DataFrame, bins: int = 50, max_stddev: float = 500.0
) -> DataFrame:
    """Bin outlets by volume standard deviation, for values below ``max_stddev``. A peak near 0 indicates quotas."""
    stddevs = sales.groupBy("outlet_id").agg(
        F.expr("coalesce(stddev_samp(volume_liters), 0) AS spread")
    )
    histogram = compute_histogram(
        materialize(stddevs.filter(F.col("spread") < max_stddev)), "spread", bins
    )
    return histogram.withColumnRenamed("value_count", "outlets")


def measure_smoothing_effect(sales: DataFrame, panel: DataFrame) -> DataFrame:
    """Compare the mean per-outlet standard deviation of monthly volume before and after smoothing."""
    before = (
        _aggregate_monthly_volume(sales)
        .groupBy("outlet_id")
        .agg(F.stddev_samp("volume_liters").alias("before"))
    )
    after = panel.groupBy("outlet_id").agg(F.stddev_samp("total_volume").alias("after"))
    return before.unionByName(after, allowMissingColumns=True).selectExpr(
        "count(before) AS raw_outlets",
        "avg(before) AS raw_mean_std",
        "count(after) AS smoothed_outlets",
        "avg(after) AS smoothed_mean_std",
    )


def measure_flatline_sensitivity(
    panel: DataFrame, thresholds_pct: Sequence[int]
) -> DataFrame:
    """Count the positive-volume months and outlets classed as flat at each coefficient of variation threshold."""
    outlets = (
        panel.filter("total_volume > 0")
        .groupBy("outlet_id", "volume_cv")
        .agg(F.count("*").alias("months"))
    )
    count_exprs = (
        f"({threshold} AS threshold_pct, coalesce(sum(months), 0) AS positive_rows, "
        f"coalesce(sum(months) FILTER (WHERE volume_cv < {threshold} / 100), 0) AS flatlined_rows, "
        f"count_if(volume_cv < {threshold} / 100) AS flatlined_outlets)"
        for threshold in thresholds_pct
    )
    return outlets.selectExpr(f"inline(array({', '.join(count_exprs)}))")


def measure_censoring_bias(model_input: DataFrame) -> DataFrame:
    """Compare censored and uncensored months. If they differ widely, a model of one generalises poorly to the other."""
    mean_cols = {
        "mean_cv": "volume_cv",
        "mean_driver_catchment": "poi_driver_catchment",
        "mean_cannibal_risk": "poi_cannibal_risk",
    }
    group_stats = model_input.groupBy("is_censored").agg(
        F.count("*").alias("panel_rows"),
        F.count_distinct("outlet_id").alias("outlets"),
        *(F.avg(column).alias(name) for name, column in mean_cols.items()),
    )
    comparison = with_share(group_stats, "row_pct", "panel_rows", scale=100)
    return comparison.select(
        "is_censored", "panel_rows", "row_pct", "outlets", *mean_cols
    )


def compute_feature_correlations(model_input: DataFrame) -> DataFrame:
    """Compute each feature's correlation and linear fit with monthly volume, over the rows where it is not null."""
    features = materialize(
        model_input.select("total_volume", "dynamic_tier", *_CORRELATED_FEATURES)
    )
    tiers = features.selectExpr("array_sort(collect_set(dynamic_tier))").scalar()
    feature_cols = [*_CORRELATED_FEATURES, "dynamic_tier_code"]
    regressions = (
        features.withColumn(
            "dynamic_tier_code", F.array_position(tiers, F.col("dynamic_tier")) - 1
        )
        .unpivot("total_volume", feature_cols, "feature_name", "value")
        .groupBy("feature_name")
        .agg(
            F.count("value").alias("rows_used"),
            *regression_aggs("total_volume", "value"),
        )
    )
    feature_names = create_local_table(
        features.sparkSession, [[name] for name in feature_cols], "feature_name string"
    )
    return feature_names.join(regressions, "feature_name", "left").fillna(
        {"rows_used": 0}
    )


def compute_growth_gaps(potentials: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Rank outlets by ascending peak monthly volume and compute how far their potential exceeds that peak."""
    ranked = with_rank(
        potentials, "size_rank", [F.round("historical_max", 6), "outlet_id"]
    )
    gap_sql = "greatest(maximum_monthly_liters - historical_max, 0)"
    return ranked.join(coordinates, "outlet_id", "left").selectExpr(
        "outlet_id",
        "size_rank",
        "historical_max",
        "maximum_monthly_liters",
        f"{gap_sql} AS growth_gap",
        f"{gap_sql} > 1e-6 AS has_gap",
        "latitude",
        "longitude",
    )


def compute_network_growth(panel: DataFrame, potentials: DataFrame) -> DataFrame:
    """Compare the network's total potential with its average and peak monthly volume, as a sanity check."""
    monthly_volumes = panel.groupBy("yr", "mon").agg(
        F.sum("total_volume").alias("volume")
    )
    totals = monthly_volumes.unionByName(
        potentials, allowMissingColumns=True
    ).selectExpr(
        "count(volume) AS months",
        "avg(volume) AS avg_monthly_total",
        "max(volume) AS max_monthly_total",
        "sum(maximum_monthly_liters) AS potential_total",
    )
    growth_sql = "try_divide(100 * (potential_total - max_monthly_total), max_monthly_total) AS growth_pct"
    return totals.selectExpr("*", growth_sql)


def _aggregate_monthly_volume(sales: DataFrame) -> DataFrame:
    return sales.groupBy("outlet_id", "yr", "mon").agg(
        F.sum("volume_liters").alias("volume_liters")
    )
