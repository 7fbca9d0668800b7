"""Censoring indicators: evidence that an outlet's sales are limited by supply rather than demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headroom.config import DemandRules
from headroom.operators.quantiles import grouped_quantiles
from headroom.operators.skew import skew_safe_join
from headroom.plans.catchment import median_positive_gravity
from headroom.session import run_concurrently
from headroom.sources.storage import materialize

_COUNT_COLS = ["active_months", "gap_months", "longest_gap", "plateau_months"]
_FLAG_COLS = ["is_flat", "has_few_coolers", "is_under_potential"]


def compute_purchase_gaps(sales: DataFrame) -> DataFrame:
    """Compute ``active_months``, ``gap_months`` and ``longest_gap`` between each outlet's first and last purchase.

    Sales are deduplicated to outlet-months first, so window partitions stay small regardless of line count.
    """
    months = (
        sales.filter("mon BETWEEN 1 AND 12")
        .selectExpr("outlet_id", "yr * 12L + mon AS month_no")
        .distinct()
    )
    gap = (
        F.col("month_no")
        - F.lag("month_no").over(Window.partitionBy("outlet_id").orderBy("month_no"))
        - 1
    )
    agg_exprs = (
        "count(*) AS active_months",
        "sum(gap) AS gap_months",
        "max(gap) AS longest_gap",
    )
    return (
        months.withColumn("gap", gap).groupBy("outlet_id").agg(*map(F.expr, agg_exprs))
    )


def compare_to_peers(
    mart: DataFrame, peers: DataFrame, spatial: DataFrame
) -> DataFrame:
    """Flag outlets below their peer group's median cooler count, and those below its median volume despite high footfall."""
    outlets = materialize(
        mart.join(peers.select("outlet_id", "peer_group"), "outlet_id").dropna(
            subset="peer_group"
        )
    )

    def compute_peer_median(value_col: str) -> DataFrame:
        return materialize(
            grouped_quantiles(
                outlets, ["peer_group"], value_col, {f"usual_{value_col}": 0.5}
            )
        )

    cooler_medians, volume_medians, median_gravity = run_concurrently(
        mart.sparkSession,
        lambda: compute_peer_median("cooler_count"),
        lambda: compute_peer_median("avg_monthly_volume"),
        lambda: median_positive_gravity(spatial),
    )
    has_high_footfall = F.col("total_driver_gravity") > F.lit(median_gravity)
    return skew_safe_join(
        outlets,
        cooler_medians.join(volume_medians, "peer_group"),
        ["peer_group"],
        "outlet_id",
    ).select(
        "outlet_id",
        F.expr("cooler_count < usual_cooler_count AS has_few_coolers"),
        (
            F.expr("avg_monthly_volume < usual_avg_monthly_volume") & has_high_footfall
        ).alias("is_under_potential"),
    )


def indicators(
    mart: DataFrame,
    panel: DataFrame,
    gaps: DataFrame,
    plateaus: DataFrame,
    peer_flags: DataFrame,
    rules: DemandRules,
) -> DataFrame:
    """Join all censoring indicators for every outlet in the mart. Missing values default to 0 or false."""
    flatline_flags = panel.groupBy("outlet_id").agg(
        (F.max("volume_cv") < rules.flatline_cv).alias("is_flat")
    )
    plateau_months = plateaus.groupBy("outlet_id").agg(
        F.sum("months").alias("plateau_months")
    )
    outlets = mart.select("outlet_id")
    for indicator_df in (gaps, plateau_months, flatline_flags, peer_flags):
        outlets = outlets.join(indicator_df, "outlet_id", "left")
    return (
        outlets.fillna(0, _COUNT_COLS)
        .fillna(False, _FLAG_COLS)
        .select("outlet_id", *_COUNT_COLS, *_FLAG_COLS)
    )
