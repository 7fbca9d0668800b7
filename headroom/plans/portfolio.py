"""Find gaps in each outlet's product assortment and impute their volume from its peer group.

An outlet that never ordered a product which most similar outlets sell was probably never offered it, so its sales
understate its demand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.config import DemandRules
from headroom.operators.quantiles import grouped_quantiles
from headroom.operators.skew import repartition_by_key, with_join_hint, skew_safe_join
from headroom.sources.schemas import MONTH_ORDINAL_EXPR, PANEL_KEY, SALES_KEY
from headroom.sources.storage import materialize

# Placeholder distributor ID for outlets with no sales.
_NO_DISTRIBUTOR = "nan"


def assign_peer_groups(master: DataFrame, sales: DataFrame) -> DataFrame:
    """Assign each valid outlet a ``peer_group`` based on its first distributor, type and volume tier."""
    first_months = sales.groupBy("outlet_id", "distributor_id").agg(
        F.expr(f"min({MONTH_ORDINAL_EXPR}) AS since")
    )
    first_distributor_expr = F.expr(
        "min((since, distributor_id)).distributor_id AS first_distributor_id"
    )
    first_distributors = first_months.groupBy("outlet_id").agg(first_distributor_expr)
    group_cols = ["first_distributor_id", "outlet_type", "dynamic_tier"]
    outlets = master.join(first_distributors, "outlet_id", "left").fillna(
        {"first_distributor_id": _NO_DISTRIBUTOR}
    )
    return outlets.select(
        "outlet_id", *group_cols, F.concat_ws("_", *group_cols).alias("peer_group")
    )


def compute_group_sizes(peers: DataFrame) -> DataFrame:
    """Count the outlets in each peer group."""
    return peers.groupBy("peer_group").agg(F.count("*").alias("group_size"))


def with_group_size(peers: DataFrame) -> DataFrame:
    joined = skew_safe_join(
        peers,
        materialize(compute_group_sizes(peers)),
        ["peer_group"],
        spread_by="outlet_id",
    )
    return joined.select(*peers.columns, "group_size")


def compute_peer_monthly_volumes(sales: DataFrame, peers: DataFrame) -> DataFrame:
    """Sum volume by outlet, SKU and month across distributors, for outlets that have a peer group."""
    # Netted sales have few rows even for the largest outlet, so the aggregation and join can share a shuffle by outlet.
    grouped = repartition_by_key(sales, "outlet_id", sales.count()).groupBy(
        "outlet_id", "sku_id", "yr", "mon"
    )
    volumes = grouped.agg(F.sum("volume_liters").alias("volume")).join(
        with_join_hint(peers), "outlet_id"
    )
    return volumes.select("peer_group", "sku_id", "volume")


def product_ranges(sales: DataFrame) -> DataFrame:
    """Return each outlet's assortment as the distinct (outlet, SKU) pairs in ``sales``."""
    return sales.select("outlet_id", "sku_id").distinct()


def compute_sku_penetration(
    sales: DataFrame, peers: DataFrame, outlet_skus: DataFrame, rules: DemandRules
) -> DataFrame:
    """Compute penetration (share of outlets selling), the core flag and median monthly volume by peer group and SKU."""
    group_cols = ["peer_group", "sku_id"]
    peer_skus = outlet_skus.join(with_join_hint(peers), "outlet_id")
    outlet_counts = peer_skus.groupBy(*group_cols).agg(
        F.count("*").alias("shops_selling")
    )
    volumes = compute_peer_monthly_volumes(sales, peers)
    medians = grouped_quantiles(
        volumes, group_cols, "volume", {"median_monthly_volume": 0.5}
    )
    return (
        outlet_counts.join(medians, group_cols)
        .join(compute_group_sizes(peers), "peer_group")
        .selectExpr(
            *group_cols,
            "shops_selling",
            "group_size",
            "shops_selling / group_size AS penetration",
            f"shops_selling / group_size > {rules.core_penetration} AS is_core",
            "median_monthly_volume",
        )
    )


def approximate_medians(volumes: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate median monthly volume by peer group and SKU with a one-pass sketch (rank error ``1 / accuracy``)."""
    return volumes.groupBy("peer_group", "sku_id").agg(
        F.count("*").alias("outlet_months"),
        F.percentile_approx("volume", 0.5, accuracy).alias("approx_median"),
    )


def range_gaps(
    peers: DataFrame, outlet_skus: DataFrame, penetration: DataFrame
) -> DataFrame:
    """Return the core SKUs each outlet has never ordered, with its peer group's ``median_monthly_volume``."""
    core_skus = penetration.filter("is_core AND median_monthly_volume > 0")
    expected_skus = skew_safe_join(
        peers, core_skus, ["peer_group"], spread_by="outlet_id"
    )
    gaps = expected_skus.join(outlet_skus, ["outlet_id", "sku_id"], "left_anti")
    return gaps.select("outlet_id", "sku_id", "median_monthly_volume")


def impute_gaps(sales: DataFrame, gaps: DataFrame) -> DataFrame:
    """Append an imputed sales row for each assortment gap in every month in which the outlet has sales."""
    imputed = gaps.join(sales.select(*PANEL_KEY).distinct(), "outlet_id").selectExpr(
        *SALES_KEY,
        "median_monthly_volume AS volume_liters",
        "0D AS total_bill_value",
        "false AS is_return",
        "false AS lazy_rep_flag",
        "true AS is_cf_imputed",
    )
    return sales.withColumn("is_cf_imputed", F.lit(False)).unionByName(imputed)


def approximate_reach(sales: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the number of distinct outlets buying each SKU, per distributor and for ``All``, in one scan.

    One HyperLogLog sketch is built per distributor and SKU, then merged for the rollups. The standard error is about
    ``2 ** (-precision / 2)``.
    """
    sketches = sales.groupBy("distributor_id", "sku_id").agg(
        F.count("*").alias("sales_rows"),
        F.hll_sketch_agg("outlet_id", precision).alias("outlets"),
    )
    reach = materialize(
        sketches.cube("distributor_id", "sku_id")
        .agg(
            F.sum("sales_rows").alias("sales_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("outlets")).alias("approx_outlets"),
        )
        .fillna({"distributor_id": "All"})
    )
    distributor_totals = reach.filter("sku_id IS NULL").selectExpr(
        "distributor_id", "approx_outlets AS approx_base_outlets"
    )
    sku_reach = reach.filter("sku_id IS NOT NULL").join(
        distributor_totals, "distributor_id"
    )
    return sku_reach.withColumn(
        "penetration", F.expr("least(1D, approx_outlets / approx_base_outlets)")
    )
