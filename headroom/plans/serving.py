"""Build the dashboard's serving mart (one row per outlet) and the outlet network views derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.config import BoundingBox, BudgetRules
from headroom.operators.quantiles import grouped_quantiles
from headroom.operators.ranking import (
    compute_cumulative_distribution,
    with_percentile_rank,
)
from headroom.operators.statistics import regression_aggs
from headroom.plans.catchment import DRIVER_GROUPS
from headroom.plans.features import get_latest_rows
from headroom.sources.schemas import PANEL_KEY
from headroom.sources.storage import materialize

# Maps distributor ID prefixes to provinces.
PROVINCES = {
    "DIST_W": "Western",
    "DIST_C": "Central",
    "DIST_NW": "North-Western",
    "DIST_S": "Southern",
}
METROPOLITAN_BBOX = BoundingBox(south=6.5, north=7.3, west=79.8, east=80.2)

# These columns are constant per outlet, so its latest feature row holds their last known values.
OUTLET_STATE_COLS = [
    *("outlet_type", "dynamic_tier", "cooler_count", "avg_monthly_volume"),
    *(
        "poi_total_catchment",
        "total_driver_gravity",
        "competitive_saturation_index",
        "is_isolated_goldmine",
    ),
]


def serving_mart(
    history: DataFrame, coordinates: DataFrame, potentials: DataFrame
) -> DataFrame:
    """Return each outlet's latest attributes, coordinates, potential and lift, excluding outlets without a potential.

    The province is derived from the latest distributor, so a transferred outlet is planned under its current one.
    """
    latest = get_latest_rows(history)
    province_cases = " ".join(
        f"WHEN startswith(distributor_id, '{prefix}') THEN '{name}'"
        for prefix, name in PROVINCES.items()
    )
    return (
        latest.join(
            potentials.select("outlet_id", "maximum_monthly_liters"), "outlet_id"
        )
        .join(coordinates, "outlet_id", "left")
        .selectExpr(
            "outlet_id",
            "distributor_id",
            f"CASE {province_cases} ELSE 'Other' END AS province",
            *OUTLET_STATE_COLS,
            "IF(is_censored = 1, 'Sales-Capped', 'Uncapped') AS censoring_label",
            "latitude",
            "longitude",
            "maximum_monthly_liters",
            "greatest(maximum_monthly_liters - avg_monthly_volume, 0) AS volume_lift",
        )
    )


def with_spend(mart: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each outlet's ``trade_spend`` from a plan, using 0 if unfunded and the maximum for duplicate entries."""
    funded = (
        plan.filter("trade_spend > 0")
        .groupBy("outlet_id")
        .agg(F.max("trade_spend").alias("trade_spend"))
    )
    return mart.join(funded, "outlet_id", "left").fillna({"trade_spend": 0})


def build_map_layers(outlets: DataFrame, rules: BudgetRules) -> DataFrame:
    """Assign outlets with coordinates to map layers. Funded outlets get the radius in which no other may be funded."""
    return outlets.dropna(subset=["latitude", "longitude"]).selectExpr(
        *(
            "outlet_id",
            "latitude",
            "longitude",
            "province",
            "dynamic_tier",
            "volume_lift",
            "trade_spend",
        ),
        "IF(trade_spend > 0, 'funded', 'background') AS layer",
        f"IF(trade_spend > 0, {rules.spacing}, NULL) AS territory_radius_m",
        "IF(province = 'Western', 'dense', 'sparse') AS density_class",
    )


def filter_to_bbox(coordinates: DataFrame, bbox: BoundingBox) -> DataFrame:
    """Return the outlets strictly inside a bounding box."""
    return coordinates.filter(
        f"latitude > {bbox.south} AND latitude < {bbox.north} "
        f"AND longitude > {bbox.west} AND longitude < {bbox.east}"
    )


def build_hotspots(
    sales: DataFrame, coordinates: DataFrame, driver_counts: DataFrame
) -> DataFrame:
    """Return footfall driver and panel row counts for the outlets in ``coordinates`` that have sales."""
    outlets = coordinates.join(driver_counts, "outlet_id").join(
        count_months_per_outlet(sales), "outlet_id"
    )
    return outlets.select(
        "outlet_id", "latitude", "longitude", "poi_driver_catchment", "panel_rows"
    )


def count_months_per_outlet(sales: DataFrame) -> DataFrame:
    """Count panel rows per outlet. Imputation adds no months, so the validated sales are sufficient."""
    return (
        sales.select(*PANEL_KEY)
        .distinct()
        .groupBy("outlet_id")
        .agg(F.count("*").alias("panel_rows"))
    )


def compute_saturation_distribution(mart: DataFrame) -> DataFrame:
    """Compute the cumulative distribution and 85th percentile of nonzero saturation for each province."""
    outlets = mart.selectExpr(
        "province", "nullif(competitive_saturation_index, 0) AS saturation"
    )
    contested_pct = F.expr("100 * count(saturation) / count(*) AS contested_pct")
    province_stats = grouped_quantiles(
        outlets, ["province"], "saturation", {"p85_threshold": 0.85}, contested_pct
    )
    cdf = compute_cumulative_distribution(
        outlets.dropna(), "province", "saturation", F.lit(1)
    )
    return cdf.join(F.broadcast(province_stats), "province").selectExpr(
        "province",
        "saturation",
        "weight AS outlets",
        "cumulative_weight / group_weight AS cumulative_share",
        "p85_threshold",
        "contested_pct",
    )


def compute_footfall_percentiles(outlets: DataFrame, spatial: DataFrame) -> DataFrame:
    """Return each outlet's gravity and percentile rank per footfall driver group, weighting outlets by ``weight``."""
    stack_args = ", ".join(
        f"'{group}', coalesce(gravity_group_{group}, 0)" for group in DRIVER_GROUPS
    )
    unpivoted = outlets.join(spatial, "outlet_id", "left").selectExpr(
        "outlet_id",
        "weight",
        f"stack({len(DRIVER_GROUPS)}, {stack_args}) AS (driver_group, gravity)",
    )
    ranked = with_percentile_rank(
        materialize(unpivoted), "driver_group", "gravity", F.col("weight"), "outlet_id"
    )
    return ranked.drop("weight")


def find_most_imbalanced_outlet(percentiles: DataFrame) -> DataFrame:
    """Return the outlet whose percentiles have the highest standard deviation, among those with a mean above 50."""
    outlet_stats = percentiles.groupBy("outlet_id").agg(
        F.avg("percentile_rank").alias("mean_percentile"),
        F.stddev_pop("percentile_rank").alias("percentile_spread"),
    )
    # Round so that outlets with equal percentiles tie regardless of floating-point summation order.
    above_average = outlet_stats.filter("round(mean_percentile, 9) > 50")
    return above_average.orderBy(
        F.round("percentile_spread", 9).desc(), "outlet_id"
    ).limit(1)


def fit_gravity_trend(mart: DataFrame) -> DataFrame:
    """Fit a least-squares regression of potential on footfall gravity, per province and for ``All``."""
    aggs = [
        F.count("*").alias("outlets"),
        *regression_aggs("maximum_monthly_liters", "total_driver_gravity"),
    ]
    trends = (
        mart.groupBy("province")
        .agg(*aggs)
        .unionByName(mart.agg(*aggs), allowMissingColumns=True)
        .fillna("All")
    )
    return trends.selectExpr(
        "province",
        "outlets",
        "slope",
        "intercept",
        "correlation * correlation AS r_squared",
    )
