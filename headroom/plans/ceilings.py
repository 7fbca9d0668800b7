"""Estimate latent demand at censored outlets from the volumes of comparable uncensored outlets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.config import ClusteringParams
from headroom.ml.kmeans import fit_kmeans
from headroom.ml.pca import fit_pca
from headroom.operators.quantiles import grouped_quantiles, compute_quantiles
from headroom.operators.statistics import ColumnStats, compute_column_stats, standardise
from headroom.plans.catchment import POI_TOTAL_COLS
from headroom.plans.features import FLAG_INTERACTION_COLS
from headroom.sources.schemas import PANEL_ORDER
from headroom.sources.storage import create_local_table, materialize

CLUSTER_NUMERIC_COLS = [
    *POI_TOTAL_COLS,
    *FLAG_INTERACTION_COLS,
    *(
        "number_of_weekends",
        "holiday_count",
        "has_high_footfall_catchment",
        "has_cannibalization_risk",
    ),
]
CLUSTER_CATEGORICAL_COLS = ["outlet_type", "dynamic_tier"]
BASELINE_COLS = [
    "total_volume",
    "is_censored",
    "cluster_id",
    "cluster_p90",
    "predicted_volume",
    "growth_gap",
]

_ELBOW_FEATURES = ["poi_driver_catchment", "poi_cannibal_risk", "tuition_weekend_surge"]
_UNCENSORED_VOLUME_EXPR = "IF(is_censored = 0, total_volume, NULL) AS uncapped_volume"


def compute_volume_ceilings(
    df: DataFrame, group_col: str, level: float, output_col: str
) -> DataFrame:
    """Compute a quantile of uncensored volume per group, falling back to the global quantile for groups with none.

    ``group_col`` must have low cardinality (e.g. outlet type or cluster), as the result is collected and broadcast.
    """
    volumes = df.selectExpr(group_col, _UNCENSORED_VOLUME_EXPR)
    ceilings = dict(
        grouped_quantiles(
            volumes, [group_col], "uncapped_volume", {output_col: level}
        ).collect()
    )
    if None in ceilings.values():
        (global_ceiling,) = compute_quantiles(volumes, "uncapped_volume", [level])
        ceilings = {
            key: global_ceiling if ceiling is None else ceiling
            for key, ceiling in ceilings.items()
        }
    schema = f"{group_col} {dict(volumes.dtypes)[group_col]}, {output_col} double"
    return F.broadcast(create_local_table(df.sparkSession, ceilings.items(), schema))


def estimate_peer_potential(df: DataFrame, level: float) -> DataFrame:
    """Estimate each outlet's potential without a model, as the greater of its type's ceiling and its peak month."""
    historical_max = df.groupBy("outlet_id", "outlet_type").agg(
        F.max("total_volume").alias("historical_max")
    )
    return historical_max.join(
        compute_volume_ceilings(df, "outlet_type", level, "peer_ceiling"), "outlet_type"
    ).selectExpr(
        *historical_max.columns,
        "peer_ceiling",
        "greatest(historical_max, peer_ceiling) AS maximum_monthly_liters",
    )


def get_potential_from_predictions(df: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join each outlet's peak monthly volume to the highest of its externally supplied predictions."""
    historical_max = df.groupBy("outlet_id").agg(
        F.max("total_volume").alias("historical_max")
    )
    max_prediction = F.max("maximum_monthly_liters").alias("maximum_monthly_liters")
    potentials = predictions.dropna().groupBy("outlet_id").agg(max_prediction)
    return historical_max.join(potentials, "outlet_id")


@dataclass(frozen=True)
class ClusterFeatureEncoder:
    """Encodes rows as feature vectors by one-hot encoding categorical columns and standardising every feature."""

    indicators: dict[str, tuple[str, str]]
    scales: dict[str, ColumnStats]

    @classmethod
    def fit(cls, df: DataFrame) -> ClusterFeatureEncoder:
        """Fit the encoder, dropping each category's redundant first level. Quality checks keep cardinality low."""
        levels_per_col = df.selectExpr(
            *(f"array_sort(collect_set({name}))" for name in CLUSTER_CATEGORICAL_COLS)
        ).first()
        indicators = {
            f"{name}_{level}": (name, level)
            for name, levels in zip(CLUSTER_CATEGORICAL_COLS, levels_per_col)
            for level in levels[1:]
        }
        encoder = cls(indicators, scales={})
        return replace(encoder, scales=compute_column_stats(df, encoder.coordinates()))

    def coordinates(self) -> dict[str, Column]:
        numeric_features = {
            name: F.expr(f"coalesce({name}, 0)") for name in CLUSTER_NUMERIC_COLS
        }
        return numeric_features | {
            key: (F.col(name) == level).cast("int")
            for key, (name, level) in self.indicators.items()
        }

    def point(self) -> Column:
        return standardise(self.coordinates(), self.scales)

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its mean, standard deviation and standardised range."""
        rows = [
            (name, s.mean, s.deviation, s.apply(s.low), s.apply(s.high))
            for name, s in self.scales.items()
        ]
        schema = "feature_name string, mean_value double, std_value double, min_scaled double, max_scaled double"
        return create_local_table(spark, rows, schema)


def build_cluster_baseline(
    model_input: DataFrame, params: ClusteringParams, level: float
) -> DataFrame:
    """Cluster outlet-months by their features and predict at least the cluster ceiling for censored months."""
    feature_cols = [*CLUSTER_NUMERIC_COLS, *CLUSTER_CATEGORICAL_COLS]
    features = materialize(
        model_input.select(*feature_cols, "total_volume", "is_censored")
    )
    # Many months have identical features, so cluster only the distinct points, weighted by row count.
    distinct_features = features.groupBy(*feature_cols).agg(
        F.count("*").alias("weight")
    )
    point = ClusterFeatureEncoder.fit(features).point()
    points = materialize(distinct_features).withColumns(
        {"point": point, "tag": F.xxhash64(*feature_cols)}
    )
    (model,) = fit_kmeans(points, [params.clusters], params)

    # Computing distances to a few centroids is much cheaper than the shuffle and sort needed to join the assignments.
    def assign_clusters(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_point", point)
            .withColumn("cluster_id", model.nearest("_point"))
            .drop("_point")
        )

    volumes = materialize(
        assign_clusters(features).select("cluster_id", "total_volume", "is_censored")
    )
    ceilings = compute_volume_ceilings(volumes, "cluster_id", level, "cluster_p90")
    with_ceilings = assign_clusters(model_input).join(ceilings, "cluster_id", "left")
    prediction_sql = (
        "IF(is_censored = 1, greatest(total_volume, cluster_p90), total_volume)"
    )
    return with_ceilings.selectExpr(
        "*",
        f"{prediction_sql} AS predicted_volume",
        f"{prediction_sql} - total_volume AS growth_gap",
    )


def compute_baseline_totals(baseline: DataFrame) -> DataFrame:
    """Sum each outlet's actual volume, predicted volume and growth gap over all months."""
    return baseline.groupBy("outlet_id").agg(
        F.expr("sum(total_volume) AS actual_volume"),
        F.expr("sum(predicted_volume) AS predicted_volume"),
        F.expr("sum(growth_gap) AS growth_gap"),
    )


def profile_clusters(baseline: DataFrame) -> DataFrame:
    """Return each cluster's size, median volume, ceiling and growth gap. Outlets count towards their latest cluster."""
    latest_clusters = baseline.groupBy("outlet_id").agg(
        F.max_by("cluster_id", F.struct(*PANEL_ORDER)).alias("cluster_id")
    )
    cluster_stats = grouped_quantiles(
        baseline.selectExpr(*BASELINE_COLS, _UNCENSORED_VOLUME_EXPR),
        ["cluster_id"],
        "uncapped_volume",
        {"median_volume": 0.5},
        F.expr("count(*) AS panel_rows"),
        F.expr("sum(is_censored) AS censored_rows"),
        F.expr("max(cluster_p90) AS cluster_p90"),
        F.expr("sum(growth_gap) AS growth_gap"),
    )
    outlet_counts = latest_clusters.groupBy("cluster_id").agg(
        F.count("*").alias("outlets")
    )
    clusters = materialize(
        cluster_stats.join(outlet_counts, "cluster_id", "left").fillna({"outlets": 0})
    )
    total_aliases = {
        "panel_rows": "network_rows",
        "censored_rows": "network_censored_rows",
        "outlets": "network_outlets",
    }
    totals = (
        clusters.agg(F.sum(count_col)).scalar().alias(alias)
        for count_col, alias in total_aliases.items()
    )
    return clusters.select(
        "cluster_id",
        *total_aliases,
        *totals,
        "median_volume",
        "cluster_p90",
        "growth_gap",
    )


def run_elbow_sweep(
    model_input: DataFrame, cluster_counts: Sequence[int], params: ClusteringParams
) -> DataFrame:
    """Cluster outlets for each k and return the within-cluster sum of squares, for choosing k by the elbow method."""
    outlets = _compute_outlet_means(model_input, _ELBOW_FEATURES)
    points = outlets.selectExpr("point", "1 AS weight", "xxhash64(outlet_id) AS tag")
    outlet_count, total_ss = outlets.selectExpr(
        "count(*)", "coalesce(sum(aggregate(point, 0D, (s, v) -> s + v * v)), 0)"
    ).first()
    models = fit_kmeans(points, cluster_counts, params)
    return create_local_table(
        model_input.sparkSession,
        [
            (k, outlet_count, total_ss, model.squared_error, model.centres.tolist())
            for k, model in zip(cluster_counts, models)
        ],
        "k int, outlets bigint, total_ss double, wcss double, centres array<array<double>>",
    )


def project_outlets(baseline: DataFrame) -> DataFrame:
    """Project each outlet onto the first two principal components and label it with its earliest month's cluster."""
    outlets = _compute_outlet_means(
        baseline,
        CLUSTER_NUMERIC_COLS,
        F.sum("total_volume").alias("total_volume_sum"),
        F.min_by("cluster_id", F.struct(*PANEL_ORDER)).alias("cluster_id"),
    )
    components = dict(
        zip(
            ("pc1", "pc2"),
            fit_pca(outlets, "point", len(CLUSTER_NUMERIC_COLS), count=2),
        )
    )
    return outlets.select(
        "outlet_id",
        *(pc.projection("point").alias(name) for name, pc in components.items()),
        *(
            F.lit(pc.variance_share).cast("double").alias(f"{name}_variance_share")
            for name, pc in components.items()
        ),
        "total_volume_sum",
        "cluster_id",
    )


def _compute_outlet_means(
    df: DataFrame, feature_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per outlet, with ``point`` holding its feature means standardised across outlets."""
    means = (F.expr(f"avg(coalesce({name}, 0)) AS {name}") for name in feature_cols)
    outlets = materialize(df.groupBy("outlet_id").agg(*means, *aggregates))
    features = {name: F.col(name) for name in feature_cols}
    return outlets.withColumn(
        "point", standardise(features, compute_column_stats(outlets, features))
    )
