"""Jobs that feed the planners' dashboard. Spend comes from the market's plan, which defaults to the greedy plan."""

from __future__ import annotations

from collections.abc import Sequence
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.config import BoundingBox
from headroom.market import Market, Source, open_market
from headroom.operators.ranking import sample_rows
from headroom.plans import catchment, narratives, serving, spend_reports


def outlet_serving_mart(
    spark: SparkSession, source: Source, predictions_csv: str | None = None
) -> DataFrame:
    """Write the serving mart: one row per outlet with its latest state, coordinates, province, potential and lift.

    Potentials default to the peer ceilings unless ``predictions_csv`` is given; outlets missing from it are excluded.
    """
    market = open_market(spark, source).with_predictions(predictions_csv)
    return market.lake.write("gold/serving_mart", market.mart)


def spend_kpis(
    spark: SparkSession,
    source: Source,
    allocations_csv: str | None = None,
    provinces: Sequence[str] | None = None,
    distributors: Sequence[str] | None = None,
    funded_only: bool = False,
    predictions_csv: str | None = None,
) -> DataFrame:
    """Compute spend, lift, revenue and payback for the filtered outlets per distributor, per province and overall.

    ``allocations_csv`` overrides the market's plan, and ``predictions_csv`` overrides its potentials.
    """
    market = (
        open_market(spark, source)
        .with_predictions(predictions_csv)
        .with_allocations(allocations_csv)
    )
    outlets = spend_reports.filter_outlets(
        market.mart_with_spend, provinces, distributors, funded_only
    )
    return spend_reports.compute_kpis(outlets, market.config.spend)


def allocation_by_distributor(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise outlets, spend, lift, goldmines and spend share for each funded distributor."""
    return spend_reports.summarise_by_distributor(open_market(spark, source).plan)


def allocation_by_package(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the three marketing packages by uptake, spend and lift per thousand spent."""
    market = open_market(spark, source)
    return spend_reports.summarise_by_package(market.plan, market.config.spend)


def funded_vs_unfunded(spark: SparkSession, source: Source) -> DataFrame:
    """Compare funded and unfunded outlets by mean lift and distribution of potential."""
    return spend_reports.compare_funded_to_unfunded(open_market(spark, source).plan)


def outlying_potential_outlets(
    spark: SparkSession,
    source: Source,
    predictions_csv: str | None = None,
    allocations_csv: str | None = None,
) -> DataFrame:
    """Return every outlet in the plan, flagging potentials that are box-plot outliers in the funded or unfunded group.

    Uses the peer ceilings and the greedy plan unless ``predictions_csv`` or ``allocations_csv`` overrides them.
    """
    market = (
        open_market(spark, source)
        .with_predictions(predictions_csv)
        .with_allocations(allocations_csv)
    )
    return spend_reports.flag_potential_outliers(market.plan)


def goldmine_funding_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the split of funded outlets between isolated goldmines and urban hubs."""
    return spend_reports.compute_goldmine_mix(open_market(spark, source).plan)


def top_outlets_per_package(
    spark: SparkSession, source: Source, count: int = 5
) -> DataFrame:
    """Return the first ``count`` funded outlets per package, ordered by id, for spot checks."""
    return spend_reports.build_spot_check_list(open_market(spark, source).plan, count)


def investment_map_layers(spark: SparkSession, source: Source) -> DataFrame:
    """Assign every outlet with coordinates to the funded or background map layer."""
    market = open_market(spark, source)
    return serving.build_map_layers(market.mart_with_spend, market.config.spend)


def catchment_hotspot_map(
    spark: SparkSession, source: Source, window: BoundingBox = serving.METROPOLITAN_BBOX
) -> DataFrame:
    """Return the footfall driver count of each outlet that has sales and lies inside the bounding box."""
    market = open_market(spark, source)
    sales, coordinates, taxonomy = market.together(
        "netted_sales", "coordinates", "taxonomy"
    )
    outlets_in_bbox = serving.filter_to_bbox(coordinates, window)
    driver_counts = catchment.count_footfall_drivers(
        outlets_in_bbox, market.places, taxonomy, market.config.catchment
    )
    return serving.build_hotspots(sales, outlets_in_bbox, driver_counts)


def saturation_ecdf(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the empirical CDF and 85th percentile of competitive saturation per province."""
    return serving.compute_saturation_distribution(open_market(spark, source).mart)


def potential_gravity_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Fit the trend of outlet potential against footfall gravity, per province and network-wide."""
    return serving.fit_gravity_trend(open_market(spark, source).mart)


def outlet_scatter_sample(
    spark: SparkSession, source: Source, size: int = 2000, seed: int = 42
) -> DataFrame:
    """Return a deterministic uniform sample of outlets for a scatter plot of historical volume against potential."""
    outlets = open_market(spark, source).mart.select(
        *("outlet_id", "province", "dynamic_tier", "censoring_label"),
        *("avg_monthly_volume", "maximum_monthly_liters", "total_driver_gravity"),
    )
    return sample_rows(outlets, "outlet_id", size, seed)


def driver_percentile_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact network-wide percentiles in the eight footfall driver groups for every outlet with sales."""
    sales, catchment_features = open_market(spark, source).together(
        "netted_sales", "surroundings"
    )
    return serving.compute_footfall_percentiles(
        sales.select("outlet_id", F.lit(1).alias("weight")).distinct(),
        catchment_features,
    )


def most_distinctive_outlet(spark: SparkSession, source: Source) -> DataFrame:
    """Find the well-located outlet with the most imbalanced footfall profile, for use as a showcase.

    Outlets are weighted by their number of months in the panel.
    """
    sales, catchment_features = open_market(spark, source).together(
        "netted_sales", "surroundings"
    )
    outlets = serving.count_months_per_outlet(sales).withColumnRenamed(
        "panel_rows", "weight"
    )
    return serving.find_most_imbalanced_outlet(
        serving.compute_footfall_percentiles(outlets, catchment_features)
    )


def outlet_explanation_context(spark: SparkSession, source: Source) -> DataFrame:
    """Return the metrics and top three footfall drivers that explain each outlet's potential and funding."""
    return _build_explanation_context(open_market(spark, source)).select(
        *narratives.CONTEXT_COLS
    )


def outlet_narratives(spark: SparkSession, source: Source) -> DataFrame:
    """Generate a rule-based explanation of every outlet's potential, catchment, funding and risk."""
    return _build_narratives(open_market(spark, source)).select(
        *narratives.NARRATIVE_COLS
    )


def outlet_narratives_llm(
    spark: SparkSession,
    source: Source,
    writer_factory: narratives.WriterFactory | None = None,
) -> DataFrame:
    """Return every outlet's prompt and the explanation generated by the LLM that ``writer_factory`` connects to.

    The factory defaults to the configured ``narrative_writer``. Falls back to the rule-based text when no model is set
    or a call fails; ``narrative_source`` records which was used.
    """
    market = open_market(spark, source)
    if writer_factory is None and market.config.narrative_writer:
        writer_factory = resolve_name(market.config.narrative_writer)
    return narratives.rewrite_narratives(_build_narratives(market), writer_factory)


def _build_explanation_context(market: Market) -> DataFrame:
    return narratives.with_context(market.mart_with_spend, market.spatial_features)


def _build_narratives(market: Market) -> DataFrame:
    return narratives.with_narrative(
        _build_explanation_context(market), market.config.catchment
    )
