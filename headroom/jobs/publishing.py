"""Jobs that publish sets of dashboard views, each built from a single allocation plan for consistency."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.jobs import budget as budget_jobs
from headroom.jobs import potential
from headroom.market import Market, Source, open_market
from headroom.plans import allocation, narratives, serving, spend_reports
from headroom.session import run_concurrently
from headroom.sources.storage import Lake, exists, materialize

_EXPLANATION_COLUMNS = ["growth_pct", "lift_per_1000", "risk_class", "narrative"]


def dashboard_refresh(
    spark: SparkSession,
    source: Source,
    provinces: Sequence[str] | None = None,
    distributors: Sequence[str] | None = None,
    funded_only: bool = False,
) -> DataFrame:
    """Publish the dashboard from the model forecast and optimised plan, and return the full outlet table.

    The forecast and plan are read from the lake, or computed first if missing. The plan is also recomputed if its
    rules, outlets or potentials have changed. The outlet table and eight reports under ``dashboard/`` are overwritten.
    Filters apply only to the reports, not to the plan or the outlet table.
    """
    market = _with_learned_plan(open_market(spark, source))
    lake, rules = market.lake, market.config.spend
    report = lake.read(budget_jobs.REPORT).first()
    outlets_df = _build_narratives(market, market.mart_with_spend)
    plan_df = market.plan
    _, total_spend, total_lift = outlets_df.agg(*spend_reports.funding_aggs()).first()

    forecast_df = lake.read(potential.FORECAST).select(
        "outlet_id", "historical_max", "p90"
    )
    dashboard_df = outlets_df.join(forecast_df, "outlet_id").select(
        *(
            "outlet_id",
            "distributor_id",
            "province",
            "cooler_count",
            "avg_monthly_volume",
            "poi_total_catchment",
        ),
        *(
            "is_isolated_goldmine",
            "latitude",
            "longitude",
            "historical_max",
            "p90",
            "maximum_monthly_liters",
        ),
        *(
            "volume_lift",
            "trade_spend",
            F.lit(report.floors_met).alias("floors_met"),
            *_EXPLANATION_COLUMNS,
        ),
        F.lit(total_spend).cast("bigint").alias("plan_spend"),
        F.lit(total_lift).alias("plan_lift"),
    )
    filtered_outlets_df, filtered_plan_df = (
        spend_reports.filter_outlets(df, provinces, distributors, funded_only)
        for df in (outlets_df, plan_df)
    )
    views = {
        "outlets": dashboard_df,
        "spend_kpis": spend_reports.compute_kpis(filtered_outlets_df, rules),
        "allocation_by_package": spend_reports.summarise_by_package(
            filtered_plan_df, rules
        ),
        "allocation_by_distributor": spend_reports.summarise_by_distributor(
            filtered_plan_df
        ),
        "funded_vs_unfunded": spend_reports.compare_funded_to_unfunded(
            filtered_plan_df
        ),
        "goldmine_funding_mix": spend_reports.compute_goldmine_mix(filtered_plan_df),
        "potential_gravity_trend": serving.fit_gravity_trend(filtered_outlets_df),
        "investment_map_layers": serving.build_map_layers(filtered_outlets_df, rules),
        "outlet_narratives": filtered_outlets_df.select(*narratives.NARRATIVE_COLS),
    }
    return _publish(lake, "dashboard", views)["outlets"]


def simulate_budget_scenario(
    spark: SparkSession,
    source: Source,
    budget: int = 3_000_000,
    shock_pct: int = -10,
    predictions_csv: str | None = None,
) -> DataFrame:
    """Simulate a budget and demand shock, and return each outlet's lift, package, map layer and explanation.

    Map layers, the package comparison and narratives are written to a per-scenario folder under ``scenarios/``. The
    stored plan and its reports are unchanged. Potentials default to peer ceilings unless ``predictions_csv`` is given.
    """
    market = open_market(spark, source).with_predictions(predictions_csv)
    rules = market.config.spend
    outlets_df = _build_narratives(
        market,
        allocation.run_scenario(
            market.mart, budget, shock_pct, market.config.scenarios, rules
        ),
    )
    views = {
        "investment_map_layers": serving.build_map_layers(outlets_df, rules),
        "allocation_by_package": spend_reports.summarise_by_package(outlets_df, rules),
        "outlet_narratives": outlets_df.select(*narratives.NARRATIVE_COLS),
    }
    published_views = _publish(
        market.lake, f"scenarios/budget_{budget}_shock_{shock_pct}", views
    )
    layers_df = published_views["investment_map_layers"].select("outlet_id", "layer")
    packages_df = published_views["allocation_by_package"].selectExpr(
        "package_cost AS trade_spend",
        "package_name",
        "lift_per_1000 AS package_lift_per_1000",
    )
    enriched_df = outlets_df.join(packages_df, "trade_spend", "left").join(
        layers_df, "outlet_id", "left"
    )
    return enriched_df.selectExpr(
        *(
            "outlet_id",
            "distributor_id",
            "province",
            "latitude",
            "longitude",
            "maximum_monthly_liters",
        ),
        "volume_lift AS shocked_lift",
        *(
            "trade_spend",
            "floors_met",
            "package_name",
            "package_lift_per_1000",
            "layer",
            *_EXPLANATION_COLUMNS,
        ),
    )


def _with_learned_plan(market: Market) -> Market:
    lake, spark = market.lake, market.spark
    predictions_path = lake.csv_path(potential.PREDICTIONS)
    allocations_path = lake.csv_path(budget_jobs.ALLOCATIONS)
    if not (lake.has(potential.FORECAST) and exists(spark, predictions_path)):
        potential.forecast_outlet_potential(spark, market)
    forecast_market = market.with_predictions(predictions_path)
    (digest,) = forecast_market.priced_outlets.agg(
        spend_reports.inputs_digest(market.config.spend)
    ).first()
    plan_exists = lake.has(budget_jobs.REPORT) and exists(spark, allocations_path)
    if not (
        plan_exists
        and lake.read(budget_jobs.REPORT).first().asDict().get("inputs_digest")
        == digest
    ):
        budget_jobs.allocate_trade_spend(spark, forecast_market)
    return forecast_market.with_allocations(allocations_path)


def _build_narratives(market: Market, outlets_df: DataFrame) -> DataFrame:
    context_df = narratives.with_context(outlets_df, market.spatial_features)
    return materialize(narratives.with_narrative(context_df, market.config.catchment))


def _publish(
    lake: Lake, folder: str, views: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    write_tasks = (
        partial(lake.write, f"{folder}/{name}", view) for name, view in views.items()
    )
    return dict(zip(views, run_concurrently(lake.spark, *write_tasks)))
