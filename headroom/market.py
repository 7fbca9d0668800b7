"""The tables of a single market and their dependencies, from raw data to the budget plan."""

from __future__ import annotations

import logging
import os
import uuid
from dataclasses import replace
from datetime import UTC, datetime
from functools import cached_property
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from headroom.config import Config
from headroom.operators.checks import ParentKeys, get_valid_rows
from headroom.operators.estimates import BoundedEstimates
from headroom.plans import (
    allocation,
    catchment,
    ceilings,
    cleaning,
    features,
    forecast,
    portfolio,
    scoring,
    serving,
)
from headroom.plans.quarantine import Run
from headroom.session import run_concurrently
from headroom.sources.exports import read_export_lines
from headroom.sources.schemas import (
    ALLOCATIONS_CSV_SCHEMA,
    PANEL_KEY,
    PREDICTIONS_CSV_SCHEMA,
    RAW_TABLE_SCHEMAS,
)
from headroom.sources.storage import (
    Lake,
    exists,
    create_local_table,
    materialize,
    materialize_bucketed,
    read_csv,
    new_scratch_path,
)

logger = logging.getLogger(__name__)


class LockedCachedProperty(cached_property):
    """A thread-safe cached property that is computed only once, even under concurrent access."""

    def __get__(self, market: Market | None, owner: type | None = None) -> Any:
        if market is None:
            return self
        with market.locks.setdefault(self.attrname, Lock()):
            return super().__get__(market, owner)


class Market:
    """A market's tables, each derived lazily from the raw tables and memoized on first access.

    Pass the same instance to multiple jobs to reuse the results. Tables passed as keyword arguments, such as ones read
    from the lake, override the derived ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        config: Config,
        run_id: str | None = None,
        **tables: DataFrame,
    ):
        self.spark = spark
        self.config = config
        self.lake = Lake(spark, config.lake_dir or new_scratch_path(spark))
        self.run = Run(run_id or uuid.uuid4().hex, datetime.now(UTC))
        self.locks: dict[str, Lock] = {}
        for name, table in tables.items():
            if not isinstance(getattr(Market, name, None), LockedCachedProperty):
                raise TypeError(f"A market has no table {name!r}")
            setattr(self, name, table)

    def raw_path(self, table_name: str) -> str:
        return f"{self.config.raw_dir}/{table_name}.parquet"

    def has_raw(self, table_name: str) -> bool:
        return exists(self.spark, self.raw_path(table_name))

    def raw(self, table_name: str) -> DataFrame:
        """Read a raw table with its declared schema. The POI table is optional and treated as empty if missing."""
        if table_name in self.raw_overrides:
            return self.raw_overrides[table_name]
        if table_name == "poi_raw" and not self.has_raw(table_name):
            logger.warning(
                "Going on without points of interest: %s does not exist",
                self.raw_path(table_name),
            )
            return create_local_table(self.spark, [], RAW_TABLE_SCHEMAS[table_name])
        return self.spark.read.schema(RAW_TABLE_SCHEMAS[table_name]).parquet(
            self.raw_path(table_name)
        )

    def together(self, *names: str) -> list:
        """Compute the named tables concurrently, so small stages do not leave the cluster idle."""
        return run_concurrently(
            self.spark, *(lambda name=name: getattr(self, name) for name in names)
        )

    # Bronze

    @LockedCachedProperty
    def raw_overrides(self) -> dict[str, DataFrame]:
        """Optional overrides for the stored raw tables, keyed by table name."""
        return {}

    @LockedCachedProperty
    def export_lines(self) -> DataFrame:
        exports_dir = self.config.exports_dir
        return (
            read_export_lines(self.spark, exports_dir)
            if exports_dir
            else self.raw("export_lines")
        )

    @LockedCachedProperty
    def taxonomy(self) -> catchment.Taxonomy:
        return catchment.Taxonomy.read(self.raw("poi_taxonomy"))

    # Silver

    @LockedCachedProperty
    def activity(self) -> DataFrame:
        return materialize(
            cleaning.compute_outlet_activity(self.raw("transactions_history"))
        )

    @LockedCachedProperty
    def known_outlets(self) -> ParentKeys:
        return ParentKeys.of(self.raw("outlet_master"), "outlet_master", "outlet_id")

    @LockedCachedProperty
    def checked_transactions(self) -> DataFrame:
        outlets, activity = self.together("known_outlets", "activity")
        return cleaning.clean_transactions(
            self.raw("transactions_history"), outlets, activity, self.config.quality
        )

    @LockedCachedProperty
    def lazy_reps(self) -> DataFrame:
        return cleaning.find_lazy_reps(self.activity, self.config.quality)

    @LockedCachedProperty
    def netted_sales(self) -> DataFrame:
        return materialize(get_valid_rows(self.checked_transactions))

    @LockedCachedProperty
    def sales(self) -> DataFrame:
        return cleaning.flag_lazy_reps(*self.together("netted_sales", "lazy_reps"))

    @LockedCachedProperty
    def master_volumes(self) -> DataFrame:
        return cleaning.with_average_volume(self.raw("outlet_master"), self.activity)

    @LockedCachedProperty
    def tiered_master(self) -> DataFrame:
        return cleaning.with_exact_tier(self.master_volumes)

    @LockedCachedProperty
    def checked_master(self) -> DataFrame:
        return cleaning.check_outlet_master(self.tiered_master, self.config.quality)

    @LockedCachedProperty
    def master(self) -> DataFrame:
        return materialize(get_valid_rows(self.checked_master))

    @LockedCachedProperty
    def checked_coordinates(self) -> DataFrame:
        return cleaning.check_coordinates(
            self.raw("outlet_coordinates"), self.config.quality
        )

    @LockedCachedProperty
    def coordinates(self) -> DataFrame:
        return materialize(get_valid_rows(self.checked_coordinates))

    @LockedCachedProperty
    def checked_seasonality(self) -> DataFrame:
        return cleaning.check_seasonality(
            self.raw("distributor_seasonality"), self.config.quality
        )

    @LockedCachedProperty
    def seasonality(self) -> DataFrame:
        return materialize(get_valid_rows(self.checked_seasonality))

    @LockedCachedProperty
    def checked_holidays(self) -> DataFrame:
        return cleaning.check_holidays(self.raw("holiday_list"))

    @LockedCachedProperty
    def holidays(self) -> DataFrame:
        return materialize(get_valid_rows(self.checked_holidays))

    @LockedCachedProperty
    def checked_places(self) -> DataFrame:
        return cleaning.check_places(self.raw("poi_raw"))

    @LockedCachedProperty
    def places(self) -> DataFrame:
        return get_valid_rows(self.checked_places)

    # Gold

    @LockedCachedProperty
    def surroundings(self) -> DataFrame:
        coordinates, taxonomy = self.together("coordinates", "taxonomy")
        return catchment.compute_catchment_features(
            coordinates, self.places, taxonomy, self.config.catchment
        )

    @LockedCachedProperty
    def spatial_features(self) -> DataFrame:
        return catchment.with_goldmine_flag(self.surroundings)

    @LockedCachedProperty
    def peers(self) -> DataFrame:
        return materialize(
            portfolio.assign_peer_groups(*self.together("master", "netted_sales"))
        )

    @LockedCachedProperty
    def product_ranges(self) -> DataFrame:
        return materialize(portfolio.product_ranges(self.netted_sales))

    @LockedCachedProperty
    def penetration(self) -> DataFrame:
        sales, peers, ranges = self.together("netted_sales", "peers", "product_ranges")
        return materialize(
            portfolio.compute_sku_penetration(sales, peers, ranges, self.config.demand)
        )

    @LockedCachedProperty
    def range_gaps(self) -> DataFrame:
        return portfolio.range_gaps(
            *self.together("peers", "product_ranges", "penetration")
        )

    @LockedCachedProperty
    def panel(self) -> DataFrame:
        monthly_panel = features.build_monthly_panel(
            *self.together("sales", "range_gaps"), self.config.demand
        )
        return materialize_bucketed(monthly_panel, "outlet_id")

    @LockedCachedProperty
    def profiles(self) -> DataFrame:
        return materialize_bucketed(
            features.build_outlet_profiles(self.panel, self.master), "outlet_id"
        )

    @LockedCachedProperty
    def calendar(self) -> features.Calendar:
        return features.Calendar(
            *self.together("seasonality", "holidays"), self.config.demand
        )

    @LockedCachedProperty
    def model_input(self) -> DataFrame:
        panel, spatial, calendar = self.together(
            "panel", "spatial_features", "calendar"
        )
        return features.model_input(
            panel, self.profiles, spatial, calendar, self.config.demand
        )

    # Potential

    @LockedCachedProperty
    def baseline(self) -> DataFrame:
        return ceilings.build_cluster_baseline(
            self.model_input,
            self.config.clustering,
            self.config.demand.ceiling_quantile,
        )

    @LockedCachedProperty
    def stored_models(self) -> DataFrame | None:
        """Models fitted in a previous run, if provided."""
        return None

    @LockedCachedProperty
    def forecaster(self) -> forecast.Forecaster:
        if self.stored_models is not None:
            return forecast.Forecaster.restore(self.model_input, self.stored_models)
        return forecast.Forecaster.fit(
            self.model_input,
            self.config.demand.forecast_quantiles,
            self.config.boosting,
        )

    @LockedCachedProperty
    def ceiling_forecaster(self) -> forecast.Forecaster:
        """A forecaster with the same highest-quantile model as ``forecaster``. Avoids fitting the other quantiles."""
        if "forecaster" in vars(self) or self.stored_models is not None:
            return self.forecaster
        max_quantile = max(self.config.demand.forecast_quantiles)
        return forecast.Forecaster.fit(
            self.model_input, (max_quantile,), self.config.boosting
        )

    @LockedCachedProperty
    def target_grid(self) -> DataFrame:
        demand_cfg = self.config.demand
        return forecast.build_target_month_features(
            self.model_input,
            self.calendar,
            demand_cfg.target_year,
            demand_cfg.target_month,
        )

    @LockedCachedProperty
    def outlet_history(self) -> DataFrame:
        """The subset of feature columns that ``potentials`` and ``mart`` read repeatedly, materialized for reuse."""
        return materialize(
            self.model_input.select(
                *PANEL_KEY, "total_volume", "is_censored", *serving.OUTLET_STATE_COLS
            )
        )

    @LockedCachedProperty
    def potentials(self) -> DataFrame:
        return ceilings.estimate_peer_potential(
            self.outlet_history, self.config.demand.ceiling_quantile
        )

    @LockedCachedProperty
    def mart(self) -> DataFrame:
        return materialize(
            serving.serving_mart(self.outlet_history, self.coordinates, self.potentials)
        )

    # Budget

    @LockedCachedProperty
    def priced_outlets(self) -> DataFrame:
        return allocation.price_outlets(
            self.mart, self.config.spend, self.config.catchment
        )

    @LockedCachedProperty
    def scored_candidates(self) -> DataFrame:
        return materialize(
            scoring.score_candidates(self.priced_outlets, self.config.spend)
        )

    @LockedCachedProperty
    def scores(self) -> BoundedEstimates:
        spend_cfg = self.config.spend
        if (
            self.priced_outlets.filter("is_candidate").count()
            <= spend_cfg.score_all_up_to
        ):
            return scoring.build_exact_estimates(self.scored_candidates)
        return scoring.build_lazy_estimates(self.priced_outlets, spend_cfg)

    @LockedCachedProperty
    def spaced_candidates(self) -> DataFrame:
        return allocation.thin_candidates(self.scores, self.config.spend)

    @LockedCachedProperty
    def greedy_plan(self) -> DataFrame:
        return materialize(
            allocation.greedy_plan(
                self.priced_outlets, self.spaced_candidates, self.config.spend
            )
        )

    @LockedCachedProperty
    def optimised_plan(self) -> DataFrame:
        return materialize(
            allocation.optimised_plan(
                self.priced_outlets, self.scores, self.config.spend
            )
        )

    @LockedCachedProperty
    def plan(self) -> DataFrame:
        """The plan used for reporting. Defaults to the reproducible greedy plan."""
        return self.greedy_plan

    @LockedCachedProperty
    def mart_with_spend(self) -> DataFrame:
        return serving.with_spend(self.mart, self.plan)

    def with_allocations(self, allocations_csv: str | None) -> Market:
        """Return a market that uses the allocations in the CSV file as its reporting plan."""
        if allocations_csv is None:
            return self
        allocations = read_csv(self.spark, allocations_csv, ALLOCATIONS_CSV_SCHEMA)
        overrides = {
            "plan": serving.with_spend(self.priced_outlets, allocations),
            "mart_with_spend": serving.with_spend(self.mart, allocations),
        }
        cached = {
            name: table for name, table in vars(self).items() if hasattr(Market, name)
        }
        return Market(
            self.spark,
            replace(self.config, lake_dir=self.lake.root),
            self.run.run_id,
            **(cached | overrides),
        )

    def with_predictions(self, predictions_csv: str | None) -> Market:
        """Return a market that uses forecast potentials instead of peer ceilings. Outlets not in the CSV are dropped."""
        if predictions_csv is None:
            return self
        predictions = read_csv(self.spark, predictions_csv, PREDICTIONS_CSV_SCHEMA)
        potentials = ceilings.get_potential_from_predictions(
            self.outlet_history, predictions
        )
        shared_tables = {
            name: getattr(self, name)
            for name in ("model_input", "outlet_history", "coordinates")
        }
        if "spatial_features" in vars(self):
            shared_tables["spatial_features"] = self.spatial_features
        config = replace(self.config, lake_dir=self.lake.root)
        return Market(
            self.spark, config, self.run.run_id, potentials=potentials, **shared_tables
        )


# Job input: a raw data directory, a full config, or a Market shared with other jobs.
Source = str | os.PathLike | Config | Market


def open_market(spark: SparkSession, source: Source) -> Market:
    if isinstance(source, Market):
        return source
    return Market(
        spark,
        source if isinstance(source, Config) else Config(raw_dir=os.fspath(source)),
    )
