"""Train quantile regression models on uncensored months and forecast demand for a target month."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom.config import BoostingParams
from headroom.ml.boosting import BoostedTrees, fit_boosted_trees, predictions
from headroom.ml.losses import QuantileLoss
from headroom.plans.catchment import POI_TOTAL_COLS
from headroom.plans.features import (
    CALENDAR_NUMERIC_COLS,
    FLAG_INTERACTION_COLS,
    Calendar,
    get_latest_rows,
    with_flag_interactions,
    with_holdout_split,
)
from headroom.session import get_task_count
from headroom.sources.schemas import PANEL_KEY
from headroom.sources.storage import create_local_table, materialize

_FLAG_COLS = [
    "has_high_footfall_catchment",
    "has_cannibalization_risk",
    *(f"has_{group}_catchment" for group in ("youth", "leisure", "health", "athletic")),
]


def get_feature_groups(model_input: DataFrame) -> dict[str, str]:
    """Map each forecast feature to its feature group."""
    poi_count_cols = [
        name for name in model_input.columns if name.startswith("poi_count_")
    ]
    return {
        "outlet_type": "Master",
        **dict.fromkeys([*poi_count_cols, *POI_TOTAL_COLS, *_FLAG_COLS], "Spatial"),
        **dict.fromkeys(CALENDAR_NUMERIC_COLS, "Temporal"),
        **dict.fromkeys(FLAG_INTERACTION_COLS, "Interaction"),
    }


def build_target_month_features(
    model_input: DataFrame, calendar: Calendar, year: int, month: int
) -> DataFrame:
    """Build one feature row per outlet from its latest static features and the target month's calendar."""
    static_cols = [
        f"`{name}`"
        for name, group in get_feature_groups(model_input).items()
        if group in ("Master", "Spatial")
    ]
    latest = get_latest_rows(model_input)
    target_rows = latest.selectExpr(
        "outlet_id", "distributor_id", f"{year} AS yr", f"{month} AS mon", *static_cols
    )
    return with_flag_interactions(calendar.describe(target_rows))


def prediction_or_null(model: BoostedTrees | None) -> Column:
    return model.prediction() if model else F.lit(None).cast("double")


def to_percent(level: float) -> int:
    return round(100 * level)


@dataclass(frozen=True)
class Forecaster:
    """Feature rows with ``split_name`` and one model per quantile level. ``models`` is empty without training data."""

    rows: DataFrame
    levels: tuple[float, ...]
    models: dict[float, BoostedTrees]

    @classmethod
    def fit(
        cls, model_input: DataFrame, levels: tuple[float, ...], params: BoostingParams
    ) -> Forecaster:
        """Train on uncensored months, holding out the latest one for early stopping."""
        split_df = _build_holdout_split(model_input)
        train_df = split_df.filter("split_name = 'train'")
        validation_df = split_df.filter("split_name = 'validation'")
        feature_cols = list(get_feature_groups(split_df))
        losses = [QuantileLoss(level) for level in levels]
        models = fit_boosted_trees(
            train_df,
            feature_cols,
            "total_volume",
            losses,
            params,
            validation_df,
            subject="outlet_id",
        )
        return cls(split_df, levels, dict(zip(levels, models)))

    @classmethod
    def restore(cls, model_input: DataFrame, saved_models: DataFrame) -> Forecaster:
        """Load a forecaster from the output of ``stored_form`` without retraining."""
        json_by_level = dict(sorted(saved_models.select("level", "model").collect()))
        models = {
            level: BoostedTrees.from_json(model_json)
            for level, model_json in json_by_level.items()
            if model_json
        }
        return cls(_build_holdout_split(model_input), tuple(json_by_level), models)

    def stored_form(self) -> DataFrame:
        """Serialize the models to JSON, one row per quantile level."""
        model_rows = [
            (level, self.models[level].to_json() if self.models else None)
            for level in self.levels
        ]
        return create_local_table(
            self.rows.sparkSession, model_rows, "level double, model string"
        ).coalesce(1)

    @property
    def ceiling_level(self) -> float:
        """The highest quantile level, used to estimate an outlet's potential."""
        return max(self.levels)

    def prediction(self, level: float) -> Column:
        """Return the prediction column for a quantile level, or a null column if it has no model."""
        return prediction_or_null(self.models.get(level))

    def potentials(self, features: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Predict each outlet's demand quantiles and potential (the top quantile, floored at its historical maximum).

        Without trained models, all estimates fall back to the historical maximum. ``passthrough_cols`` are copied from
        ``features`` to the output.
        """
        max_volumes = self.rows.groupBy("outlet_id").agg(
            F.max("total_volume").alias("historical_max")
        )
        keys = ["outlet_id", *passthrough_cols]
        models = {
            f"p{to_percent(level)}": self.models.get(level) for level in self.levels
        }
        outlets = features.repartition(
            get_task_count(features.sparkSession), "outlet_id"
        )
        scored = predictions(outlets, keys, models) if self.models else outlets
        quantile_cols = (
            F.round(name if model else "historical_max", 2).alias(name)
            for name, model in models.items()
        )
        forecast = scored.join(max_volumes, "outlet_id").select(
            *keys, *quantile_cols, "historical_max"
        )
        potential = F.greatest("historical_max", f"p{to_percent(self.ceiling_level)}")
        return forecast.withColumn("maximum_monthly_liters", potential)

    def gain_importance(self) -> DataFrame:
        """Rank features by gain in the highest-quantile model."""
        groups = get_feature_groups(self.rows)
        gains = (
            self.models[self.ceiling_level].gains()
            if self.models
            else dict.fromkeys(groups, 0.0)
        )
        ranked = sorted(gains, key=lambda name: (-gains[name], name))
        best_interaction = next(
            name for name in ranked if groups[name] == "Interaction"
        )
        return create_local_table(
            self.rows.sparkSession,
            [
                (f, groups[f], gains[f], rank, rank <= 15, f == best_interaction)
                for rank, f in enumerate(ranked, 1)
            ],
            "feature_name string, feature_group string, gain double, gain_rank int, in_top_15 boolean, "
            "is_best_interaction boolean",
        )


def _build_holdout_split(model_input: DataFrame) -> DataFrame:
    projected = model_input.select(
        *PANEL_KEY, "total_volume", "is_censored", *get_feature_groups(model_input)
    )
    return with_holdout_split(materialize(projected))
