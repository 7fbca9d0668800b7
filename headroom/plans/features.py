"""Build the monthly feature table used by all models and flag likely supply-constrained (censored) months."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headroom.config import DemandRules
from headroom.functions.scalars import coefficient_of_variation, count_weekend_days
from headroom.operators.ranking import top_n_per_group
from headroom.operators.skew import with_join_hint
from headroom.plans.catchment import (
    CATCHMENT_FLAG_COLS,
    POI_TOTAL_COLS,
    SPATIAL_SUMMARY_COLS,
)
from headroom.session import get_task_count
from headroom.sources.schemas import MONTH_ORDINAL_EXPR, PANEL_KEY, PANEL_ORDER
from headroom.sources.storage import estimate_input_bytes

PROFILE_COLS = [
    "outlet_size",
    "outlet_type",
    "dynamic_tier",
    "cooler_count",
    "avg_monthly_volume",
]
CALENDAR_NUMERIC_COLS = [
    "holiday_count",
    "number_of_weekends",
    "is_cultural_month",
    "is_high_season",
]

# POI-by-calendar interaction features. Each entry is (POI group, calendar factor expression, output column for
# factor * catchment flag, output column for factor * gravity).
_INTERACTION_SPECS = (
    ("youth", "number_of_weekends", "tuition_weekend_surge", "tuition_weekend_gravity"),
    ("leisure", "is_high_season", "tourist_peak_multiplier", "tourist_peak_gravity"),
    (
        "athletic",
        "1.5D * is_cultural_month + number_of_weekends",
        "sports_big_match_spike",
        "sports_match_gravity",
    ),
    (
        "health",
        "number_of_weekends + holiday_count",
        "health_catchment_spike",
        "health_pulse_gravity",
    ),
)
FLAG_INTERACTION_COLS = [flag_col for _, _, flag_col, _ in _INTERACTION_SPECS]
INTERACTION_COLS = [
    *FLAG_INTERACTION_COLS,
    *(gravity_col for _, _, _, gravity_col in _INTERACTION_SPECS),
    "competition_season_pressure",
    "total_interaction_score",
]

# Feature table columns, excluding the two generated for each POI category.
MODEL_INPUT_COLS = [
    *PANEL_KEY,
    *("total_volume", "total_bill", "returns_count", "lazy_rep_flag", "volume_cv"),
    *PROFILE_COLS,
    *SPATIAL_SUMMARY_COLS,
    *CATCHMENT_FLAG_COLS,
    "seasonality_index",
    *CALENDAR_NUMERIC_COLS,
    *INTERACTION_COLS,
    "is_censored",
]

# For outlets without coordinates, columns with these prefixes stay null; other spatial columns default to 0.
_NULL_WITHOUT_COORDINATES = (
    "poi_count_",
    *POI_TOTAL_COLS,
    "comp_saturation_hospitality",
    "comp_saturation_liquor",
)
_SMALL_CALENDAR_BYTES = 1 << 20


@dataclass(frozen=True)
class Calendar:
    """Validated seasonality and holiday lookup tables."""

    seasonality: DataFrame
    holidays: DataFrame
    rules: DemandRules

    def describe(self, df: DataFrame) -> DataFrame:
        """Add calendar features to a DataFrame with ``distributor_id``, ``yr`` and ``mon`` columns.

        The lookup tables are broadcast to avoid a shuffle unless they are unusually large.
        """
        seasons = self.seasonality.select(
            "distributor_id", "yr", "mon", "seasonality_index"
        )
        holidays = self.holidays.groupBy(
            F.expr("year(dt) AS yr"), F.expr("month(dt) AS mon")
        ).agg(F.expr("int(count(*)) AS holiday_count"))
        if (
            estimate_input_bytes(seasons) + estimate_input_bytes(holidays)
            <= _SMALL_CALENDAR_BYTES
        ):
            seasons = F.broadcast(seasons)
            holidays = F.broadcast(holidays)
        joined = df.join(seasons, ["distributor_id", "yr", "mon"], "left").join(
            holidays, ["yr", "mon"], "left"
        )
        return joined.fillna(
            {"seasonality_index": "Moderate", "holiday_count": 0}
        ).select(
            *df.columns,
            "seasonality_index",
            "holiday_count",
            count_weekend_days("yr", "mon").alias("number_of_weekends"),
            F.col("mon")
            .isin(*self.rules.cultural_months)
            .cast("int")
            .alias("is_cultural_month"),
            F.expr("int(seasonality_index = 'Favorable') AS is_high_season"),
        )


def build_monthly_panel(
    sales: DataFrame, gaps: DataFrame, rules: DemandRules
) -> DataFrame:
    """Aggregate sales by outlet, distributor and month, including imputed volume for assortment ``gaps``.

    ``total_volume`` is a trailing mean of ``raw_volume`` over an outlet's rows, which spreads bulk purchases over the
    months they are sold in. ``volume_cv`` is computed before smoothing. Sales are aggregated before windowing, so
    window partition size depends on an outlet's number of months rather than its number of line items.
    """
    monthly_sales = sales.groupBy(*PANEL_KEY).agg(
        F.expr("sum(volume_liters) AS sold"),
        F.expr("sum(total_bill_value) AS total_bill"),
        F.expr("count_if(is_return) AS returns_count"),
        F.expr("bool_or(lazy_rep_flag) AS lazy_rep_flag"),
    )
    # An outlet's imputed volume is constant across months, so there is no need to generate the imputed rows.
    imputed = gaps.groupBy("outlet_id").agg(
        F.sum("median_monthly_volume").alias("imputed")
    )
    joined = monthly_sales.repartition(
        get_task_count(sales.sparkSession), "outlet_id"
    ).join(imputed, "outlet_id", "left")
    panel = joined.withColumn("raw_volume", F.expr("sold + coalesce(imputed, 0)"))
    outlet_window = Window.partitionBy("outlet_id").orderBy(*PANEL_ORDER)
    trailing_window = outlet_window.rowsBetween(
        1 - rules.smoothing_rows, Window.currentRow
    )
    full_window = outlet_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return panel.select(
        *PANEL_KEY,
        "raw_volume",
        F.avg("raw_volume").over(trailing_window).alias("total_volume"),
        "total_bill",
        "returns_count",
        "lazy_rep_flag",
        coefficient_of_variation(
            F.stddev_samp("raw_volume").over(full_window),
            F.avg("raw_volume").over(full_window),
        ).alias("volume_cv"),
    )


def build_outlet_profiles(panel: DataFrame, master: DataFrame) -> DataFrame:
    """Build a profile for each outlet with sales, using defaults if its master record was quarantined."""
    avg_volumes = panel.groupBy("outlet_id").agg(
        F.avg("total_volume").alias("panel_average")
    )
    return avg_volumes.join(master, "outlet_id", "left").selectExpr(
        "outlet_id",
        "coalesce(outlet_size, 'Unknown') AS outlet_size",
        "coalesce(outlet_type, 'Unknown') AS outlet_type",
        "coalesce(cooler_count, 0) AS cooler_count",
        "coalesce(dynamic_tier, 'Tier-4') AS dynamic_tier",
        "coalesce(avg_monthly_volume, panel_average) AS avg_monthly_volume",
        "row_id IS NULL AS is_recovered",
    )


def with_flag_interactions(df: DataFrame) -> DataFrame:
    """Add interaction features that multiply each POI group's catchment flag by its calendar factor."""
    exprs = (
        f"double(has_{group}_catchment * ({factor})) AS {name}"
        for group, factor, name, _ in _INTERACTION_SPECS
    )
    return df.selectExpr("*", *exprs)


def model_input(
    panel: DataFrame,
    profiles: DataFrame,
    spatial: DataFrame,
    calendar: Calendar,
    rules: DemandRules,
) -> DataFrame:
    """Add all features and the ``is_censored`` flag to the monthly panel.

    A month is censored when the outlet's sales are nearly constant although its spatial features suggest variable
    demand. This indicates a delivery quota or credit limit that masks true demand.
    """
    spatial_exprs = (
        (
            f"`{name}`"
            if name.startswith(_NULL_WITHOUT_COORDINATES)
            else f"coalesce(`{name}`, 0) AS `{name}`"
        )
        for name in spatial.columns
        if name != "outlet_id"
    )
    base_features = calendar.describe(panel).join(with_join_hint(profiles), "outlet_id")
    joined = base_features.join(
        with_join_hint(spatial), "outlet_id", "left"
    ).selectExpr(*base_features.columns, *spatial_exprs)
    features = with_flag_interactions(joined).selectExpr(
        "*",
        *(
            f"gravity_group_{group} * ({factor}) AS {name}"
            for group, factor, _, name in _INTERACTION_SPECS
        ),
        "competitive_saturation_index * (1 - is_high_season) AS competition_season_pressure",
        f"{' + '.join(FLAG_INTERACTION_COLS)} AS total_interaction_score",
    )
    has_flat_sales = f"volume_cv < {rules.flatline_cv} AND total_volume > 0"
    has_demand_signal = (
        f"total_interaction_score > 0 OR total_driver_gravity > {rules.signal_gravity}"
    )
    return features.selectExpr(
        "*", f"int({has_flat_sales} AND ({has_demand_signal})) AS is_censored"
    )


def get_latest_rows(df: DataFrame) -> DataFrame:
    """Return the latest row for each outlet."""
    return top_n_per_group(
        df, ["outlet_id"], [F.desc(name) for name in PANEL_ORDER], 1
    ).drop("position")


def with_holdout_split(df: DataFrame) -> DataFrame:
    """Add ``split_name``: exclude censored rows, validate on the latest uncensored month and train on the rest."""
    year, month = (
        df.filter("is_censored = 0")
        .selectExpr("max(yr)", f"max_by(mon, {MONTH_ORDINAL_EXPR})")
        .first()
    )
    is_holdout_month = (F.col("yr") == year) & (F.col("mon") == month)
    split = (
        F.when(F.col("is_censored") == 1, "excluded")
        .when(is_holdout_month, "validation")
        .otherwise("train")
    )
    return df.withColumn("split_name", split)
