"""Catchment features for each outlet, based on nearby POIs: footfall drivers and competitors that sell drinks."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from headroom.config import CatchmentRules
from headroom.functions.geo import with_grid_coordinates, with_local_plane
from headroom.operators.neighbours import (
    CountWithin,
    Measure,
    NearestSum,
    aggregate_neighbours,
)
from headroom.operators.quantiles import compute_quantiles
from headroom.operators.spacing import filter_to_nearby_cells
from headroom.sources.storage import materialize

# POI category groups, in display order.
DRIVER_GROUPS = (
    "youth",
    "health",
    "leisure",
    "transit",
    "athletic",
    "religious",
    "tourist",
    "nightlife",
)
COMPETITOR_GROUPS = ("retail", "food", "hospitality", "liquor")
FLAGGED_GROUPS = ("youth", "leisure", "health", "athletic", "religious", "tourist")

GROUP_GRAVITY_COLS = [f"gravity_group_{group}" for group in DRIVER_GROUPS]
COMPETITION_COLS = [
    "competitive_saturation_index",
    *(f"comp_saturation_{group}" for group in COMPETITOR_GROUPS),
    "competitor_count_flat",
]
POI_TOTAL_COLS = ["poi_total_catchment", "poi_driver_catchment", "poi_cannibal_risk"]
CATCHMENT_FLAG_COLS = [
    "has_high_footfall_catchment",
    "has_cannibalization_risk",
    *(f"has_{group}_catchment" for group in FLAGGED_GROUPS),
]
SPATIAL_SUMMARY_COLS = [
    *GROUP_GRAVITY_COLS,
    *COMPETITION_COLS,
    "total_driver_gravity",
    *POI_TOTAL_COLS,
    "latent_opportunity_ratio",
    "is_isolated_goldmine",
]

# Limits the output width, since each category adds two columns.
_MAX_CATEGORIES = 500
# Avoids division by zero in the opportunity ratio for outlets with no competitors.
_SATURATION_OFFSET = 0.1
_CATEGORY_GRAVITY_TYPE = "struct<gravity double, poi_count bigint, in_reach bigint>"


@dataclass(frozen=True)
class Taxonomy:
    """The relevant POI categories, sorted alphabetically. A category's index is its ``kind``."""

    entries: tuple[Row, ...]

    @classmethod
    def read(cls, poi_taxonomy: DataFrame) -> Taxonomy:
        entries = poi_taxonomy.take(_MAX_CATEGORIES + 1)
        if len(entries) > _MAX_CATEGORIES:
            raise ValueError(f"The taxonomy has more than {_MAX_CATEGORIES} categories")
        return cls(tuple(sorted(entries, key=lambda entry: entry.poi_category)))

    def kinds(self, **filters: str) -> list[int]:
        """Return the category indices, optionally filtered by ``poi_role`` or ``poi_group``."""
        return [
            kind
            for kind, entry in enumerate(self.entries)
            if filters.items() <= entry.asDict().items()
        ]

    def categories(self, **filters: str) -> list[str]:
        return [self.entries[kind].poi_category for kind in self.kinds(**filters)]


def on_plane(points: DataFrame, rules: CatchmentRules) -> DataFrame:
    """Add ``x`` and ``y`` in metres, projected onto the plane used for all distance calculations."""
    if rules.plane == "local":
        return with_local_plane(points, rules.plane_latitude)
    if rules.plane == "national_grid":
        # Materialize so the optimizer does not inline the projection's series expansion into every filter on x and y.
        return materialize(with_grid_coordinates(points))
    raise ValueError(f"Unknown plane {rules.plane!r}; use 'local' or 'national_grid'")


def compute_catchment_features(
    outlets: DataFrame, places: DataFrame, taxonomy: Taxonomy, rules: CatchmentRules
) -> DataFrame:
    """Return one row per outlet with gravity, saturation, POI counts and catchment flags (0 if no POI is in range).

    Gravity per category decays exponentially with distance to model walk-in trade. Saturation follows Huff's inverse
    power law and is computed both across all competitors and per competitor group.
    """
    decay_measures = [
        *_build_gravity_measures(taxonomy, rules),
        *_build_saturation_measures(taxonomy, rules),
    ]
    features = _compute_measures(
        outlets,
        places,
        taxonomy,
        rules,
        [*decay_measures, *_build_count_measures(taxonomy, rules.count_radius)],
    )
    return _with_totals(features, taxonomy)


def compute_competition_features(
    outlets: DataFrame, places: DataFrame, taxonomy: Taxonomy, rules: CatchmentRules
) -> DataFrame:
    """Compute the ``COMPETITION_COLS`` subset of ``compute_catchment_features``, using only competitor POIs."""
    competitor_count = CountWithin(
        "competitor_count_flat",
        taxonomy.kinds(poi_role="competitor"),
        rules.count_radius,
    )
    return _compute_measures(
        outlets,
        places,
        taxonomy,
        rules,
        [*_build_saturation_measures(taxonomy, rules), competitor_count],
    )


def flag_catchments(
    outlets: DataFrame, places: DataFrame, taxonomy: Taxonomy, rules: CatchmentRules
) -> DataFrame:
    """Compute the ``CATCHMENT_FLAG_COLS`` subset of ``compute_catchment_features``, using only POI counts."""
    role_kinds = [taxonomy.kinds(poi_role=role) for role in ("driver", "competitor")]
    flag_kinds = [
        *role_kinds,
        *(taxonomy.kinds(poi_group=group) for group in FLAGGED_GROUPS),
    ]
    measures = [
        CountWithin(flag, kinds, rules.count_radius)
        for flag, kinds in zip(CATCHMENT_FLAG_COLS, flag_kinds)
    ]
    counts = _compute_measures(outlets, places, taxonomy, rules, measures)
    return counts.selectExpr(
        "outlet_id", *(f"int({flag} > 0) AS {flag}" for flag in CATCHMENT_FLAG_COLS)
    )


def count_footfall_drivers(
    outlets: DataFrame, places: DataFrame, taxonomy: Taxonomy, rules: CatchmentRules
) -> DataFrame:
    """Compute only the ``poi_driver_catchment`` column of ``compute_catchment_features``."""
    driver_count = CountWithin(
        "poi_driver_catchment", taxonomy.kinds(poi_role="driver"), rules.count_radius
    )
    return _compute_measures(outlets, places, taxonomy, rules, [driver_count])


def compute_catchment_deltas(
    outlets: DataFrame, places: DataFrame, taxonomy: Taxonomy, rules: CatchmentRules
) -> DataFrame:
    """Compute the net change in driver and competitor counts per outlet from added or removed (``is_removed``) POIs.

    Both inputs must already be projected with ``on_plane``.
    """
    is_competitor = F.col("poi_category").isin(
        taxonomy.categories(poi_role="competitor")
    )
    kind = is_competitor.cast("int") + 2 * F.col("is_removed").cast("int")
    relevant_places = places.filter(
        F.col("poi_category").isin(taxonomy.categories())
    ).withColumn("kind", kind)
    names = ("drivers_in", "rivals_in", "drivers_out", "rivals_out")
    measures = [
        CountWithin(name, [kind], rules.count_radius) for kind, name in enumerate(names)
    ]
    nearby_outlets = filter_to_nearby_cells(
        outlets, relevant_places, rules.count_radius
    )
    deltas = aggregate_neighbours(
        nearby_outlets, "outlet_id", relevant_places, measures
    ).selectExpr(
        "outlet_id",
        "drivers_in - drivers_out AS poi_driver_catchment",
        "rivals_in - rivals_out AS poi_cannibal_risk",
    )
    return deltas.filter("poi_driver_catchment <> 0 OR poi_cannibal_risk <> 0")


def with_goldmine_flag(catchment_features: DataFrame) -> DataFrame:
    """Add ``is_isolated_goldmine``: driver gravity is above the median positive value and no competitor is nearby."""
    materialized = materialize(catchment_features)
    has_high_footfall = F.col("total_driver_gravity") > F.lit(
        median_positive_gravity(materialized)
    )
    return materialized.withColumn(
        "is_isolated_goldmine",
        F.when(has_high_footfall & F.expr("competitor_count_flat = 0"), 1).otherwise(0),
    )


def compute_gravity_by_category(
    outlets: DataFrame, places: DataFrame, taxonomy: Taxonomy, rules: CatchmentRules
) -> DataFrame:
    """Return one row per outlet and category with a POI strictly within the gravity radius, however low its gravity."""
    in_reach_measures = _build_count_measures(
        taxonomy, math.nextafter(rules.gravity_radius, 0), "in_reach"
    )
    measures = [
        *_build_gravity_measures(taxonomy, rules),
        *_build_count_measures(taxonomy, rules.count_radius),
        *in_reach_measures,
    ]
    categories = taxonomy.categories()
    structs_sql = ", ".join(
        f"(`gravity_{name}`, `poi_count_{name}`, `in_reach_{name}`)::{_CATEGORY_GRAVITY_TYPE}"
        for name in categories
    )
    exploded = _compute_measures(outlets, places, taxonomy, rules, measures).selectExpr(
        "outlet_id", f"posexplode(array({structs_sql})) AS (kind, found)"
    )
    category = F.lit(categories)[F.col("kind")].alias("poi_category")
    return exploded.filter("found.in_reach > 0").select(
        "outlet_id", category, "found.gravity", "found.poi_count"
    )


def summarise_network(spatial: DataFrame, rules: CatchmentRules) -> DataFrame:
    """Return a one-row summary of footfall, isolation and competition across the outlet network."""
    saturation = F.col("competitive_saturation_index")
    (p75,) = compute_quantiles(spatial, "competitive_saturation_index", [0.75])
    return spatial.agg(
        F.expr("count(*) AS outlets"),
        F.expr("count_if(total_driver_gravity > 0) AS outlets_with_signal"),
        F.expr("count_if(is_isolated_goldmine = 1) AS goldmines"),
        F.lit(median_positive_gravity(spatial))
        .cast("double")
        .alias("median_positive_gravity"),
        F.lit(p75).cast("double").alias("saturation_p75"),
        F.count_if(saturation > F.lit(p75)).alias("highly_saturated"),
        F.count_if(saturation > 0).alias("contested"),
        F.count_if(saturation > rules.crowded_saturation).alias("crowded"),
        F.min(F.when(saturation > 0, saturation)).alias("min_positive_saturation"),
        F.max(saturation).alias("max_saturation"),
    )


def _build_gravity_measures(taxonomy: Taxonomy, rules: CatchmentRules) -> list[Measure]:
    def exponential_decay(distance: np.ndarray) -> np.ndarray:
        return np.exp(-rules.gravity_decay * distance)

    return [
        NearestSum(
            f"gravity_{name}",
            [kind],
            rules.gravity_radius,
            exponential_decay,
            rules.gravity_nearest,
        )
        for kind, name in enumerate(taxonomy.categories())
    ]


def _build_saturation_measures(
    taxonomy: Taxonomy, rules: CatchmentRules
) -> list[Measure]:
    def inverse_power_decay(distance: np.ndarray) -> np.ndarray:
        return 1 / (distance + 1) ** rules.rival_exponent

    kinds_by_measure = {
        "competitive_saturation_index": taxonomy.kinds(poi_role="competitor")
    }
    kinds_by_measure.update(
        (f"comp_saturation_{group}", taxonomy.kinds(poi_group=group))
        for group in COMPETITOR_GROUPS
    )
    return [
        NearestSum(
            name, kinds, rules.rival_radius, inverse_power_decay, rules.rival_nearest
        )
        for name, kinds in kinds_by_measure.items()
    ]


def _build_count_measures(
    taxonomy: Taxonomy, radius: float, prefix: str = "poi_count"
) -> list[Measure]:
    return [
        CountWithin(f"{prefix}_{name}", [kind], radius)
        for kind, name in enumerate(taxonomy.categories())
    ]


def _compute_measures(
    outlets: DataFrame,
    places: DataFrame,
    taxonomy: Taxonomy,
    rules: CatchmentRules,
    measures: list[Measure],
) -> DataFrame:
    """Compute the measures per outlet, rounding sums to four decimals. Unused POIs are dropped before any shuffle."""
    kinds = sorted({kind for measure in measures for kind in measure.kinds})
    position = F.array_position(F.lit(taxonomy.categories()), F.col("poi_category"))
    relevant_places = on_plane(
        places.withColumn("kind", position - 1).filter(F.col("kind").isin(kinds)), rules
    )
    columns = (
        (
            f"round(`{m.name}`, 4) AS `{m.name}`"
            if m.sql_type == "double"
            else f"`{m.name}`"
        )
        for m in measures
    )
    aggregated = aggregate_neighbours(
        on_plane(outlets, rules), "outlet_id", relevant_places, measures
    )
    return aggregated.selectExpr("outlet_id", *columns)


def _with_totals(features: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    def gravity_sum_sql(**filters: str) -> str:
        # Round again to remove floating-point error from the sum, so that identical catchments compare equal.
        return f"round({' + '.join(['0D', *(f'`gravity_{name}`' for name in taxonomy.categories(**filters))])}, 4)"

    def count_sum_sql(**filters: str) -> str:
        return " + ".join(
            ["0L", *(f"`poi_count_{name}`" for name in taxonomy.categories(**filters))]
        )

    totals = features.selectExpr(
        "*",
        *(
            f"{gravity_sum_sql(poi_group=group)} AS gravity_group_{group}"
            for group in DRIVER_GROUPS
        ),
        f"{gravity_sum_sql(poi_role='driver')} AS total_driver_gravity",
        f"{count_sum_sql(poi_role='driver')} AS poi_driver_catchment",
        f"{count_sum_sql(poi_role='competitor')} AS poi_cannibal_risk",
        *(
            f"int({count_sum_sql(poi_group=group)} > 0) AS has_{group}_catchment"
            for group in FLAGGED_GROUPS
        ),
    )
    opportunity_sql = (
        f"total_driver_gravity / (competitive_saturation_index + {_SATURATION_OFFSET})"
    )
    return totals.selectExpr(
        "*",
        "poi_driver_catchment + poi_cannibal_risk AS poi_total_catchment",
        "poi_cannibal_risk AS competitor_count_flat",
        "int(poi_driver_catchment > 0) AS has_high_footfall_catchment",
        "int(poi_cannibal_risk > 0) AS has_cannibalization_risk",
        f"round({opportunity_sql}, 4) AS latent_opportunity_ratio",
    )


def median_positive_gravity(spatial: DataFrame) -> float | None:
    return compute_quantiles(
        spatial.filter("total_driver_gravity > 0"), "total_driver_gravity", [0.5]
    )[0]
