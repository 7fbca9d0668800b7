"""Incrementally update each outlet's nearby place counts from a stream of newly mapped places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.config import CatchmentRules
from headroom.operators.checks import REASON_COL, get_valid_rows, get_rejected_rows
from headroom.plans.catchment import Taxonomy, compute_catchment_deltas, on_plane
from headroom.plans.cleaning import check_place_values, check_places
from headroom.session import run_concurrently
from headroom.sources.areas import POINTS_PER_AREA, filter_to_nearby_areas
from headroom.sources.schemas import RAW_TABLE_SCHEMAS
from headroom.sources.storage import Lake, materialize, materialize_by_area
from headroom.sources.versioned import UpsertTable, summed
from headroom.streaming.runner import LiveTable

_COUNT_COLS = ["poi_driver_catchment", "poi_cannibal_risk", "poi_total_catchment"]


def stream_catchment_counts(
    stream: DataFrame,
    outlets: DataFrame,
    taxonomy: Taxonomy,
    lake: Lake,
    rules: CatchmentRules,
    outlets_per_area: int = POINTS_PER_AREA,
) -> LiveTable:
    """Maintain counts of footfall drivers and competitors near each outlet.

    Invalid and duplicate places are quarantined (see ``get_place_quarantine``). Deduplication keeps the earliest row
    per place ID. A late-arriving earlier row replaces the stored one, so the result does not depend on file order.
    Each micro-batch reads only the outlets near its places.
    """
    schema = ", ".join(
        ["outlet_id string", *(f"{name} bigint" for name in _COUNT_COLS)]
    )
    counts_table = UpsertTable(
        lake.spark, lake.path("outlets"), schema, ["outlet_id"], summed(*_COUNT_COLS)
    )
    first_rows = UpsertTable(
        lake.spark, lake.path("first_rows"), RAW_TABLE_SCHEMAS["poi_raw"], ["osm_id"]
    )
    projected_outlets = materialize_by_area(
        on_plane(outlets, rules), "xy", outlets_per_area
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        existing = first_rows.current(
            before=batch_id, matching=batch.select("osm_id").distinct()
        )
        candidates = batch.withColumn("is_new", F.lit(True)).unionByName(
            existing.withColumn("is_new", F.lit(False))
        )
        checked = materialize(check_places(candidates))
        is_duplicate = F.col(REASON_COL).contains("DUPLICATE:")
        changes = checked.filter(F.col("is_new") != is_duplicate).drop(REASON_COL)

        def update_counts() -> None:
            valid_changes = get_valid_rows(check_place_values(changes)).withColumn(
                "is_removed", ~F.col("is_new")
            )
            projected_places = on_plane(valid_changes, rules)
            nearby_outlets = filter_to_nearby_areas(
                projected_outlets, "xy", projected_places, rules.count_radius
            )
            deltas = compute_catchment_deltas(
                nearby_outlets, projected_places, taxonomy, rules
            ).withColumn(
                "poi_total_catchment",
                F.expr("poi_driver_catchment + poi_cannibal_risk"),
            )
            counts_table.upsert(batch_id, deltas)

        run_concurrently(
            lake.spark,
            update_counts,
            lambda: first_rows.upsert(
                batch_id, changes.filter("is_new").drop("is_new")
            ),
            lambda: get_place_quarantine(lake).upsert(
                batch_id, get_rejected_rows(checked).drop("is_new")
            ),
        )

    return LiveTable(counts_table, stream, apply_batch)


def get_place_quarantine(lake: Lake) -> UpsertTable:
    return UpsertTable(
        lake.spark,
        lake.path("rejected"),
        f"{RAW_TABLE_SCHEMAS['poi_raw']}, {REASON_COL} string",
        ["row_id"],
    )
