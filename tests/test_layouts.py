"""Tests for storage optimisations: bucketing, spatial partitioning and row counts collected on write."""

import re
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from headroom.config import BoundingBox, CatchmentRules, Config
from headroom.market import Market
from headroom.operators.checks import check_nulls
from headroom.plans.features import get_latest_rows
from headroom.plans.quarantine import RowsLostError, Run, publish
from headroom.sources.areas import filter_to_nearby_areas
from headroom.sources.schemas import RAW_TABLE_SCHEMAS
from headroom.sources.storage import (
    Lake,
    counting,
    create_local_table,
    materialize,
    materialize_by_area,
)
from headroom.streaming.places import stream_catchment_counts
from headroom.streaming.runner import read_parquet_stream
from tests.support import assert_matches_sql_spec


@pytest.fixture(scope="module")
def points(spark):
    coord_exprs = (
        "79.5D + id % 100 / 50 AS longitude",
        "6D + id DIV 100 / 50 AS latitude",
    )
    grid_df = spark.range(10_000).selectExpr("id", *coord_exprs)
    invalid_rows = [
        (-1, None, None),
        (-2, float("nan"), 7.0),
        (-3, 1e300, float("-inf")),
    ]
    return materialize(
        grid_df.union(
            create_local_table(
                spark, invalid_rows, "id bigint, longitude double, latitude double"
            )
        )
    )


def get_scanned_file_fraction(filtered_df, stored_df):
    scan = filtered_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    return scan.selectedPartitions().totalNumberOfFiles() / len(stored_df.inputFiles())


def test_bounding_box_read_prunes_partitions(spark, tmp_path, points):
    lake = Lake(spark, str(tmp_path))
    stored_df = lake.write_by_area("points", points, points_per_area=100)
    assert stored_df.columns == points.columns and stored_df.count() == points.count()
    actual_df = lake.read_area(
        "points", BoundingBox(south=6.5, north=6.75, west=80.0, east=80.1)
    )
    expected_df = points.filter(
        "latitude BETWEEN 6.5 AND 6.75 AND longitude BETWEEN 80 AND 80.1"
    )
    assert (
        sorted(actual_df.collect()) == sorted(expected_df.collect())
        and 0 < get_scanned_file_fraction(actual_df, stored_df) < 0.05
    )
    lake.write_by_area("points", points)
    assert (
        lake.read_area("points", BoundingBox(6.5, 6.75, 80.0, 80.1)).count()
        == expected_df.count()
    )


def test_nearby_area_filter_prunes_partitions(spark, points):
    coord_cols = ["longitude", "latitude"]
    stored_df = materialize_by_area(points, coord_cols, points_per_area=100)
    nearby_df = filter_to_nearby_areas(
        stored_df, coord_cols, points.filter("id IN (-1, -2, -3, 5025)"), 0.03
    )
    assert (
        nearby_df.filter(
            "abs(longitude - 80) <= 0.03 AND abs(latitude - 7) <= 0.03"
        ).count()
        == 9
    )
    assert get_scanned_file_fraction(nearby_df, stored_df) < 0.15


def test_catchment_stream_matches_spec_with_outlets_partitioned_by_area(
    spark, awkward, tmp_path
):
    stream = read_parquet_stream(
        spark,
        awkward.raw_path("poi_raw"),
        RAW_TABLE_SCHEMAS["poi_raw"],
        str(tmp_path / "landing"),
        batches=1,
    )
    lake = Lake(spark, str(tmp_path))
    streaming_job = stream_catchment_counts(
        stream,
        awkward.coordinates,
        awkward.taxonomy,
        lake,
        CatchmentRules(),
        outlets_per_area=1,
    )
    counts_df = streaming_job.catch_up().filter("poi_total_catchment > 0")
    assert_matches_sql_spec(counts_df, "stream_poi_catchment", awkward.config.raw_dir)


def test_bucketed_panel_is_not_reshuffled(spark, awkward, no_broadcasts):
    shared_tables = {
        name: getattr(awkward, name)
        for name in ("panel", "profiles", "spatial_features", "calendar")
    }
    latest_df = get_latest_rows(
        Market(spark, Config(awkward.config.raw_dir), **shared_tables).model_input
    )
    plan = latest_df._jdf.queryExecution().executedPlan().toString()
    plan_above_scan, scan = re.match(r"(?s)(.*?)(FileScan[^\n]*)", plan).groups()
    assert "raw_volume" in scan and "Bucketed: true" in scan
    assert (
        plan_above_scan.count("SortMergeJoin") == 2
        and "Exchange" not in plan_above_scan
    )
    assert spark.catalog.listTables() == []


@pytest.mark.parametrize(
    ("condition", "expected"), [("true", [5, 2]), ("id > 9", [0, 0]), ("false", [0, 0])]
)
def test_counts_are_collected_on_write_without_extra_job(spark, condition, expected):
    df = spark.range(5).filter(condition)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", condition)
    stored_df, counts = counting(materialize, df, F.count("*"), F.sum(F.col("id") % 2))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert (
        counts == expected and len(sc.statusTracker().getJobIdsForGroup(condition)) == 1
    )
    assert (
        counting(materialize, df.repartition(2).join(stored_df, "id"), F.count("*"))[1]
        == expected[:1]
    )


def test_publish_fails_on_row_count_mismatch(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    run = Run("run", datetime.now(UTC))
    raw_df = spark.range(5)
    checked_df = check_nulls(raw_df.selectExpr("nullif(id, 0) AS id"), ["id"])
    with pytest.raises(
        RowsLostError, match="5 rows came in, but 3 are clean and 1 rejected"
    ):
        publish(lake, run, "things", raw_df, checked_df.filter("id IS DISTINCT FROM 2"))
    assert not lake.has("silver/things")
