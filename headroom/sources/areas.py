"""Spatial partitioning of point tables by grid cell, so that queries on a small area scan only its partitions.

Cells shrink as the point count grows. Partition paths identify the cell, so pruning needs no extra metadata.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

AREA_PARTITION_COLS = ("area_scale", "area_x", "area_y")
POINTS_PER_AREA = 1_000_000
_MAX_AREAS_PER_AXIS = 64
# Out-of-range coordinates are clamped to the outermost cells.
_MAX_AREA_INDEX = 1_000_000


def build_area_writer(
    points: DataFrame, axes: Sequence[str], points_per_area: int = POINTS_PER_AREA
) -> DataFrameWriter:
    """Return a writer that partitions materialized points by grid cell, splitting skewed cells across tasks.

    The output is unpartitioned if there are at most ``points_per_area`` points.
    """
    cells_per_axis = min(
        math.sqrt(points.count() / points_per_area), _MAX_AREAS_PER_AXIS
    )
    if cells_per_axis <= 1:
        return points.write
    # Use percentiles so that a few outliers do not inflate the cell size.
    ranges = points.agg(
        *(F.approx_percentile(axis, [0.01, 0.99]) for axis in axes)
    ).first()
    extent = max(
        (high - low for low, high in filter(None, ranges) if 0 < high - low < math.inf),
        default=1.0,
    )
    indexed = points.withColumn(
        "area_scale", F.lit(math.ceil(math.log2(extent / cells_per_axis)))
    )
    indexed = indexed.withColumns(
        {
            name: _area_index(F.col(axis))
            for name, axis in zip(AREA_PARTITION_COLS[1:], axes)
        }
    )
    writer = indexed.hint("rebalance", *AREA_PARTITION_COLS).write.option(
        "partitionOverwriteMode", "static"
    )
    return writer.partitionBy(*AREA_PARTITION_COLS)


def filter_by_ranges(
    points: DataFrame, axes: Sequence[str], ranges: Sequence[tuple[float, float]]
) -> DataFrame:
    """Filter points to an inclusive range on each axis, pruning partitions where possible."""
    for partition_col, axis, (low, high) in zip(AREA_PARTITION_COLS[1:], axes, ranges):
        points = points.filter(F.col(axis).between(low, high))
        if partition_col in points.columns:
            points = points.filter(
                F.col(partition_col).between(
                    _area_index(F.lit(low)), _area_index(F.lit(high))
                )
            )
    return points.drop(*AREA_PARTITION_COLS)


def filter_to_nearby_areas(
    points: DataFrame, axes: Sequence[str], query_points: DataFrame, radius: float
) -> DataFrame:
    """Return the points in all grid cells within ``radius`` of any query point.

    Pruning is skipped if the table is unpartitioned or the query points cover too many cells.
    """
    if "area_scale" not in points.columns:
        return points
    scale = points._jdf.inputFiles()[0].rpartition("area_scale=")[2].partition("/")[0]
    cells = query_points.withColumn("area_scale", F.lit(int(scale)))
    for partition_col, axis in zip(AREA_PARTITION_COLS[1:], axes):
        bounds = (
            _area_index(F.col(axis) + offset * (1 + 1e-9))
            for offset in (-radius, radius)
        )
        cells = cells.withColumn(partition_col, F.explode(F.sequence(*bounds)))
    cell_key = F.concat_ws(" ", "area_x", "area_y")
    max_cells = _MAX_AREAS_PER_AXIS**2
    keys = [key for (key,) in cells.select(cell_key).distinct().take(max_cells + 1)]
    return (
        points if len(keys) > max_cells else points.filter(cell_key.isin(keys))
    ).drop(*AREA_PARTITION_COLS)


def _area_index(coord: Column) -> Column:
    return F.floor(
        F.least(
            F.greatest(coord / F.pow(F.lit(2), "area_scale"), F.lit(-_MAX_AREA_INDEX)),
            F.lit(_MAX_AREA_INDEX),
        )
    )
