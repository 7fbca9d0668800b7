"""Spatial operators: radius joins, and distance-based thinning that avoids enumerating nearby pairs.

Points are rows with finite planar coordinates ``x`` and ``y``.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.operators.ranking import top_n_per_group
from headroom.operators.skew import skew_safe_join
from headroom.session import get_task_count
from headroom.sources.storage import materialize

CELL_COLS = ["cell_x", "cell_y"]
_DISTANCE_EXPR = "sqrt((x - other.x) * (x - other.x) + (y - other.y) * (y - other.y))"
# Join output grows with the product of both sides, so limit the left-side points a task gets from any one cell.
_POINTS_PER_TASK = 2000
_HALO_CELLS = 4


def join_within_radius(
    left: DataFrame, right: DataFrame, radius: float, left_id: str
) -> DataFrame:
    """Join each left point to the right points within ``radius``, adding the struct ``other`` and its ``distance``.

    Only points in the same or adjacent grid cells are compared, and skewed cells are split across tasks.
    """
    return _join_on_cell(
        left, _explode_to_adjacent_cells(right, radius), radius, left_id
    )


def self_join_within_radius(points: DataFrame, radius: float, id_col: str) -> DataFrame:
    """Self-join like ``join_within_radius``, but return each unordered pair of distinct points only once.

    Each cell is compared only with itself and its four forward neighbours.
    """
    offsets_expr = (
        "inline(array((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))) AS (east, north)"
    )
    exploded = with_grid_cell(points, radius).select(
        F.struct(*points.columns).alias("other"), *CELL_COLS, F.expr(offsets_expr)
    )
    right = exploded.selectExpr(
        "other", "cell_x + east AS cell_x", "cell_y + north AS cell_y", "east", "north"
    )
    pairs = _join_on_cell(points, right, radius, id_col)
    return pairs.where(f"east <> 0 OR north <> 0 OR {id_col} < other.{id_col}").drop(
        "east", "north"
    )


def filter_to_nearby_cells(
    points: DataFrame, reference_points: DataFrame, radius: float
) -> DataFrame:
    """Keep all points within ``radius`` of a reference point. Some slightly more distant points may also pass."""
    # Exclude extreme coordinates, which have no valid cell index.
    nearby_cells = (
        _explode_to_adjacent_cells(
            reference_points.where("abs(x) + abs(y) < 1e15"), radius
        )
        .select(*CELL_COLS)
        .distinct()
    )
    return (
        with_grid_cell(points, radius)
        .join(nearby_cells, CELL_COLS, "left_semi")
        .drop(*CELL_COLS)
    )


def with_grid_cell(points: DataFrame, radius: float) -> DataFrame:
    """Add ``cell_x`` and ``cell_y`` so that points within ``radius`` of each other are in the same or adjacent cells."""
    # Cells are slightly wider than the radius, so rounding error never puts nearby points two cells apart.
    cell_size = radius * (1 + 1e-9)
    return points.selectExpr(
        "*",
        f"floor(x / {cell_size!r}D) AS cell_x",
        f"floor(y / {cell_size!r}D) AS cell_y",
    )


def with_connected_components(
    points: DataFrame, radius: float, id_col: str
) -> DataFrame:
    """Add ``component``, the minimum ID reachable through hops of at most ``radius``.

    Each partition reduces its edges to a spanning forest. A single task merges these, so use only on a bounded shortlist.
    """
    pairs = self_join_within_radius(points.select(id_col, "x", "y"), radius, id_col)
    edges = pairs.select(id_col, F.col("other")[id_col].alias("component"))
    forest = (
        edges.mapInPandas(_forest, edges.schema)
        .repartition(1)
        .mapInPandas(_forest, edges.schema)
    )
    return points.join(forest, id_col, "left").withColumn(
        "component", F.coalesce("component", id_col)
    )


def label_components(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with the minimum index in its connected component. Each row of ``edges`` is a pair of nodes."""
    labels = np.arange(num_nodes)
    while True:
        endpoint_labels = labels[edges]
        next_labels = labels[labels]
        np.minimum.at(
            next_labels, endpoint_labels.max(axis=1), endpoint_labels.min(axis=1)
        )
        if (next_labels == labels).all():
            return labels
        labels = next_labels


def _forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    forest_edges = []
    for batch in batches:
        codes, ids = pd.factorize(
            pd.concat([*forest_edges, batch]).to_numpy().ravel(), sort=True
        )
        forest_edges = [
            pd.DataFrame(
                dict(
                    zip(
                        batch.columns,
                        (ids, ids[label_components(codes.reshape(-1, 2), len(ids))]),
                    )
                )
            )
        ]
    yield from forest_edges


def _join_on_cell(
    left: DataFrame, right: DataFrame, radius: float, left_id: str
) -> DataFrame:
    repartitioned = with_grid_cell(left, radius).repartition(
        get_task_count(left.sparkSession), left_id
    )
    pairs = skew_safe_join(repartitioned, right, CELL_COLS, left_id, _POINTS_PER_TASK)
    return (
        pairs.withColumn("distance", F.expr(_DISTANCE_EXPR))
        .where(F.col("distance") <= radius)
        .drop(*CELL_COLS)
    )


def thin_by_distance(
    points: DataFrame,
    radius: float,
    order: Sequence[str],
    pools: Sequence[str] = (),
    tile_cells: int = 64,
    leaders_per_cell: int = 128,
    points_per_tile: int = 20_000,
) -> DataFrame:
    """Greedily select points in ascending ``order``, skipping any within ``radius`` of one already selected.

    The result exactly matches a sequential scan of each group defined by ``pools``. ``order`` must have no ties.

    Each tile scans only the top-ranked points of its own cells and a surrounding halo, which bounds task size at any
    density, and selects those that no unseen point could block. Points near a selected point are then removed, and the
    process repeats on the few that remain undecided.

    Tiles are at most ``tile_cells`` wide. The width is halved while any tile exceeds both ``points_per_tile`` and the
    average number of points per task, so denser data gets more parallelism.
    """
    tile_keys = [*pools, "tile_x", "tile_y"]
    columns = points.columns
    schema = points.withColumn("is_settled", F.lit(True)).schema

    def process_tile(tile: pd.DataFrame) -> pd.DataFrame:
        return _thin_tile(tile.sort_values(list(order)), radius, leaders_per_cell)[
            [*columns, "is_settled"]
        ]

    selected_dfs = []
    while True:
        top_per_cell = materialize(
            top_n_per_group(
                with_grid_cell(points, radius),
                [*pools, *CELL_COLS],
                order,
                leaders_per_cell + 1,
            )
        )
        tile_size = _tile_side(top_per_cell, tile_keys, tile_cells, points_per_tile)
        tiled = _explode_to_tiles(top_per_cell, tile_size).repartition(
            get_task_count(points.sparkSession), *tile_keys
        )
        unblocked = materialize(
            tiled.groupBy(*tile_keys).applyInPandas(process_tile, schema)
        )
        selected_dfs.append(unblocked.where("is_settled").drop("is_settled"))
        if unblocked.where("NOT is_settled").isEmpty():
            return reduce(DataFrame.unionByName, selected_dfs)
        points = materialize(
            _anti_join_within_radius(points, selected_dfs[-1], radius, pools, order)
        )


def _tile_side(
    points: DataFrame, tiles: Sequence[str], widest: int, points_per_tile: int
) -> int:
    """Choose the tile width in cells. Shrinking below twice the halo width would barely reduce the work per tile."""
    num_points, tile_size = points.count(), widest
    max_points = max(points_per_tile, num_points / get_task_count(points.sparkSession))
    while num_points > max_points and tile_size // 2 >= 2 * _HALO_CELLS:
        if (
            _explode_to_tiles(points, tile_size)
            .groupBy(*tiles)
            .count()
            .where(F.col("count") > max_points)
            .isEmpty()
        ):
            break
        tile_size //= 2
    return tile_size


def _thin_tile(
    tile: pd.DataFrame, radius: float, leaders_per_cell: int
) -> pd.DataFrame:
    """Return the tile's selected (``is_settled``) and undecided points, excluding blocked and halo points."""
    selected = defaultdict(list)
    undecided = defaultdict(list)
    truncated_cells = set()
    statuses = []
    for x, y, cell_x, cell_y, position, halo_depth in tile[
        ["x", "y", *CELL_COLS, "position", "outside"]
    ].itertuples(False):
        neighbours = [(cell_x + i, cell_y + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
        if position > leaders_per_cell:
            # This point represents the cell's truncated points, any of which might block a later point nearby.
            truncated_cells.add((cell_x, cell_y))
            statuses.append("open")
        elif _any_within_radius(selected, neighbours, x, y, radius):
            statuses.append("blocked")
        elif (
            halo_depth == _HALO_CELLS
            or not truncated_cells.isdisjoint(neighbours)
            or _any_within_radius(undecided, neighbours, x, y, radius)
        ):
            undecided[cell_x, cell_y].append((x, y))
            statuses.append("open")
        else:
            selected[cell_x, cell_y].append((x, y))
            statuses.append("kept")
    status = pd.Series(statuses, index=tile.index)
    return tile.assign(is_settled=status == "kept")[
        (status != "blocked") & (tile["outside"] == 0)
    ]


def _any_within_radius(
    points_by_cell: dict,
    cells: list[tuple[int, int]],
    x: float,
    y: float,
    radius: float,
) -> bool:
    candidates = (point for cell in cells for point in points_by_cell.get(cell, ()))
    return any(
        math.sqrt((x - ox) * (x - ox) + (y - oy) * (y - oy)) <= radius
        for ox, oy in candidates
    )


def _explode_to_adjacent_cells(points: DataFrame, radius: float) -> DataFrame:
    """Replicate each point, as the struct ``other``, to its own cell and the eight adjacent cells."""
    exploded = with_grid_cell(points, radius).select(
        F.struct(*points.columns).alias("other"), *CELL_COLS
    )
    for cell_col in CELL_COLS:
        exploded = exploded.withColumn(
            cell_col, F.expr(f"explode(sequence({cell_col} - 1, {cell_col} + 1))")
        )
    return exploded


def _explode_to_tiles(points: DataFrame, tile_size: int) -> DataFrame:
    """Replicate each point to every tile covering it, halo included. ``outside`` is its distance to the tile in cells."""
    for axis in "xy":
        first_tile, last_tile = (
            f"floor((cell_{axis} + {offset}) / {tile_size})"
            for offset in (-_HALO_CELLS, _HALO_CELLS)
        )
        points = points.withColumn(
            f"tile_{axis}", F.expr(f"explode(sequence({first_tile}, {last_tile}))")
        )
    distance_exprs = (
        f"tile_{axis} * {tile_size} - cell_{axis}, cell_{axis} + 1 - (tile_{axis} + 1) * {tile_size}"
        for axis in "xy"
    )
    return points.withColumn(
        "outside", F.expr(f"greatest(0, {', '.join(distance_exprs)})")
    )


def _anti_join_within_radius(
    points: DataFrame,
    reference_points: DataFrame,
    radius: float,
    pools: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return the points with no reference point within ``radius`` in the same ``pools`` group.

    Reference points are already thinned, so each cell collects at most about 20. Skewed cells are split across tasks.
    """
    exploded = _explode_to_adjacent_cells(reference_points, radius).withColumns(
        {key: F.col("other")[key] for key in pools}
    )
    neighbours = exploded.groupBy(*pools, *CELL_COLS).agg(
        F.expr("collect_list((other.x, other.y)) AS _near")
    )
    joined = skew_safe_join(
        with_grid_cell(points, radius),
        neighbours,
        [*pools, *CELL_COLS],
        ", ".join(order),
        how="left",
    )
    is_blocked = F.expr(f"exists(_near, other -> {_DISTANCE_EXPR} <= {radius!r}D)")
    return joined.where(~is_blocked.eqNullSafe(True)).select(points.columns)
