"""Exact aggregates over the places near each site, without materializing site-place pairs.

In dense areas the number of pairs grows quadratically. Sites and places are therefore grouped into small blocks of
nearby points, and the place blocks are indexed by a bounding-box tree that all site blocks traverse in parallel. At
each level, a site block sorts the boxes by distance and accumulates their place counts to find its horizon: an upper
bound on the k-nearest-neighbour distance of all its sites. Boxes outside the search radius are pruned. A box beyond the
horizon and fully inside a count radius contributes only its count. The rest are expanded. The remaining place blocks
are streamed through a task that keeps only running aggregates per site block, so memory stays bounded at any density.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headroom.functions.curves import CURVE_CELLS, hilbert_index
from headroom.operators.skew import with_join_hint, skew_safe_join
from headroom.operators.spacing import CELL_COLS, with_grid_cell
from headroom.session import get_broadcast_threshold, run_concurrently, get_task_count
from headroom.sources.storage import estimate_input_bytes, materialize

DecayFunction = Callable[[np.ndarray], np.ndarray]

_TILE_COLS = ["tile_x", "tile_y"]
_BBOX_AGGS = ["min(x) AS x0", "max(x) AS x1", "min(y) AS y0", "max(y) AS y1"]
_BBOX_MERGE_AGGS = ["min(x0) AS x0", "max(x1) AS x1", "min(y0) AS y0", "max(y1) AS y1"]
_TILE_SIZE_IN_RADII = 16
_CELLS_PER_RADIUS = 8
_SITE_BLOCKS_PER_TASK = 256
_PLACE_BLOCKS_PER_TASK = 4096
_PLACES_PER_MATRIX = 512


@dataclass(frozen=True)
class Measure:
    """Base class for an output column aggregated over places of the given kinds."""

    name: str
    kinds: Sequence[int]
    radius: float

    sql_type: ClassVar[str] = "double"

    def needs_points(self) -> str:
        """Return a SQL predicate that is true when a box of places must be evaluated point by point.

        All distances from the box to the site block lie between ``near`` and ``far``, and every site has k places of
        this kind within ``horizon_k``.
        """
        raise NotImplementedError

    def start(self, num_sites: int) -> np.ndarray:
        return np.zeros(num_sites)

    def add(
        self,
        state: np.ndarray,
        distances: np.ndarray,
        copies: np.ndarray,
        mass: np.ndarray,
    ) -> np.ndarray:
        """Return the state updated with a batch of places. ``distances`` has one row per site."""
        raise NotImplementedError

    def finish(self, state: np.ndarray) -> np.ndarray:
        return state


@dataclass(frozen=True)
class CountWithin(Measure):
    """The number of places at most ``radius`` away."""

    sql_type: ClassVar[str] = "bigint"

    def needs_points(self) -> str:
        return f"near <= {self.radius} AND far > {self.radius}"

    def add(
        self,
        state: np.ndarray,
        distances: np.ndarray,
        copies: np.ndarray,
        mass: np.ndarray,
    ) -> np.ndarray:
        return state + (distances <= self.radius) @ copies

    def finish(self, state: np.ndarray) -> np.ndarray:
        return state.astype(np.int64)


@dataclass(frozen=True)
class MassWithin(Measure):
    """The sum of ``mass * decay(distance)`` over the places at most ``radius`` away."""

    decay: DecayFunction

    def needs_points(self) -> str:
        return f"near <= {self.radius}"

    def add(
        self,
        state: np.ndarray,
        distances: np.ndarray,
        copies: np.ndarray,
        mass: np.ndarray,
    ) -> np.ndarray:
        return (
            state
            + np.where(distances <= self.radius, self.decay(distances), 0.0) @ mass
        )


@dataclass(frozen=True)
class NearestSum(Measure):
    """The sum of ``decay(distance)`` over the ``nearest`` places strictly closer than ``radius``."""

    decay: DecayFunction
    nearest: int

    def needs_points(self) -> str:
        return f"near < {self.radius} AND near <= horizon_{self.nearest}"

    def start(self, num_sites: int) -> np.ndarray:
        return np.empty((num_sites, 0))

    def add(
        self,
        state: np.ndarray,
        distances: np.ndarray,
        copies: np.ndarray,
        mass: np.ndarray,
    ) -> np.ndarray:
        if copies.max() > 1:
            distances = np.repeat(
                distances, np.minimum(copies, self.nearest).astype(int), axis=1
            )
        merged = np.hstack([state, distances])
        return (
            np.partition(merged, self.nearest - 1)[:, : self.nearest]
            if merged.shape[1] > self.nearest
            else merged
        )

    def finish(self, state: np.ndarray) -> np.ndarray:
        return np.where(state < self.radius, self.decay(state), 0.0).sum(axis=1)


def aggregate_neighbours(
    sites: DataFrame,
    site_id: str,
    places: DataFrame,
    measures: Sequence[Measure],
    block_size: int = 128,
    fan_out: int = 16,
) -> DataFrame:
    """Return one row per site, with ``site_id`` and one column per measure.

    Sites must have a unique ``site_id`` and finite ``x`` and ``y``. Places must have ``x``, ``y``, an integer ``kind``
    and, for ``MassWithin``, a ``mass``.
    """
    sites = sites.select(site_id, "x", "y")
    site_blocks, place_blocks, pairs = build_block_pairs(
        sites, places, measures, block_size, fan_out
    )
    site_rows = site_blocks.select("block", F.col("points").alias("sites"))
    # Sums over a full radius have no k-NN bound, so dense blocks are split into partial sums across tasks.
    is_additive = not any(isinstance(measure, NearestSum) for measure in measures)
    should_split = is_additive and place_blocks.count() > _PLACE_BLOCKS_PER_TASK
    if should_split:
        site_rows, pairs = _split_skewed_blocks(site_rows, pairs)
    place_points = with_join_hint(
        place_blocks.selectExpr("block AS place_block", "points")
    )
    pairs_with_points = pairs.join(place_points, "place_block", "left")
    place_rows = pairs_with_points.selectExpr(
        "block", "coalesce(points, array(lump)) AS places"
    )
    sorted_rows = (
        site_rows.unionByName(place_rows, allowMissingColumns=True)
        .repartition(get_task_count(sites.sparkSession), "block")
        .sortWithinPartitions("block", F.isnull("sites"))
    )
    schema_fields = [
        f"`{site_id}` {dict(sites.dtypes)[site_id]}",
        *(f"`{m.name}` {m.sql_type}" for m in measures),
    ]
    aggregated = sorted_rows.mapInArrow(
        lambda batches: _aggregate_blocks(batches, site_id, measures),
        ", ".join(schema_fields),
    )
    return (
        aggregated.groupBy(site_id).agg(
            *(F.sum(f"`{m.name}`").alias(m.name) for m in measures)
        )
        if should_split
        else aggregated
    )


def build_block_pairs(
    sites: DataFrame,
    places: DataFrame,
    measures: Sequence[Measure],
    block_size: int = 128,
    fan_out: int = 16,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the site blocks, the place blocks and the candidate pairs to evaluate for each site ``block``.

    Each pair refers to a ``place_block`` or, if that ID is negative, to a ``lump``: a single weighted point that
    represents all places of one kind that only need to be counted within some radius.
    """
    max_radius = max(measure.radius for measure in measures)
    tile_size = max_radius * _TILE_SIZE_IN_RADII
    # Smaller leaves prune more tightly at a k-NN bound or radius boundary. Mass sums need the full radius anyway.
    leaf_size = (
        block_size
        if any(isinstance(measure, MassWithin) for measure in measures)
        else -(-block_size // 4)
    )
    mass = F.sum("mass") if "mass" in places.columns else F.lit(0.0)
    unique_places = (
        places.filter("abs(x) + abs(y) < double('infinity')")
        .groupBy("kind", "x", "y")
        .agg(F.count("*").cast("double").alias("copies"), mass.alias("mass"))
    )
    site_blocks, (place_blocks, levels) = run_concurrently(
        sites.sparkSession,
        lambda: _build_blocks(sites, [], tile_size, block_size),
        lambda: _build_bbox_tree(
            _build_blocks(
                unique_places, ["kind"], tile_size, leaf_size, "sum(copies) AS copies"
            ),
            leaf_size,
            fan_out,
        ),
    )
    site_boxes = site_blocks.drop("points")
    for axis in "xy":
        tile_range = f"sequence(floor(({axis}0 - {max_radius} - 1) / {tile_size}), floor(({axis}1 + {max_radius} + 1) / {tile_size}))"
        site_boxes = site_boxes.withColumn(
            f"tile_{axis}", F.explode(F.expr(tile_range))
        )
    candidates = skew_safe_join(
        site_boxes, levels.pop(), _TILE_COLS, "block", _SITE_BLOCKS_PER_TASK
    )
    count_only_pairs = []
    while levels:
        pruned = materialize(_prune_pairs(candidates, measures))
        count_only_pairs.append(pruned.filter("NOT needs_points"))
        to_expand = pruned.filter("needs_points").selectExpr(
            *site_boxes.columns, "kind", "run AS parent"
        )
        candidates = skew_safe_join(
            to_expand, levels.pop(), ["kind", *_TILE_COLS, "parent"], "block"
        )
    return (
        site_blocks,
        place_blocks,
        _merge_equivalent_boxes(
            reduce(
                DataFrame.unionByName,
                count_only_pairs,
                _prune_pairs(candidates, measures),
            ),
            measures,
        ),
    )


def with_mass_bounds(
    sites: DataFrame,
    site_id: str,
    places: DataFrame,
    radius: float,
    decay: Callable[[Column], Column],
) -> DataFrame:
    """Add bounds on each site's ``MassWithin`` (``least_mass``, ``most_mass``) and place count (``most_neighbours``).

    ``decay`` must be positive and non-increasing. Sites and places are pre-aggregated by grid cell, so each cell is
    paired with only a few hundred nearby cells, regardless of how many points they hold. The join key is a tile as wide
    as the radius, so each place cell is shuffled nine times and cell pairs are never shuffled.
    """
    cell_size = radius / _CELLS_PER_RADIUS
    bbox_aggs = [F.expr(agg) for agg in _BBOX_AGGS]
    mass_aggs = map(
        F.expr,
        (
            "sum(greatest(mass, 0)) AS gain",
            "sum(least(mass, 0)) AS loss",
            "count(*) AS places",
        ),
    )
    cells = (
        with_grid_cell(places.filter("abs(x) + abs(y) < 1e15"), cell_size)
        .groupBy(*CELL_COLS)
        .agg(*bbox_aggs, *mass_aggs)
    )
    tile_exprs = [
        f"floor(cell_{axis} / {_CELLS_PER_RADIUS}) AS tile_{axis}" for axis in "xy"
    ]
    place_cells = cells.selectExpr(
        *tile_exprs, "gain", "loss", "places", "(x0, x1, y0, y1) AS p"
    )
    for axis in _TILE_COLS:
        place_cells = place_cells.withColumn(
            axis, F.expr(f"explode(sequence({axis} - 1, {axis} + 1))")
        )
    site_cells = (
        with_grid_cell(sites, cell_size)
        .groupBy(*CELL_COLS)
        .agg(*bbox_aggs)
        .selectExpr("*", *tile_exprs)
    )
    # Force a sort-merge join: the optimizer ignores row growth from explode and would otherwise broadcast this side.
    candidates = site_cells.repartition(
        get_task_count(sites.sparkSession), *_TILE_COLS
    ).join(place_cells.hint("merge"), _TILE_COLS)
    pairs = _with_bbox_distances(candidates).filter(F.col("near") <= radius)
    # The margin covers floating-point error, since the exact sum is computed in a different order.
    max_weight = decay(F.col("near")) * (1 + 1e-9)
    min_weight = F.when(
        F.col("far") <= radius, decay(F.col("far")) * (1 - 1e-9)
    ).otherwise(0)
    bounds = pairs.groupBy(*_TILE_COLS, *CELL_COLS).agg(
        F.sum(F.col("gain") * min_weight + F.col("loss") * max_weight).alias(
            "least_mass"
        ),
        F.sum(F.col("gain") * max_weight + F.col("loss") * min_weight).alias(
            "most_mass"
        ),
        F.sum("places").alias("most_neighbours"),
    )
    return skew_safe_join(
        with_grid_cell(sites, cell_size),
        materialize(bounds.drop(*_TILE_COLS)),
        CELL_COLS,
        site_id,
    ).drop(*CELL_COLS)


def _split_skewed_blocks(
    site_rows: DataFrame, pairs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Shard each site block's pairs and replicate its sites per shard, giving every shard a new ``block`` ID."""
    pair_index = (
        F.row_number().over(Window.partitionBy("block").orderBy("place_block")) - 1
    )
    sharded_pairs = materialize(
        pairs.withColumn("share", F.floor(pair_index / _PLACE_BLOCKS_PER_TASK))
    )
    shard_keys = (
        sharded_pairs.select("block", "share")
        .union(site_rows.selectExpr("block", "0L"))
        .distinct()
    )
    shard_ids = materialize(
        shard_keys.withColumn("number", F.monotonically_increasing_id())
    )
    return (
        site_rows.join(shard_ids, "block").selectExpr("number AS block", "sites"),
        sharded_pairs.join(shard_ids, ["block", "share"]).selectExpr(
            "number AS block", "place_block", "lump"
        ),
    )


def _build_blocks(
    points: DataFrame,
    keys: Sequence[str],
    tile_size: float,
    block_size: int,
    *extra_aggs: str,
) -> DataFrame:
    """Group points by key and tile into Hilbert-ordered blocks of at most ``block_size``, with bounding boxes."""
    curve_index = hilbert_index(
        *(F.floor(F.col(axis) / (tile_size / CURVE_CELLS)) for axis in "xy")
    )
    tile_exprs = (
        F.floor(F.col(axis) / tile_size).alias(f"tile_{axis}") for axis in "xy"
    )
    indexed = points.select("*", *tile_exprs, curve_index.alias("curve"))
    sort_cols = [*keys, "tile_x", "tile_y", "curve", *points.columns]
    # Range partitioning spreads a dense tile across tasks, but costs an extra sampling pass.
    is_small = estimate_input_bytes(points) <= get_broadcast_threshold(
        points.sparkSession
    )
    partitioned = (
        indexed.repartition(*_TILE_COLS)
        if is_small
        else indexed.repartitionByRange(*sort_cols)
    )
    sorted_points = partitioned.sortWithinPartitions(*sort_cols)
    block_aggs = ["min(serial) AS block", *_BBOX_AGGS, *extra_aggs]
    return materialize(
        sorted_points.withColumn("serial", F.monotonically_increasing_id())
        .groupBy(*keys, "tile_x", "tile_y", F.expr(f"serial DIV {block_size} AS run"))
        .agg(
            *map(F.expr, block_aggs),
            F.collect_list(F.struct(*points.columns)).alias("points"),
        )
        .drop("run")
    )


def _build_bbox_tree(
    blocks: DataFrame, block_size: int, fan_out: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the blocks and their tree levels, from the leaves up to a level with few boxes per tile and kind."""
    max_blocks_per_tile = (
        blocks.groupBy("kind", *_TILE_COLS).count().agg(F.max("count")).first()[0] or 0
    )
    levels = [
        blocks.drop("points").withColumn("run", F.expr(f"block DIV {block_size}"))
    ]
    while max_blocks_per_tile > 2 * fan_out ** len(levels):
        parents = levels[-1].groupBy(
            "kind", *_TILE_COLS, F.expr(f"run DIV {fan_out} AS run")
        )
        levels.append(
            materialize(
                parents.agg(
                    *map(
                        F.expr,
                        [
                            "min(block) AS block",
                            "sum(copies) AS copies",
                            *_BBOX_MERGE_AGGS,
                        ],
                    )
                )
            )
        )
    node_exprs = [
        "kind",
        *_TILE_COLS,
        "run",
        f"run DIV {fan_out} AS parent",
        "copies",
        "block AS place_block",
    ]
    return blocks, [
        level.selectExpr(*node_exprs, "(x0, x1, y0, y1) AS p") for level in levels
    ]


def _with_bbox_distances(pairs: DataFrame) -> DataFrame:
    """Add ``near`` and ``far``, the minimum and maximum distance between a row's bounding box and the box ``p``."""
    gaps = (f"greatest(0, {axis}0 - p.{axis}1, p.{axis}0 - {axis}1)" for axis in "xy")
    spans = (f"greatest({axis}1 - p.{axis}0, p.{axis}1 - {axis}0)" for axis in "xy")
    min_distance, max_distance = (
        "sqrt({0} * {0} + {1} * {1})".format(*deltas) for deltas in (gaps, spans)
    )
    return pairs.selectExpr("*", f"{min_distance} AS near", f"{max_distance} AS far")


def _prune_pairs(pairs: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Drop irrelevant (site block, place box) pairs and flag those where any measure ``needs_points``."""
    pairs = _with_bbox_distances(pairs).filter(
        f"near <= {max(measure.radius for measure in measures)}"
    )
    distance_window = Window.partitionBy("block", "kind").orderBy("far")
    full_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    knn_bounds = {
        f"horizon_{k}": F.expr(f"min(IF(so_far >= {k}, far, double('infinity')))").over(
            full_window
        )
        for k in {
            measure.nearest for measure in measures if isinstance(measure, NearestSum)
        }
    }
    if knn_bounds:
        pairs = pairs.withColumn(
            "so_far", F.sum("copies").over(distance_window)
        ).withColumns(knn_bounds)
    kinds_by_predicate = defaultdict(set)
    for measure in measures:
        kinds_by_predicate[measure.needs_points()].update(measure.kinds)
    conditions = (
        F.col("kind").isin(sorted(kinds)) & F.expr(predicate)
        for predicate, kinds in kinds_by_predicate.items()
    )
    flagged = pairs.withColumn("needs_points", reduce(or_, conditions)).drop(
        "so_far", *knn_bounds
    )
    return flagged.filter(
        f"needs_points OR far <= {max(_get_count_radii(measures), default=-1)}"
    )


def _merge_equivalent_boxes(pairs: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Merge a site block's count-only boxes inside the same radii into one point; any corner gives the same counts."""
    band = " + ".join(
        ["0", *(f"int(far <= {radius})" for radius in _get_count_radii(measures))]
    )
    keys = "IF(needs_points, place_block, -1 - block) AS place_block", f"{band} AS band"
    aggs = (
        "min_by(p.x0, place_block) AS x",
        "min_by(p.y0, place_block) AS y",
        "sum(copies) AS copies",
    )
    merged = pairs.groupBy("block", "kind", *map(F.expr, keys)).agg(*map(F.expr, aggs))
    return merged.selectExpr(
        "block", "place_block", "(kind, x, y, copies, 0D AS mass) AS lump"
    )


def _get_count_radii(measures: Sequence[Measure]) -> set[float]:
    return {measure.radius for measure in measures if isinstance(measure, CountWithin)}


def _aggregate_blocks(
    batches: Iterator[pa.RecordBatch], site_id: str, measures: Sequence[Measure]
) -> Iterator[pa.RecordBatch]:
    """Yield the measures per site block. Rows must be sorted by block, with the site row before its place rows."""
    accumulator = None
    for batch in batches:
        boundaries = np.flatnonzero(np.diff(batch["block"].to_numpy())) + 1
        for start, stop in pairwise([0, *boundaries, batch.num_rows]):
            if batch["sites"][start].is_valid:
                if accumulator:
                    yield accumulator.result(site_id)
                accumulator = _BlockAccumulator(batch["sites"][start].values, measures)
            accumulator.add(batch["places"][start:stop].flatten())
    if accumulator:
        yield accumulator.result(site_id)


class _BlockAccumulator:
    """Running aggregates for one site block. Sites with identical coordinates are computed once."""

    def __init__(self, sites: pa.StructArray, measures: Sequence[Measure]):
        self.sites = sites
        self.measures = measures
        positions = sites.field("x").to_numpy() + 1j * sites.field("y").to_numpy()
        self.spots, self.spot_of_site = np.unique(positions, return_inverse=True)
        self.states = {
            measure.name: measure.start(len(self.spots)) for measure in measures
        }
        self.measures_of_kind = defaultdict(list)
        for measure in measures:
            for kind in measure.kinds:
                self.measures_of_kind[kind].append(measure)

    def add(self, places: pa.StructArray) -> None:
        kinds, x, y, copies, mass = (
            places.field(name).to_numpy()
            for name in ("kind", "x", "y", "copies", "mass")
        )
        for kind in np.unique(kinds):
            kind_indices = np.flatnonzero(kinds == kind)
            for start in range(0, len(kind_indices), _PLACES_PER_MATRIX):
                chunk = kind_indices[start : start + _PLACES_PER_MATRIX]
                dx = self.spots.real[:, None] - x[chunk]
                dy = self.spots.imag[:, None] - y[chunk]
                distances = np.sqrt(dx * dx + dy * dy)
                for measure in self.measures_of_kind[kind]:
                    state = self.states[measure.name]
                    self.states[measure.name] = measure.add(
                        state, distances, copies[chunk], mass[chunk]
                    )

    def result(self, site_id: str) -> pa.RecordBatch:
        values = {
            m.name: m.finish(self.states[m.name])[self.spot_of_site]
            for m in self.measures
        }
        return pa.RecordBatch.from_pydict(
            {site_id: self.sites.field(site_id), **values}
        )
