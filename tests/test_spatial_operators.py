"""Test spatial operators against brute force on dense clusters, duplicate coordinates and exact boundary distances."""

from functools import partial

import numpy as np
import pytest

from headroom.operators import neighbours, spacing
from headroom.operators.neighbours import (
    CountWithin,
    MassWithin,
    NearestSum,
    build_block_pairs,
    aggregate_neighbours,
)
from headroom.operators.skew import skew_safe_join
from headroom.operators.spacing import (
    self_join_within_radius,
    thin_by_distance,
    join_within_radius,
)
from headroom.sources.storage import create_local_table


def generate_skewed_points(seed, count):
    """Generate equal numbers of duplicate, clustered (at a tile corner) and sparse points, plus two exactly 100 apart."""
    rng = np.random.default_rng(seed)
    duplicates = np.full((count // 3, 2), 40.0)
    clustered = rng.normal(0, 90, (count // 3, 2))
    sparse = rng.uniform(-4000, 4000, (count // 3, 2))
    return rng.permutation(
        np.vstack([duplicates, clustered, sparse, [[9000.0, 0.0], [9100.0, 0.0]]])
    )


def compute_pairwise_distances(left, right):
    return np.sqrt(((left[:, None] - right[None]) ** 2).sum(axis=2))


def create_points_df(spark, points):
    return create_local_table(
        spark, zip(range(len(points)), *points.T.tolist()), "id int, x double, y double"
    )


@pytest.mark.parametrize("with_mass", [False, True], ids=["collapsing", "exhaustive"])
def test_neighbour_aggregates_match_brute_force(spark, no_broadcasts, with_mass):
    sites = generate_skewed_points(1, 900)
    places = generate_skewed_points(2, 4500)
    kinds = np.arange(len(places)) % 3
    masses = np.linspace(-1, 5, len(places))
    measures = [
        CountWithin("near", [0, 1], 100),
        CountWithin("wider", [1], 130),
        NearestSum("pull", [0], 150, np.sqrt, 5),
        NearestSum("mixed", [0, 1, 2], 100, np.cos, 3),
        *[MassWithin("mass", [2], 100, np.sqrt)] * with_mass,
    ]
    rows = zip(kinds.tolist(), masses.tolist(), *places.T.tolist())
    places_df = create_local_table(
        spark, rows, "kind int, mass double, x double, y double"
    )
    result_df = aggregate_neighbours(
        create_points_df(spark, sites), "id", places_df, measures, block_size=8
    )
    result = result_df.toPandas().sort_values("id")

    distances = compute_pairwise_distances(sites, places)
    nearest_five = np.sort(distances[:, kinds == 0])[:, :5]
    nearest_three = np.sort(distances)[:, :3]
    assert result["id"].tolist() == list(range(len(sites)))
    assert (
        result["near"].tolist() == (distances[:, kinds < 2] <= 100).sum(axis=1).tolist()
    )
    assert (
        result["wider"].tolist()
        == (distances[:, kinds == 1] <= 130).sum(axis=1).tolist()
    )
    assert result["pull"].to_numpy() == pytest.approx(
        (np.sqrt(nearest_five) * (nearest_five < 150)).sum(axis=1)
    )
    assert result["mixed"].to_numpy() == pytest.approx(
        (np.cos(nearest_three) * (nearest_three < 100)).sum(axis=1)
    )
    if with_mass:
        assert result["mass"].to_numpy() == pytest.approx(
            (np.sqrt(distances) * (distances <= 100)) @ (masses * (kinds == 2))
        )


def test_block_pair_count_grows_sublinearly_with_density(spark):
    def count_block_pairs(num_places, measure):
        places_df = spark.range(num_places).selectExpr(
            "0 AS kind", "rand(1) * 1000 AS x", "rand(2) * 1000 AS y"
        )
        site_df = create_points_df(spark, np.array([[500.0, 500.0]]))
        return build_block_pairs(site_df, places_df, [measure])[2].count()

    # No single block has 50 places, so pruning the 3,000 blocks within the radius requires their cumulative count.
    nearest_sum = NearestSum("pull", [0], 400, np.sqrt, 50)
    count_within = CountWithin("near", [0], 400)
    assert count_block_pairs(200_000, nearest_sum) < 20
    assert count_block_pairs(200_000, count_within) < 5 * count_block_pairs(
        20_000, count_within
    )


def test_neighbour_aggregates_match_brute_force_when_split_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_PLACE_BLOCKS_PER_TASK", 5)
    sites = generate_skewed_points(1, 300)
    places = generate_skewed_points(2, 900)
    measures = [CountWithin("near", [0], 100), MassWithin("pull", [0], 100, np.sqrt)]
    places_df = create_points_df(spark, places).selectExpr(
        "0 AS kind", "2D AS mass", "x", "y"
    )
    result_df = aggregate_neighbours(
        create_points_df(spark, sites), "id", places_df, measures, block_size=8
    )
    result = result_df.toPandas().sort_values("id")
    distances = compute_pairwise_distances(sites, places)
    assert result["near"].tolist() == (distances <= 100).sum(axis=1).tolist()
    assert result["pull"].to_numpy() == pytest.approx(
        (2 * np.sqrt(distances) * (distances <= 100)).sum(axis=1)
    )


def test_radius_self_join_returns_each_pair_once(spark):
    points = generate_skewed_points(3, 450)
    pairs = (
        self_join_within_radius(create_points_df(spark, points), 100, "id")
        .select("id", "other.id")
        .collect()
    )
    assert (
        sorted(map(sorted, pairs))
        == np.argwhere(
            np.triu(compute_pairwise_distances(points, points) <= 100, k=1)
        ).tolist()
    )


def test_radius_join_includes_boundary_distance(spark, no_broadcasts):
    points = generate_skewed_points(3, 450)
    points_df = create_points_df(spark, points)
    pairs = (
        join_within_radius(points_df, points_df, 100, "id")
        .select("id", "other.id")
        .collect()
    )
    assert (
        sorted(map(list, pairs))
        == np.argwhere(compute_pairwise_distances(points, points) <= 100).tolist()
    )


def reference_greedy_thinning(points, radius):
    within_radius = compute_pairwise_distances(points, points) <= radius
    selected_indices = []
    for index in range(len(points)):
        if not within_radius[index, selected_indices].any():
            selected_indices.append(index)
    return selected_indices


@pytest.mark.parametrize(
    "limits", [{}, {"tile_cells": 5, "leaders_per_cell": 2}], ids=["roomy", "cramped"]
)
def test_thinning_matches_sequential_greedy_reference(spark, limits):
    points = generate_skewed_points(4, 1500)
    thinned_df = thin_by_distance(
        create_points_df(spark, points), 100, ["id"], **limits
    )
    assert sorted(row.id for row in thinned_df.collect()) == reference_greedy_thinning(
        points, 100
    )


def test_thinning_resolves_cross_tile_dependency_chain_per_pool(spark):
    chain_df = create_points_df(
        spark, np.column_stack([np.arange(300) * 90.0, np.zeros(300)])
    )
    bidirectional_df = chain_df.selectExpr(
        "*", "explode(array(1, -1)) AS direction"
    ).selectExpr("*", "direction * id AS turn")
    thinned_df = thin_by_distance(
        bidirectional_df, 100, ["turn"], pools=["direction"]
    ).select("id", "direction")
    assert sorted(thinned_df.collect()) == [
        (index, -1 if index % 2 else 1) for index in range(300)
    ]


def test_thinning_dense_points_matches_reference_with_smaller_tiles_and_salting(
    spark, no_broadcasts, monkeypatch
):
    tile_sides = []
    original_tile_side = spacing._tile_side

    def record_tile_side(*args):
        tile_sides.append(original_tile_side(*args))
        return tile_sides[-1]

    monkeypatch.setattr(spacing, "_tile_side", record_tile_side)
    monkeypatch.setattr(
        spacing, "skew_safe_join", partial(skew_safe_join, rows_per_task=50)
    )
    points = generate_skewed_points(5, 1500)
    thinned_df = thin_by_distance(
        create_points_df(spark, points),
        100,
        ["id"],
        leaders_per_cell=8,
        points_per_tile=50,
    )
    assert sorted(row.id for row in thinned_df.collect()) == reference_greedy_thinning(
        points, 100
    )
    assert tile_sides[0] == 8 and len(tile_sides) > 1
