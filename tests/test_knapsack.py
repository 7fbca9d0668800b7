"""Tests for the knapsack solvers, including comparisons with brute force on small problems."""

from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
import pytest

from headroom.operators.knapsack import Knapsack, Plan, Constraints
from headroom.operators.packing import solve_packing
from headroom.operators.spaced_knapsack import SearchState, solve_spaced_knapsack
from headroom.operators.spacing import label_components
from headroom.sources.storage import create_local_table

NUM_ITEMS = 14
ALL_PLANS = np.array(list(product([0.0, 1.0], repeat=NUM_ITEMS)))
PRICES = (3, 8, 18)
DEFAULT_TERMS = Constraints(5_000_000, 1_000_000, (15_000, 40_000, 90_000), (20, 10))


def generate_knapsack_problem(seed):
    rng = np.random.default_rng(seed)
    items = pd.DataFrame(
        {
            "value": np.sort(rng.lognormal(3, 0.5, NUM_ITEMS))[::-1],
            "group": rng.choice(["east", "west"], NUM_ITEMS),
            "price": rng.choice(PRICES, NUM_ITEMS, p=[0.5, 0.3, 0.2]),
            "x": rng.uniform(0, 5, NUM_ITEMS),
            "y": rng.uniform(0, 5, NUM_ITEMS),
        }
    )
    return items, Constraints(
        int(rng.integers(35, 90)), int(rng.integers(5, 25)), PRICES, (2, 1)
    )


def assert_plan_near_optimal(plan, items, terms, spaced):
    prices = items["price"].to_numpy()
    feasible = spaced & (ALL_PLANS @ prices <= terms.budget)
    meets_floors = feasible.copy()
    for group in set(items["group"]):
        meets_floors &= (
            ALL_PLANS @ (prices * (items["group"] == group).to_numpy())
            >= terms.group_floor
        )
    for tier_price, min_count in zip(terms.prices[1:], terms.minimum_counts):
        meets_floors &= ALL_PLANS @ (prices == tier_price) >= min_count * (
            tier_price in prices
        )
    valid_mask = meets_floors if meets_floors.any() else feasible
    plan_index = sum(2 ** (NUM_ITEMS - 1 - row) for row in plan.rows)
    values = ALL_PLANS @ items["value"].to_numpy()
    assert plan.floors_met == meets_floors.any()
    assert valid_mask[plan_index]
    assert values[plan_index] >= 0.95 * values[valid_mask].max()
    return values[valid_mask].max()


@pytest.mark.parametrize("seed", range(100))
def test_plan_without_spacing(seed):
    items, terms = generate_knapsack_problem(seed)
    plan = Knapsack(items, terms).best_plan(np.arange(NUM_ITEMS))
    assert_plan_near_optimal(
        plan, items, terms, spaced=np.ones(len(ALL_PLANS), dtype=bool)
    )


def assert_selection_near_optimal(selection, items, terms):
    x = items["x"].to_numpy()
    y = items["y"].to_numpy()
    conflicts = np.triu(np.hypot(x[:, None] - x, y[:, None] - y) <= 1, k=1)
    spaced = ((ALL_PLANS @ conflicts) * ALL_PLANS).sum(axis=1) == 0
    assert selection.is_settled
    optimum = assert_plan_near_optimal(
        Plan(selection.floors_met, selection.value, selection.items),
        items,
        terms,
        spaced,
    )
    assert selection.bound >= optimum * (1 - 1e-9)


@pytest.mark.parametrize("seed", range(100))
def test_plan_with_spacing(seed):
    items, terms = generate_knapsack_problem(seed)
    x = items["x"].to_numpy()
    y = items["y"].to_numpy()
    components = label_components(
        np.argwhere(np.hypot(x[:, None] - x, y[:, None] - y) <= 1), NUM_ITEMS
    )
    candidates = items.assign(item=range(NUM_ITEMS), cell_x=x // 0.7, cell_y=y // 0.7)
    blocks = [block for _, block in candidates.groupby(components % 3)]
    selection = SearchState(terms, spacing=1).run(
        lambda f, combine: reduce(combine, map(f, blocks)),
        NUM_ITEMS,
        candidates[:0],
        1 << 21,
    )
    assert_selection_near_optimal(selection, items, terms)


@pytest.mark.parametrize("seed", range(6))
def test_plan_with_nearly_colocated_item_pairs(spark, seed):
    """Pairs are about one minimum spacing apart, so conflicts depend on which item of each pair is selected."""
    items, terms = generate_knapsack_problem(seed)
    jitter = np.random.default_rng(seed).uniform(-0.01, 0.01, NUM_ITEMS)
    items = items.assign(
        item=range(NUM_ITEMS),
        x=np.arange(NUM_ITEMS) % 7 + jitter,
        y=0.0,
        value=items["value"].round(),
    )
    assert_selection_near_optimal(
        solve_spaced_knapsack(spark.createDataFrame(items), terms, spacing=1),
        items,
        terms,
    )


@pytest.mark.parametrize("seed", range(5))
def test_approximate_packing_of_dense_component_is_near_optimal_and_bounded(seed):
    rng = np.random.default_rng(seed)
    items = pd.DataFrame(rng.uniform(0, [5, 3], (90, 2)), columns=["x", "y"]).assign(
        worth=rng.lognormal(0, 0.5, 90)
    )
    (exact, optimum), (packing, bound) = (
        solve_packing(items, 1, work_limit) for work_limit in (1 << 30, 1 << 11)
    )
    x = packing["x"].to_numpy()
    y = packing["y"].to_numpy()
    assert exact["worth"].sum() == pytest.approx(optimum)
    assert (np.hypot(x[:, None] - x, y[:, None] - y) <= 1).sum() == len(x)
    assert 0.95 * bound <= packing["worth"].sum() and optimum <= bound * (1 + 1e-9)


def test_floors_are_met_in_dense_area_with_low_value_group():
    rng = np.random.default_rng(0)
    x = rng.uniform(0, 7, 600)
    y = rng.uniform(0, 7, 600)
    is_low_value = rng.random(600) < 0.3
    columns = {
        "x": x,
        "y": y,
        "group": is_low_value,
        "price": 3,
        "value": rng.lognormal(-2.0 * is_low_value, 0.7),
    }
    items = pd.DataFrame(columns).assign(
        item=range(600), cell_x=x // 0.7, cell_y=y // 0.7
    )
    selection = SearchState(Constraints(300, 66, PRICES, (0, 0)), 1).run(
        lambda f, _: f(items), 600, items[:0], 1 << 17
    )
    assert (
        selection.floors_met
        and items.loc[selection.items].groupby("group").price.sum().min() >= 66
    )


def create_spatial_items_df(spark, rows, price=3):
    items_df = create_local_table(
        spark, rows, "item string, value double, x double, y double"
    )
    return items_df.selectExpr("*", "'all' AS group", f"{price} AS price")


def test_prefers_two_outer_items_over_central_cluster(spark):
    cluster = [(f"crowd {i}", 100.0 + i, 0.0, 0.0) for i in range(20)]
    rows = [
        *cluster,
        ("east flank", 90.0, 0.9, 0.0),
        ("west flank", 90.0, -0.9, 0.0),
        ("remote", 1.0, 50.0, 0.0),
    ]
    selection = solve_spaced_knapsack(
        create_spatial_items_df(spark, rows),
        Constraints(9, 0, PRICES, (0, 0)),
        spacing=1,
    )
    assert set(selection.items) == {"east flank", "west flank", "remote"}


@pytest.mark.parametrize(
    ("side", "seed", "outpost"),
    [(12, 0, None), (12, 1, None), (20, 0, None), (12, 2, -14_100.0)],
)
def test_selects_checkerboard_pattern_on_regular_grid(spark, side, seed, outpost):
    """Only a near-perfect checkerboard meets the floor. The distant item shifts a four-tile corner onto the grid."""
    values = np.random.default_rng(seed).uniform(100, 110, side * side)
    grid_x, grid_y = np.divmod(np.arange(side * side), side)
    rows = list(
        zip(map(str, range(side * side)), values, 400.0 * grid_x, 400.0 * grid_y)
    )
    rows += [("outpost", 1.0, outpost, outpost)] if outpost else []
    selection = solve_spaced_knapsack(
        create_spatial_items_df(spark, rows, 15_000), DEFAULT_TERMS, spacing=500
    )
    selected = np.array([int(item) for item in selection.items if item != "outpost"])
    distances = abs(grid_x[selected, None] - grid_x[selected]) + abs(
        grid_y[selected, None] - grid_y[selected]
    )
    checkerboard_value = max(
        values[(grid_x + grid_y) % 2 == parity].sum() for parity in (0, 1)
    )
    assert selection.floors_met and selection.is_settled and 1 not in distances
    assert (
        selection.bound >= checkerboard_value * (1 - 1e-9)
        and values[selected].sum() >= 0.95 * checkerboard_value
    )


def test_dense_area_is_solved_from_bounded_candidate_set(spark):
    """A third of the items share one location, and the spacing constraint makes the floor infeasible."""
    coord_expr = "IF(id % 3 = 0, 0, pmod(xxhash64(id, {}), 3000) / 1000)"
    items_df = spark.range(60_000).selectExpr(
        "string(id) AS item",
        "exp(pmod(xxhash64(id), 1000) / 200) AS value",
        f"{coord_expr.format(1)} AS x",
        f"{coord_expr.format(2)} AS y",
        "'all' AS group",
        "3 AS price",
    )
    selection = solve_spaced_knapsack(
        items_df, Constraints(24, 100, PRICES, (0, 0)), spacing=1
    )
    assert (
        len(selection.items) == 8
        and selection.floors_ruled_out
        and selection.is_settled
    )


@pytest.mark.parametrize("streets", [1, 40])
def test_prefers_compatible_pair_over_higher_value_neighbour(spark, streets):
    street_items = [
        ("first", 100.0, 5.0),
        ("second", 101.0, 20.0),
        ("last", 100.0, 510.0),
    ]
    rows = [
        (f"{name} {street}", value, x, 2000.0 * street)
        for street in range(streets)
        for name, value, x in street_items
    ]
    selection = solve_spaced_knapsack(
        create_spatial_items_df(spark, rows, 15_000), DEFAULT_TERMS, spacing=500
    )
    assert (
        selection.value == 200 * streets
        and selection.floors_met == (streets == 40)
        and selection.is_settled
    )


@pytest.mark.parametrize(
    ("rings", "terms"), [(1, Constraints(15, 7, PRICES, (0, 0))), (30, DEFAULT_TERMS)]
)
def test_disjoint_cycles_are_solved_independently(spark, rings, terms):
    """Only two items of a 5-cycle can be selected. The LP relaxation allows 2.5, which would meet the floor."""
    vertices = [
        (0.8 * np.cos(angle), 0.8 * np.sin(angle))
        for angle in np.arange(5) * 2 * np.pi / 5
    ]
    rows = [
        (f"{ring} {i}", 1.0, x + 10 * ring, y)
        for ring in range(rings)
        for i, (x, y) in enumerate(vertices)
    ]
    selection = solve_spaced_knapsack(
        create_spatial_items_df(spark, rows, terms.prices[0]),
        terms,
        spacing=1,
        widenings=0,
    )
    assert (
        len(selection.items) == 2 * rings
        and selection.floors_ruled_out
        and selection.is_settled
    )


def test_non_candidates_count_towards_bound_and_are_added_on_widening(spark):
    """Only the lowest-value item in the cluster does not conflict with the far item."""
    rows = [
        *((f"crowd {i}", 100.0 + i, 0.3, 0.1) for i in range(1, 9)),
        ("least", 100.0, 0.1, 0.1),
    ]
    items_df = create_spatial_items_df(spark, [*rows, ("far", 90.0, 1.2, 0.1)])
    terms = Constraints(9, 6, PRICES, (0, 0))
    initial, widened = (
        solve_spaced_knapsack(items_df, terms, 1, widenings) for widenings in (0, 2)
    )
    assert initial.bound >= 190 and not (
        initial.floors_met or initial.floors_ruled_out or initial.is_settled
    )
    assert (
        set(widened.items) == {"least", "far"}
        and widened.floors_met
        and widened.is_settled
    )
