"""Knapsack selection under a budget, floor constraints and a minimum distance between selected items.

Spacing is a local constraint, while the budget and floors are global. Lagrangian relaxation replaces the few global
constraints with multipliers, so each connected component of the conflict graph can be solved in parallel. Each pass
yields an upper bound and a conflict-free set of items, from which a plan only has to take the top items per group and
price. If an optimality gap remains, the packing options of each component are enumerated and combined.

The search starts with the top items of each group and price as contenders. The other items are not discarded: the best
of them count towards every bound as if they had no conflicts, and the shortlist is widened while the plan is unsettled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.ml.blocks import Blocks
from headroom.operators.estimates import BoundedEstimates
from headroom.operators.knapsack import NEAR_OPTIMAL_RATIO, Knapsack, Constraints
from headroom.operators.packing import PackingEnumerator, PackingOptions, solve_packing
from headroom.operators.ranking import top_n_per_group
from headroom.operators.spacing import (
    CELL_COLS,
    with_grid_cell,
    with_connected_components,
)
from headroom.session import run_concurrently, get_task_count
from headroom.sources.storage import materialize

# Ratios of plan value to upper bound: the minimum to accept a plan, and the target when tuning multipliers.
GOOD_ENOUGH, _AIM = 0.95, 0.99
_MIN_IMPROVEMENT = 1e-3
_PRICE_STEPS, _RAISES = 300, 16
_INITIAL_SEARCH_LIMIT = 1 << 17
_CLASS_COLS = ["group", "price"]

# A map-reduce pass: applies a function to each block of whole components, then merges the results pairwise.
ComponentPass = Callable[[Callable[[Any], Any], Callable[[Any, Any], Any]], Any]


@dataclass(frozen=True)
class Selection:
    """The selected items, with their optimality bound and feasibility status.

    ``bound`` is an upper bound on the value of any plan under the enforced constraints. If the floors are not met,
    ``floors_ruled_out`` distinguishes proven infeasibility from a failure to find a feasible plan.
    """

    items: list
    value: float
    bound: float
    floors_met: bool
    floors_ruled_out: bool = False

    @property
    def proven_share(self) -> float:
        return min(self.value / self.bound, 1.0) if self.bound > 0 else 1.0

    @property
    def is_settled(self) -> bool:
        return (
            self.floors_met or self.floors_ruled_out
        ) and self.proven_share >= GOOD_ENOUGH


def solve_spaced_knapsack(
    items: DataFrame | BoundedEstimates,
    terms: Constraints,
    spacing: float,
    widenings: int = 2,
    value: str = "value",
) -> Selection:
    """Select items located at ``x`` and ``y``, always satisfying budget and spacing. ``value`` may be a SQL expression.

    Retries up to ``widenings`` times, each with 4x the contenders and 8x the search limit. The problem is NP-hard, so
    ``is_settled`` may still be false afterwards; the bound covers all items regardless.
    """
    estimates = (
        items if isinstance(items, BoundedEstimates) else BoundedEstimates(items)
    )
    search = SearchState(terms, spacing)
    for level in range(widenings + 1):
        shortlist = estimates.settle(
            partial(
                _build_shortlist, value=value, terms=terms, spacing=spacing, level=level
            )
        )
        contenders, proxies = run_concurrently(
            shortlist.sparkSession,
            partial(_assign_blocks, shortlist.where("is_contender"), spacing),
            shortlist.where("NOT is_contender").toPandas,
        )
        with Blocks(contenders, block_key="block") as blocks:
            if not blocks.rows:
                return Selection([], 0.0, 0.0, floors_met=True)
            if search.run(
                blocks.reduce, blocks.rows, proxies, _INITIAL_SEARCH_LIMIT * 8**level
            ).is_settled:
                break
    return search.selection


def _build_shortlist(
    items: DataFrame, value: str, terms: Constraints, spacing: float, level: int
) -> DataFrame:
    """Return the contenders, plus enough of the next best items to act as proxies for the rest in upper bounds.

    Cells are small enough that a plan holds at most one item from each, so a cell's best non-contender represents all
    lower-ranked ones. The budget also caps the items per (group, price) class, so that many proxies cover the class.
    """
    max_per_cell = 4 * 4**level
    budget_factor = 2 * 4**level
    order = [F.desc("value"), "item"]
    max_count_expr = f"({terms.budget} DIV price + 1)"
    gridded = with_grid_cell(
        items.selectExpr("item", *_CLASS_COLS, f"{value} AS value", "x", "y"),
        0.7 * spacing,
    )
    top_per_cell = top_n_per_group(
        gridded, [*_CLASS_COLS, *CELL_COLS], order, max_per_cell + 1
    ).withColumnRenamed("position", "place")
    ranked = top_n_per_group(
        top_per_cell,
        _CLASS_COLS,
        order,
        (budget_factor + 1) * (terms.budget // terms.prices[0] + 1),
    )
    return ranked.where(
        f"position <= {budget_factor + 1} * {max_count_expr}"
    ).selectExpr(
        *gridded.columns,
        f"place <= {max_per_cell} AND position <= {budget_factor} * {max_count_expr} AS is_contender",
    )


def _assign_blocks(contenders: DataFrame, spacing: float) -> DataFrame:
    block = F.pmod(
        F.xxhash64("component"), F.lit(get_task_count(contenders.sparkSession))
    )
    return materialize(
        with_connected_components(contenders, spacing, "item").withColumn(
            "block", block
        )
    )


class SearchState:
    """Tracks the best plan and tightest upper bounds so far. The number of items held is bounded by the budget."""

    def __init__(self, terms: Constraints, spacing: float):
        self.terms, self.spacing = terms, spacing
        self.best = Selection([], 0.0, math.inf, floors_met=False)
        # Upper bounds keyed by whether floors are enforced. A negative bound means the problem is infeasible.
        self.bounds = {True: math.inf, False: math.inf}
        self.leaders = pd.DataFrame()

    @property
    def selection(self) -> Selection:
        best = self.best
        return Selection(
            best.items,
            best.value,
            self.bounds[best.floors_met],
            best.floors_met,
            self.bounds[True] < 0,
        )

    def run(
        self,
        map_reduce: ComponentPass,
        contenders: int,
        proxies: pd.DataFrame,
        search_limit: int,
    ) -> Selection:
        select_top = partial(_select_affordable_items, self.terms)
        self.leaders = select_top(
            map_reduce(lambda block: select_top(pd.DataFrame(block)), select_top),
            proxies,
        )
        relaxed_plan = self._plan(self.leaders)
        self._lower(True, relaxed_plan.bound if relaxed_plan.floors_met else -1.0)
        self._lower(
            False,
            (
                self.leaders["value"].sum()
                if relaxed_plan.floors_met
                else relaxed_plan.bound
            ),
        )
        multipliers = self._adjust_prices(
            map_reduce, proxies, search_limit, with_floors=True
        )
        if not self.best.floors_met:
            budget_multipliers = self._adjust_prices(
                map_reduce, proxies, search_limit, with_floors=False
            )
            multipliers = multipliers if self.bounds[True] >= 0 else budget_multipliers
        if not self.selection.is_settled:
            self._combine(
                map_reduce,
                multipliers,
                max(search_limit // 8 // contenders, 1),
                sees_all=proxies.empty,
            )
        return self.selection

    def _adjust_prices(
        self,
        map_reduce: ComponentPass,
        proxies: pd.DataFrame,
        search_limit: int,
        with_floors: bool,
    ) -> np.ndarray:
        """Iteratively tune the multipliers, moving the bound implied by past packings towards the best plan's value."""
        constraints = _LinearConstraints.of(self.leaders, self.terms, with_floors)
        spacing = self.spacing
        multipliers, packings, num_increases = np.zeros(len(constraints.amounts)), [], 0

        def solve_block(block: dict) -> tuple[pd.DataFrame, float]:
            packing, surplus = solve_packing(
                constraints.priced(_rank_items(pd.DataFrame(block)), multipliers),
                spacing,
                search_limit,
            )
            return _select_affordable_items(constraints.terms, packing), surplus

        def merge_results(left: tuple, right: tuple) -> tuple[pd.DataFrame, float]:
            return (
                _select_affordable_items(constraints.terms, left[0], right[0]),
                left[1] + right[1],
            )

        while 0 <= (prev_bound := self.bounds[with_floors]) and _plan_sort_key(
            self.best
        ) < (with_floors, _AIM * prev_bound):
            packed_items, surplus = map_reduce(solve_block, merge_results)
            top_proxies = (
                constraints.priced(proxies, multipliers)
                .sort_values("worth", ascending=False)
                .drop_duplicates(CELL_COLS)
            )
            self._lower(
                with_floors,
                surplus
                + top_proxies["worth"].clip(0).sum()
                + multipliers @ constraints.limits,
            )
            self.best = max(self.best, self._plan(packed_items), key=_plan_sort_key)
            combined = _rank_items(packed_items, top_proxies)
            latest = combined["value"].to_numpy(), constraints.weights[
                :, None
            ] * constraints.usage(combined)
            has_improved = (
                not packings
                or _compute_max_surplus([latest], multipliers)[0]
                > (1 + _MIN_IMPROVEMENT)
                * _compute_max_surplus(packings, multipliers)[0]
            )
            packings.append(latest)
            is_stalled = (
                not has_improved
                and self.bounds[with_floors] >= (1 - _MIN_IMPROVEMENT) * prev_bound
            )
            if self.best.floors_met >= with_floors:
                if is_stalled:
                    break
                multipliers = _optimise_multipliers(
                    packings, constraints.limits, multipliers, self.best.value
                )
            elif not (is_stalled or num_increases):
                multipliers = _optimise_multipliers(
                    packings,
                    constraints.limits,
                    multipliers,
                    -0.1 * self.leaders["value"].sum(),
                )
            elif (num_increases := num_increases + 1) <= _RAISES:
                # The packings meet the floors only on average, so penalise violations until they outweigh item values.
                is_violated = (
                    constraints.weights * constraints.usage(packed_items).sum(axis=1)
                    > constraints.limits
                )
                multipliers = (
                    multipliers
                    + is_violated
                    * (constraints.weights < 0)
                    * (multipliers + packed_items["value"].mean())
                    / 4
                )
            else:
                break
        return multipliers

    def _combine(
        self,
        map_reduce: ComponentPass,
        multipliers: np.ndarray,
        max_options: int,
        sees_all: bool,
    ) -> None:
        constraints = _LinearConstraints.of(
            self.leaders, self.terms, with_floors=self.bounds[True] >= 0
        )
        spacing = self.spacing
        enumerator = PackingEnumerator(
            constraints.amounts,
            tuple((multipliers * constraints.weights).tolist()),
            max_options,
        )

        def enumerate_options(block: dict) -> PackingOptions:
            items = _rank_items(pd.DataFrame(block))
            return enumerator.options(items, constraints.usage(items), spacing)

        options, is_exhaustive = map_reduce(enumerate_options, enumerator.combined)
        plans = (
            Selection(
                sorted(selected),
                value,
                value,
                self.bounds[True] >= 0 and usage[1:] == constraints.amounts[1:],
            )
            for (_, usage), (value, selected) in options.items()
        )
        self.best = max([self.best, *plans], key=_plan_sort_key)
        if is_exhaustive and sees_all:
            self._lower(self.best.floors_met, self.best.value)
            self._lower(True, math.inf if self.best.floors_met else -1.0)

    def _lower(self, with_floors: bool, bound: float) -> None:
        self.bounds[with_floors] = min(self.bounds[with_floors], float(bound))

    def _plan(self, items: pd.DataFrame) -> Selection:
        """Solve the knapsack ignoring spacing. Floors apply to all groups and prices, even those not in ``items``."""
        class_rows = self.leaders.drop_duplicates(_CLASS_COLS)
        ranked = _rank_items(
            items.assign(is_offered=True), class_rows.assign(is_offered=False)
        )
        plan = Knapsack(ranked, self.terms).best_plan(
            np.flatnonzero(ranked["is_offered"])
        )
        bound = plan.value / NEAR_OPTIMAL_RATIO if plan.floors_met else plan.value
        return Selection(
            ranked["item"].iloc[plan.rows].tolist(),
            float(plan.value),
            bound,
            plan.floors_met,
        )


@dataclass(frozen=True)
class _LinearConstraints:
    """The budget, group floors and minimum counts for each price above the cheapest, stored as ``amounts``.

    Multiplying by ``weights`` normalises them all to upper ``limits`` on spend, in units of the cheapest price.
    """

    terms: Constraints
    groups: list
    amounts: tuple[float, ...]

    @classmethod
    def of(
        cls, items: pd.DataFrame, terms: Constraints, with_floors: bool
    ) -> _LinearConstraints:
        groups = sorted(set(items["group"]))
        prices = set(items["price"])
        min_counts = [
            count * (tier_price in prices)
            for tier_price, count in zip(terms.prices[1:], terms.minimum_counts)
        ]
        floors = (
            floor * with_floors
            for floor in (*[terms.group_floor] * len(groups), *min_counts)
        )
        return cls(terms, groups, (terms.budget, *floors))

    @property
    def weights(self) -> np.ndarray:
        return (
            -np.array([-1, *[1] * len(self.groups), *self.terms.prices[1:]])
            / self.terms.prices[0]
        )

    @property
    def limits(self) -> np.ndarray:
        return self.weights * self.amounts

    def usage(self, items: pd.DataFrame) -> np.ndarray:
        price = items["price"].to_numpy()
        group_spend = (
            price * (items["group"] == group).to_numpy() for group in self.groups
        )
        return np.array(
            [
                price,
                *group_spend,
                *(price == tier_price for tier_price in self.terms.prices[1:]),
            ],
            np.int64,
        )

    def priced(self, items: pd.DataFrame, multipliers: np.ndarray) -> pd.DataFrame:
        return items.assign(
            worth=items["value"] - multipliers * self.weights @ self.usage(items)
        )


def _plan_sort_key(plan: Selection) -> tuple[bool, float]:
    return plan.floors_met, plan.value


def _rank_items(*parts: pd.DataFrame) -> pd.DataFrame:
    items = pd.concat([part for part in parts if len(part)] or parts[:1])
    return items.sort_values(
        ["value", "item"], ascending=[False, True], ignore_index=True
    )


def _select_affordable_items(terms: Constraints, *parts: pd.DataFrame) -> pd.DataFrame:
    """For each group and price, deduplicate by cell and keep the top items that fit the budget, plus one more."""
    ranked = _rank_items(*parts).drop_duplicates([*_CLASS_COLS, *CELL_COLS])
    return ranked[
        ranked.groupby(_CLASS_COLS).cumcount() * ranked["price"] <= terms.budget
    ]


def _compute_max_surplus(
    packings: list[tuple[np.ndarray, np.ndarray]], multipliers: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the largest sum of positive reduced values in any packing, and the constraint usage of those items."""
    reduced_values = [values - multipliers @ usage for values, usage in packings]
    totals = [np.maximum(reduced, 0).sum() for reduced in reduced_values]
    best_idx = totals.index(max(totals))
    return totals[best_idx], packings[best_idx][1] @ (reduced_values[best_idx] > 0)


def _optimise_multipliers(
    packings: list, limits: np.ndarray, multipliers: np.ndarray, target: float
) -> np.ndarray:
    """Run projected subgradient descent on the multipliers, with decaying steps towards ``target`` (Polyak, 1969)."""
    best = math.inf, multipliers
    for step in range(_PRICE_STEPS):
        surplus, usage = _compute_max_surplus(packings, multipliers)
        bound = surplus + multipliers @ limits
        subgradient = np.where(
            (multipliers > 0) | (usage > limits + 1e-9), usage - limits, 0
        )
        best = min(best, (bound, multipliers), key=lambda result: result[0])
        if bound <= target or subgradient @ subgradient < 1e-12:
            break
        multipliers = (
            multipliers
            + 1.5
            * 0.98**step
            * (bound - target)
            / (subgradient @ subgradient)
            * subgradient
        ).clip(0)
    return best[1]
