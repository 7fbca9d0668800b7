"""Knapsack solver with a budget, a spending floor per group and minimum counts per price tier.

Items are rows with ``item``, ``group``, ``price`` and a positive ``value``, in one of three price tiers. Within each
(group, price) class, an optimal plan takes the highest-value items, and never more than the budget allows. Spark can
therefore prune each class to that many rows without losing an optimal plan. This leaves one count to choose per class,
so the search space depends on the budget rather than on the data size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.operators.ranking import top_n_per_group
from headroom.session import get_task_count

# A plan that satisfies the floors is accepted once it is proven to reach this fraction of the optimal value.
NEAR_OPTIMAL_RATIO = 0.98


@dataclass(frozen=True)
class Constraints:
    """Knapsack constraints. ``prices`` must be ascending; ``minimum_counts`` apply to the middle and top tiers.

    A floor or minimum applies only if some item has that group or price.
    """

    budget: int
    group_floor: float
    prices: tuple[int, int, int]
    minimum_counts: tuple[int, int]


@dataclass(frozen=True, order=True)
class Plan:
    """Selected items, by row index. Plans are ordered by whether they satisfy the floors, then by value."""

    floors_met: bool
    value: float
    rows: np.ndarray = field(compare=False)


def shortlist_affordable_items(
    items_df: DataFrame, problem_keys: Sequence[str], terms: Constraints
) -> DataFrame:
    """Return the highest-value items that fit the budget for each problem, group and price."""
    order = [F.desc("value"), "item"]
    ranked_df = top_n_per_group(
        items_df,
        [*problem_keys, "group", "price"],
        order,
        terms.budget // terms.prices[0] + 1,
    )
    return ranked_df.where(f"(position - 1L) * price <= {terms.budget}").drop(
        "position"
    )


def solve_knapsacks(
    items_df: DataFrame, problem_keys: Sequence[str], scenarios: Sequence[Constraints]
) -> DataFrame:
    """Solve every problem under each scenario in a single job. Scenarios must have distinct budgets.

    Returns the selected rows with ``budget`` and ``floors_met``. Infeasible floors are ignored.
    """
    by_budget = {terms.budget: terms for terms in scenarios}
    candidates_df = shortlist_affordable_items(
        items_df, problem_keys, by_budget[max(by_budget)]
    ).withColumns(
        {
            "budget": F.explode(F.lit(list(by_budget)).cast("array<bigint>")),
            "floors_met": F.lit(False),
        }
    )

    def solve(candidates_pdf: pd.DataFrame) -> pd.DataFrame:
        ranked_pdf = candidates_pdf.sort_values(
            ["value", "item"], ascending=[False, True]
        )
        plan = Knapsack(ranked_pdf, by_budget[ranked_pdf["budget"].iloc[0]]).best_plan(
            np.arange(len(ranked_pdf))
        )
        return ranked_pdf.iloc[plan.rows].assign(floors_met=plan.floors_met)

    keys = [*problem_keys, "budget"]
    partitioned_df = candidates_df.repartition(
        get_task_count(items_df.sparkSession), *keys
    )
    return partitioned_df.groupBy(*keys).applyInPandas(solve, candidates_df.schema)


class Knapsack:
    """Solver for one problem's candidate items, which must be sorted by descending value."""

    def __init__(self, items_pdf: pd.DataFrame, terms: Constraints):
        self.terms = terms
        self.prices = np.array(terms.prices)
        self.value = items_pdf["value"].to_numpy()
        self.tier = np.searchsorted(self.prices, items_pdf["price"].to_numpy())
        self.group, self.group_names = pd.factorize(items_pdf["group"], sort=True)
        self.minimum_counts = np.array(terms.minimum_counts) * np.isin(
            [1, 2], self.tier
        )

    def best_plan(self, candidates: np.ndarray) -> Plan:
        """Return a plan over ``candidates`` (ascending row indices) that satisfies the floors whenever feasible.

        With floors, branch and bound bisects the count ranges until the plan is proven near-optimal. Without floors,
        the plan is optimal.
        """
        classes = [
            [
                candidates[
                    (self.group[candidates] == group) & (self.tier[candidates] == tier)
                ]
                for tier in range(3)
            ]
            for group in range(len(self.group_names))
        ]
        values = [[self.value[rows] for rows in group] for group in classes]
        max_counts = np.minimum(
            [[len(rows) for rows in group] for group in classes],
            self.terms.budget // self.prices,
        )
        best = self._completed(candidates[:0], candidates, floors_met=False)
        ranges = [(np.zeros_like(max_counts), max_counts)]
        while ranges:
            lower, upper = ranges.pop()
            bracket = _LagrangianSearch(
                values, lower, upper, self.terms, self.minimum_counts
            ).bracket()
            if bracket is None:
                continue
            selected = [
                rows[:n]
                for group, counts in zip(classes, bracket.fitting)
                for rows, n in zip(group, counts)
            ]
            best = max(
                best,
                self._completed(np.concatenate(selected), candidates, floors_met=True),
            )
            if best.value < NEAR_OPTIMAL_RATIO * bracket.bound:
                excess = bracket.too_dear - bracket.fitting
                branch_mask = (
                    np.arange(excess.size).reshape(excess.shape) == excess.argmax()
                )
                mid = bracket.fitting + (excess - 1) // 2
                ranges += [
                    (lower, np.where(branch_mask, mid, upper)),
                    (np.where(branch_mask, mid + 1, lower), upper),
                ]
        return best

    def _completed(
        self, selected: np.ndarray, candidates: np.ndarray, floors_met: bool
    ) -> Plan:
        remaining_budget = self.terms.budget - self.prices[self.tier[selected]].sum()
        rows = np.concatenate(
            [
                selected,
                self._best_for(
                    remaining_budget,
                    np.setdiff1d(candidates, selected, assume_unique=True),
                ),
            ]
        )
        return Plan(floors_met, self.value[rows].sum(), rows)

    def _best_for(self, budget: int, candidates: np.ndarray) -> np.ndarray:
        """Return the optimal rows within ``budget``, ignoring floors, by enumerating middle- and top-tier counts."""
        tiers = [
            candidates[self.tier[candidates] == tier][: budget // price]
            for tier, price in enumerate(self.prices)
        ]
        mid_top_counts = np.indices((len(tiers[1]) + 1, len(tiers[2]) + 1)).reshape(
            2, -1
        )
        bottom_counts = np.minimum(
            (budget - self.prices[1:] @ mid_top_counts) // self.prices[0], len(tiers[0])
        )
        combinations = np.vstack([bottom_counts, mid_top_counts])[:, bottom_counts >= 0]
        total_values = sum(
            _prefix_sums(self.value[rows])[counts]
            for rows, counts in zip(tiers, combinations)
        )
        return np.concatenate(
            [rows[:n] for rows, n in zip(tiers, combinations[:, total_values.argmax()])]
        )


@dataclass(frozen=True)
class _Bracket:
    """The best within-budget and over-budget counts, and an upper bound on the value achievable within budget."""

    fitting: np.ndarray
    too_dear: np.ndarray
    bound: float


class _LagrangianSearch:
    """Finds counts per group and price tier that satisfy every floor, using Lagrangian relaxation of the budget."""

    def __init__(
        self,
        values: list[list[np.ndarray]],
        lower: np.ndarray,
        upper: np.ndarray,
        terms: Constraints,
        tier_minimums: np.ndarray,
    ):
        self.terms = terms
        self.prices = np.array(terms.prices)
        self.values = [
            [ranked[:n] for ranked, n in zip(group, counts)]
            for group, counts in zip(values, upper)
        ]
        self.totals = [
            [_prefix_sums(ranked) for ranked in group] for group in self.values
        ]
        self.mixes = [self._mixes(*bounds) for bounds in zip(lower, upper)]
        # A DP state counts the middle- and top-tier items selected, or still required, capped at their minimums.
        shape = tier_minimums + 1
        states = np.indices(shape).reshape(2, -1)
        self.state_of = [
            np.ravel_multi_index(combinations[1:], shape, mode="clip")
            for combinations in self.mixes
        ]
        self.still_needed = np.ravel_multi_index(
            states[:, :, None] - states[:, None, :], shape, mode="clip"
        )

    def bracket(self) -> _Bracket | None:
        """Search for the Lagrange multiplier at which the best counts first fit the budget; None if infeasible."""
        budget = self.terms.budget
        cheapest = self._best_at(charge=1.0, value_weight=0.0)
        if cheapest is None or self._spend(cheapest) > budget:
            return None
        over_budget = self._best_at(charge=0.0)
        if self._spend(over_budget) <= budget:
            return _Bracket(over_budget, over_budget, self._value(over_budget))
        feasible = self._best_at(charge=2 * self._value(over_budget))
        while True:
            multiplier = (self._value(over_budget) - self._value(feasible)) / (
                self._spend(over_budget) - self._spend(feasible)
            )
            counts = self._best_at(multiplier)
            if (
                not self._spend(feasible)
                < self._spend(counts)
                < self._spend(over_budget)
            ):
                return _Bracket(
                    feasible,
                    over_budget,
                    self._value(feasible)
                    + multiplier * (budget - self._spend(feasible)),
                )
            feasible, over_budget = (
                (counts, over_budget)
                if self._spend(counts) <= budget
                else (feasible, counts)
            )

    def _mixes(self, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        """Enumerate a group's valid middle- and top-tier counts, with the bottom-tier count needed for its floor."""
        mid_top_counts = (
            np.indices(upper[1:] - lower[1:] + 1).reshape(2, -1) + lower[1:, None]
        )
        bottom_counts = (
            np.ceil(
                (self.terms.group_floor - self.prices[1:] @ mid_top_counts)
                / self.prices[0]
            )
            .clip(lower[0])
            .astype(int)
        )
        return np.vstack([bottom_counts, mid_top_counts])[:, bottom_counts <= upper[0]]

    def _best_at(self, charge: float, value_weight: float = 1.0) -> np.ndarray | None:
        """Return the counts maximizing weighted value minus ``charge`` * spend, by dynamic programming over groups."""
        best = np.full(len(self.still_needed), -np.inf)
        best[0] = 0.0
        steps = []
        for group, totals, combinations, states in zip(
            self.values, self.totals, self.mixes, self.state_of
        ):
            num_profitable = np.count_nonzero(
                value_weight * group[0] > charge * self.prices[0]
            )
            counts = np.vstack([combinations[0].clip(num_profitable), combinations[1:]])
            net = value_weight * sum(
                total[n] for total, n in zip(totals, counts)
            ) - charge * (self.prices @ counts)
            net_by_state = np.full(len(best), -np.inf)
            np.maximum.at(net_by_state, states, net)
            combined = best[self.still_needed] + net_by_state
            best = combined.max(axis=1)
            steps.append((combined.argmax(axis=1), counts, states, net))
        target_state = len(best) - 1
        if best[target_state] == -np.inf:
            return None
        selected_counts = []
        for backpointers, counts, states, net in reversed(steps):
            selected_counts.append(
                counts[
                    :,
                    np.where(
                        states == backpointers[target_state], net, -np.inf
                    ).argmax(),
                ]
            )
            target_state = self.still_needed[target_state, backpointers[target_state]]
        return np.array(selected_counts[::-1])

    def _spend(self, counts: np.ndarray) -> int:
        return int((counts * self.prices).sum())

    def _value(self, counts: np.ndarray) -> float:
        return sum(
            total[n]
            for totals, tier_counts in zip(self.totals, counts)
            for total, n in zip(totals, tier_counts)
        )


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0.0], np.cumsum(values)])
