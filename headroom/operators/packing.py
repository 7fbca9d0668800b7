"""Task-local packing (maximum-weight independent set) of conflict components by sweep-line dynamic programming.

Partial solutions that block the same later items have the same completions, so only the best is kept. This is exact
while the number of states fits the ``effort`` budget. Denser components first go through a clique relaxation, in which
a packing has at most one item per clique. That gives an upper bound and a small candidate set for a beam search.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice
from operator import add, mul

import numpy as np
import pandas as pd

from headroom.operators.spacing import label_components

_MIN_STATES = 16
_PRICING_BATCH_SIZE = 3000
_SUBGRADIENT_STEPS = 150
_MIN_CANDIDATE_SHARE = 0.05

# A map from (blocked-item bitmask, constraint usage) to (best value, items), and a flag that no state was pruned.
PackingOptions = tuple[dict[tuple[int, tuple], tuple[float, tuple]], bool]


def solve_packing(
    items: pd.DataFrame, spacing: float, effort: int
) -> tuple[pd.DataFrame, float]:
    """Return a maximal packing with a high total of positive ``worth``, and an upper bound on the optimum."""
    x, y, weights = (items[name].to_numpy() for name in ("x", "y", "worth"))
    preferred = np.zeros(len(items), bool)
    upper_bound = 0.0
    for component, conflict_masks in _iter_conflict_components(
        x, y, np.flatnonzero(weights > 0), spacing
    ):
        packing = _solve_by_sweep(
            component, weights, conflict_masks, effort, must_be_exact=True
        )
        if packing is None:
            batches = np.array_split(
                component, -(-len(component) // _PRICING_BATCH_SIZE)
            )
            fractions, bounds = zip(
                *(
                    _solve_clique_relaxation(x[rows], y[rows], weights[rows], spacing)
                    for rows in batches
                )
            )
            for rows, candidate_masks in _iter_conflict_components(
                x,
                y,
                component[np.concatenate(fractions) > _MIN_CANDIDATE_SHARE],
                spacing,
            ):
                preferred[
                    _solve_by_sweep(
                        rows, weights, candidate_masks, effort, must_be_exact=False
                    )
                ] = True
            upper_bound += sum(bounds)
        else:
            preferred[packing], upper_bound = True, upper_bound + weights[packing].sum()
    return (
        items.iloc[
            _select_spaced_greedily(x, y, np.lexsort([-weights, ~preferred]), spacing)
        ],
        upper_bound,
    )


@dataclass(frozen=True)
class PackingEnumerator:
    """Enumerates the best packing for each constraint usage vector. The first constraint is the budget.

    Usage is clipped to ``caps``, except that packings over budget are infeasible. If there are more than ``ways``
    options, only those with the highest value net of usage ``prices`` are kept.
    """

    caps: tuple[float, ...]
    prices: tuple[float, ...]
    ways: int

    def options(
        self, items: pd.DataFrame, usage: np.ndarray, spacing: float
    ) -> PackingOptions:
        records = list(zip(items["item"], items["value"], usage.T.tolist()))
        states, is_complete = {(0, (0,) * len(self.caps)): (0.0, ())}, True
        for component, conflict_masks in _iter_conflict_components(
            items["x"].to_numpy(), items["y"].to_numpy(), np.arange(len(items)), spacing
        ):
            for (item, value, item_usage), conflict_mask in zip(
                map(records.__getitem__, component), conflict_masks
            ):
                without_item = [
                    (blocked >> 1, used, best)
                    for (blocked, used), best in states.items()
                ]
                with_item = [
                    (
                        (blocked | conflict_mask) >> 1,
                        tuple(map(add, used, item_usage)),
                        (total + value, (*selected, item)),
                    )
                    for (blocked, used), (total, selected) in states.items()
                    if not blocked & 1
                ]
                states, is_complete = self._best_of(
                    without_item + with_item, is_complete
                )
        return states, is_complete

    def combined(self, left: PackingOptions, right: PackingOptions) -> PackingOptions:
        """Combine two option sets. Both are sorted best first, so only pairs with a small rank product are tried."""
        right_states = list(right[0].items())
        pairs = [
            (
                0,
                tuple(map(add, used, right_used)),
                (total + right_total, selected + right_selected),
            )
            for rank, ((_, used), (total, selected)) in enumerate(left[0].items(), 1)
            for (_, right_used), (right_total, right_selected) in right_states[
                : self.ways // rank
            ]
        ]
        return self._best_of(
            pairs,
            left[1] and right[1] and len(pairs) == len(left[0]) * len(right_states),
        )

    def _best_of(
        self, candidates: Iterable[tuple[int, tuple, tuple]], is_complete: bool
    ) -> PackingOptions:
        states = {}
        for blocked, used, best in candidates:
            key = blocked, tuple(map(min, used, self.caps))
            if used[0] <= self.caps[0] and best >= states.get(key, best):
                states[key] = best
        ranked = sorted(
            states.items(),
            key=lambda entry: sum(map(mul, self.prices, entry[0][1])) - entry[1][0],
        )
        return dict(ranked[: self.ways]), is_complete and len(states) <= self.ways


def _solve_by_sweep(
    rows: np.ndarray,
    weights: np.ndarray,
    conflict_masks: list,
    effort: int,
    must_be_exact: bool,
) -> np.ndarray | None:
    states, max_states = {0: (0.0, 0)}, max(effort // len(rows), _MIN_STATES)
    for index, (weight, conflict_mask) in enumerate(
        zip(weights[rows].tolist(), conflict_masks)
    ):
        transitions = [
            (total, blocked >> 1, selected)
            for blocked, (total, selected) in states.items()
        ]
        unblocked = (
            (blocked, *best) for blocked, best in states.items() if not blocked & 1
        )
        transitions += [
            (total + weight, (blocked | conflict_mask) >> 1, selected | 1 << index)
            for blocked, total, selected in unblocked
        ]
        states = {}
        for total, blocked, selected in sorted(transitions, reverse=True):
            states.setdefault(blocked, (total, selected))
        if len(states) > max_states and must_be_exact:
            return None
        states = dict(islice(states.items(), max_states))
    return rows[[states[0][1] >> index & 1 == 1 for index in range(len(rows))]]


def _solve_clique_relaxation(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, spacing: float
) -> tuple[np.ndarray, float]:
    """Return an approximate fractional solution (at most 1 per clique) and an upper bound, using primal-dual updates.

    Any non-negative duals give a valid bound: a packing incurs each at most once, plus its items' reduced weights.
    """
    conflicts = np.array(
        [
            np.sqrt((x - item_x) ** 2 + (y - item_y) ** 2) <= spacing
            for item_x, item_y in zip(x, y)
        ]
    )
    fractions = np.ones(len(x))
    penalties = np.zeros(len(x))
    cliques = []
    duals = np.empty(0)
    upper_bound = np.inf
    while True:
        cliques += sorted(_find_violated_cliques(conflicts, fractions) - set(cliques))
        sizes = np.array(list(map(len, cliques)), int)
        member_ids = np.fromiter(chain.from_iterable(cliques), int)
        clique_ids = np.repeat(np.arange(len(sizes)), sizes)
        duals = np.pad(duals, (0, len(sizes) - len(duals)))
        step_sizes = 1 / (
            weights.mean() * np.bincount(member_ids, minlength=len(x)).clip(1)
        )
        for _ in range(_SUBGRADIENT_STEPS):
            next_fractions = (fractions + step_sizes * (weights - penalties)).clip(0, 1)
            duals = (
                duals
                + weights.mean()
                / sizes
                * (
                    np.bincount(
                        clique_ids, (2 * next_fractions - fractions)[member_ids]
                    )
                    - 1
                )
            ).clip(0)
            fractions = next_fractions
            penalties = np.bincount(member_ids, duals[clique_ids], len(x))
        previous_bound = upper_bound
        upper_bound = min(
            upper_bound, duals.sum() + (weights - penalties).clip(0).sum()
        )
        if upper_bound > 0.999 * previous_bound:
            return fractions, upper_bound


def _find_violated_cliques(
    conflicts: np.ndarray, fractions: np.ndarray
) -> set[tuple[int, ...]]:
    """Find cliques whose fractions sum to more than 1, growing one greedily from each item, largest fraction first."""
    order = np.argsort(-fractions, kind="stable")
    rows = np.packbits(conflicts[np.ix_(order, order)], axis=1, bitorder="little")
    neighbours = [
        int.from_bytes(row, "little") & ~(1 << index) for index, row in enumerate(rows)
    ]
    cliques = set()
    for start in range(np.count_nonzero(fractions)):
        members, candidates = [start], neighbours[start]
        while candidates:
            members.append((candidates & -candidates).bit_length() - 1)
            candidates &= neighbours[members[-1]]
        if fractions[order[members]].sum() > 1.001:
            cliques.add(tuple(sorted(order[members].tolist())))
    return cliques


def _iter_conflict_components(
    x: np.ndarray, y: np.ndarray, rows: np.ndarray, spacing: float
) -> Iterator[tuple[np.ndarray, list[int]]]:
    """Yield each connected component's rows, sorted along its longer axis, with a conflict bitmask per row."""
    rows = rows[np.argsort(x[rows], kind="stable")]
    edges = [
        np.argwhere([mask]) + index
        for index, mask in enumerate(_iter_conflicts(x[rows], y[rows], spacing))
    ]
    labels = label_components(
        np.concatenate([np.empty((0, 2), int), *edges]), len(rows)
    )
    for _, indices in sorted(pd.Series(labels).groupby(labels).indices.items()):
        cross_axis, sweep_axis = sorted(
            (x, y), key=lambda axis: np.ptp(axis[rows[indices]])
        )
        component = rows[indices][
            np.lexsort([cross_axis[rows[indices]], sweep_axis[rows[indices]]])
        ]
        packed = (
            np.packbits(mask, bitorder="little")
            for mask in _iter_conflicts(
                sweep_axis[component], cross_axis[component], spacing
            )
        )
        yield component, [int.from_bytes(mask, "little") for mask in packed]


def _iter_conflicts(
    sweep_axis: np.ndarray, cross_axis: np.ndarray, spacing: float
) -> Iterator[np.ndarray]:
    """Yield each point's conflict mask, starting at its own index. Points must be sorted by ``sweep_axis``."""
    for start, end in enumerate(
        np.searchsorted(sweep_axis, sweep_axis + 2 * spacing, "right")
    ):
        yield np.sqrt(
            (sweep_axis[start:end] - sweep_axis[start]) ** 2
            + (cross_axis[start:end] - cross_axis[start]) ** 2
        ) <= spacing


def _select_spaced_greedily(
    x: np.ndarray, y: np.ndarray, order: np.ndarray, spacing: float
) -> list[int]:
    """Select points greedily in ``order``, skipping any within ``spacing`` of a point already selected."""
    selected = []
    while len(order):
        selected.append(first := order[0])
        order = order[
            np.sqrt((x[order] - x[first]) ** 2 + (y[order] - y[first]) ** 2) > spacing
        ]
    return selected
