"""Histogram-based training of regression trees on binned features."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import reduce
from itertools import islice
from operator import ior
from typing import NamedTuple

import numpy as np

from headroom.config import BoostingParams
from headroom.ml.binning import Binning

# Pseudo-count that shrinks a category's mean gradient towards the node mean, so rare ones do not sort to the extremes.
_CATEGORY_SMOOTHING = 10
_MAX_DIRECT_COMPARISONS = 20


@dataclass
class Tree:
    """A regression tree with nodes numbered in creation order, starting at 0 for the root.

    Split ``i`` is ``(node, feature, right_bins)``: rows whose bin is set in that bitmask go to node ``2i + 2``, the
    rest to ``2i + 1``. The bitmask encodes either a category subset, or a threshold and a direction for missing values.
    ``gains`` has an entry per split, ``rows`` per node and ``values`` per leaf, in the order of ``leaves``.
    """

    splits: list[tuple[int, int, int]] = field(default_factory=list)
    gains: list[float] = field(default_factory=list)
    rows: list[float] = field(default_factory=list)
    values: np.ndarray | None = None

    @property
    def leaves(self) -> list[int]:
        return sorted(
            set(range(2 * len(self.splits) + 1)) - {node for node, _, _ in self.splits}
        )

    @property
    def value_of_node(self) -> np.ndarray:
        """Leaf ``values`` indexed by node ID, with 0 for internal nodes."""
        node_values = np.zeros(len(self.rows))
        node_values[self.leaves] = self.values
        return node_values

    def route(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf node ID for each row."""
        return apply_splits(
            np.zeros(bins.shape[1], np.uint8), bins.__getitem__, 0, self.splits
        )

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return self.value_of_node.take(self.route(bins))


def apply_splits(
    nodes: np.ndarray,
    get_bins: Callable[[int], np.ndarray],
    first_split: int,
    splits: list,
) -> np.ndarray:
    """Return each row's node ID after applying ``splits``. ``get_bins`` returns a feature's bins for all rows.

    Whole byte columns are compared once per split, which is several times faster than per-row tree traversal.
    """
    for index, (node, feature, right_bins) in enumerate(splits, first_split):
        offsets = is_in_bitmask(get_bins(feature), right_bins).view(np.uint8)
        offsets += 2 * index + 1 - node
        offsets *= (nodes == node).view(np.uint8)
        nodes = np.add(nodes, offsets, out=offsets)
    return nodes


def is_in_bitmask(bins: np.ndarray, bitmask: int) -> np.ndarray:
    """Return whether each bin's bit is set in ``bitmask``, which must be non-negative."""
    transitions = bitmask ^ bitmask << 1
    if transitions.bit_count() > _MAX_DIRECT_COMPARISONS:
        return np.array(
            [bitmask >> i & 1 for i in range(transitions.bit_length())], bool
        ).take(bins, mode="clip")
    range_masks = []
    while transitions:
        stop = transitions.bit_length() - 1
        start = (transitions ^ 1 << stop).bit_length() - 1
        transitions &= (1 << start) - 1
        range_masks.append((bins >= start) & (bins < stop) if start else bins < stop)
    return reduce(ior, range_masks) if range_masks else np.zeros(len(bins), bool)


class _SplitCandidate(NamedTuple):
    """The best split found for a leaf."""

    gain: float
    feature: int
    right_bins: int
    left_rows: float


class TreeBuilder:
    """Grows a tree by one level per pass over the data.

    A histogram has shape (2, bins) and holds the row count and gradient sum for every bin of every feature. Only the
    smaller of two new siblings is listed in ``wanted``; the other's histogram is the parent's minus the smaller one's.
    """

    def __init__(self, params: BoostingParams, binning: Binning):
        self.params, self.binning = params, binning
        self.tree = Tree()
        self.wanted = [0]
        self._siblings: list[tuple[int, np.ndarray]] = []
        self._buds: list[tuple[_SplitCandidate, int, np.ndarray]] = []
        self._levels_left = params.max_depth

    def _new_leaves(self, histograms: np.ndarray) -> dict[int, np.ndarray]:
        self.tree.rows = self.tree.rows or [
            float(histograms[0, 0, : self.binning.starts[1]].sum())
        ]
        by_node = dict(zip(self.wanted, histograms))
        return by_node | {
            node: parent - smaller
            for (node, parent), smaller in zip(self._siblings, histograms)
        }

    def _deepen(
        self, histograms: dict[int, np.ndarray], candidates: Iterable[_SplitCandidate]
    ) -> None:
        """Grow one level, spreading the leaf budget over the remaining levels so high-gain branches can grow deep."""
        self._buds += [
            (split, *leaf)
            for split, leaf in zip(candidates, histograms.items())
            if split.gain > 0
        ]
        self._buds.sort(key=lambda entry: entry[0].gain)
        self.wanted, self._siblings = [], []
        for _ in range(
            min(len(self._buds), math.ceil(self._splits_left / self._levels_left))
        ):
            self._split(*self._buds.pop())
        self._levels_left -= 1
        if not (self._levels_left and self._splits_left):
            self.wanted = []

    @property
    def _splits_left(self) -> int:
        return self.params.max_leaves - 1 - len(self.tree.splits)

    def _split(self, split: _SplitCandidate, node: int, histogram: np.ndarray) -> None:
        left = len(self.tree.rows)
        self.tree.splits.append((node, split.feature, split.right_bins))
        self.tree.gains.append(split.gain)
        self.tree.rows += [split.left_rows, self.tree.rows[node] - split.left_rows]
        smaller, larger = sorted((left, left + 1), key=self.tree.rows.__getitem__)
        self.wanted.append(smaller)
        self._siblings.append((larger, histogram))


def grow_trees(builders: list[TreeBuilder], histograms: np.ndarray) -> None:
    """Split the highest-gain leaves of trees with identical parameters, given all ``wanted`` nodes' histograms."""
    ends = np.cumsum([len(builder.wanted) for builder in builders], dtype=int)
    leaves = [
        builder._new_leaves(chunk)
        for builder, chunk in zip(builders, np.split(histograms, ends))
    ]
    if leaves:
        stacked = np.array(
            [histogram for tree_leaves in leaves for histogram in tree_leaves.values()]
        )
        candidates = iter(
            _find_best_splits(
                stacked, builders[0].binning, builders[0].params.min_leaf_rows
            )
        )
        for builder, tree_leaves in zip(builders, leaves):
            builder._deepen(tree_leaves, list(islice(candidates, len(tree_leaves))))


def _find_best_splits(
    histograms: np.ndarray, binning: Binning, min_leaf_rows: int
) -> list[_SplitCandidate]:
    """Return the best numeric or categorical split for each node's histogram."""
    starts = binning.starts
    totals = histograms[..., : starts[1]].sum(axis=-1, keepdims=True)
    candidates = [_find_numeric_splits(histograms, totals, binning, min_leaf_rows)]
    for feature in binning.categorical:
        feature_histograms = histograms[..., starts[feature] : starts[feature + 1]]
        candidates.append(
            _find_categorical_splits(feature_histograms, totals, feature, min_leaf_rows)
        )
    return [
        max(node_candidates, key=lambda split: split.gain)
        for node_candidates in zip(*candidates)
    ]


def _find_numeric_splits(
    histograms: np.ndarray, totals: np.ndarray, binning: Binning, min_leaf_rows: int
) -> list[_SplitCandidate]:
    """Return each node's best threshold split. Low values go left; missing values, if any, are tried on both sides."""
    starts = binning.starts
    feature_of_bin = binning.feature_of_bin
    adjusted = histograms.copy()
    adjusted[..., starts[1:-1]] -= totals
    left = adjusted.cumsum(axis=-1)
    for feature in binning.categorical:
        left[..., starts[feature] : starts[feature + 1]] = 0
    left[..., starts[:-1]] = 0
    missing = histograms[..., starts[:-1]]
    nodes_with_missing = np.flatnonzero(missing[:, 0].any(axis=-1))
    left = np.concatenate(
        [
            left,
            left[nodes_with_missing]
            - missing[nodes_with_missing].take(feature_of_bin, axis=-1),
        ]
    )
    nodes = [*range(len(totals)), *nodes_with_missing.tolist()]
    gains = _compute_split_gains(left, totals[nodes], min_leaf_rows)
    best = [_SplitCandidate(0.0, 0, 0, 0.0)] * len(totals)
    for row, (node, cutoff) in enumerate(zip(nodes, gains.argmax(axis=-1).tolist())):
        if gains[row, cutoff] > best[node].gain:
            feature = int(feature_of_bin[cutoff])
            start, stop = starts[feature : feature + 2].tolist()
            right_bins = (
                (1 << stop - start) - (2 << cutoff - start) + (row >= len(totals))
            )
            best[node] = _SplitCandidate(
                float(gains[row, cutoff]),
                feature,
                right_bins,
                float(left[row, 0, cutoff]),
            )
    return best


def _find_categorical_splits(
    histograms: np.ndarray, totals: np.ndarray, feature: int, min_leaf_rows: int
) -> list[_SplitCandidate]:
    """Return each node's best category subset, which is contiguous when sorted by mean gradient (Fisher, 1958)."""
    counts = histograms[:, 0]
    gradients = histograms[:, 1]
    order = np.argsort(
        (gradients - counts * totals[:, 1] / totals[:, 0])
        / (counts + _CATEGORY_SMOOTHING),
        kind="stable",
    )
    left = np.take_along_axis(histograms, order[:, None], axis=-1).cumsum(axis=-1)
    gains = _compute_split_gains(left, totals, min_leaf_rows)
    return [
        _SplitCandidate(
            float(gains[node, cutoff]),
            feature,
            sum(1 << i for i in categories[cutoff + 1 :]),
            float(left[node, 0, cutoff]),
        )
        for node, (cutoff, categories) in enumerate(
            zip(gains.argmax(axis=-1).tolist(), order.tolist())
        )
    ]


def _compute_split_gains(
    left: np.ndarray, totals: np.ndarray, min_leaf_rows: int
) -> np.ndarray:
    """Return each split's reduction in the gradients' sum of squared deviations, with shape (nodes, candidates)."""
    total_rows, left_rows = totals[:, 0], left[:, 0]
    right_rows = total_rows - left_rows
    numerator = np.square(left[:, 1] * total_rows - left_rows * totals[:, 1])
    numerator *= np.minimum(left_rows, right_rows) >= max(min_leaf_rows, 1)
    return numerator / np.maximum(left_rows * right_rows * total_rows, 1)
