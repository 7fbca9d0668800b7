"""Mergeable quantile sketches, vectorised over integer group IDs (merge and prune, after Greenwald and Khanna, 2004).

A sketch is a matrix with one column per point, holding its group, value and weight (row count). All values come from
the input, so a sketch has no fixed range or resolution and its error is measured in rank. Pruning a group to ``size``
points adds a rank error of at most ``1 / size`` of its rows. Groups with at most ``size`` distinct values are exact.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

# Multiples of the sketch size. Merging is lossless up to _MERGED_SIZES, then prunes to _PRUNED_SIZES, which is still a
# much higher resolution than a single block's sketch.
_MERGED_SIZES, _PRUNED_SIZES = 128, 32


def sketch_of(
    groups: np.ndarray, values: np.ndarray, size: int, weights: np.ndarray | None = None
) -> np.ndarray:
    """Build a sketch with about ``size`` points per group. ``values`` must not be NaN; ``weights`` are row counts."""
    return _compress(*_sort_entries(groups, values, weights), size)


def merged(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Merge two sketches. The result stays within a fixed multiple of ``size`` regardless of the number of merges."""
    combined = np.hstack([left, right])
    if combined.shape[1] <= _MERGED_SIZES * size * (combined[0].max(initial=0) + 1):
        return combined
    return _compress(*_sort_entries(*combined), _PRUNED_SIZES * size)


def quantiles(sketch: np.ndarray, level: float) -> np.ndarray:
    """Return the smallest value whose empirical CDF is at least ``level`` for each non-empty group, in group order."""
    groups, values, weights = _sort_entries(*sketch)
    cum_weights = np.cumsum(weights)
    group_ends = _find_run_ends(groups)
    totals = np.diff(cum_weights[group_ends], prepend=0)
    return values[
        np.searchsorted(
            cum_weights,
            cum_weights[group_ends] - totals + np.maximum(np.ceil(level * totals), 1),
        )
    ]


def points(sketch: np.ndarray, group: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a group's distinct values in ascending order, along with their weights."""
    _, values, weights = sketch[:, sketch[0] == group]
    distinct_values, inverse_idx = np.unique(values, return_inverse=True)
    return distinct_values, np.bincount(inverse_idx, weights)


def _sort_entries(
    groups: np.ndarray, values: np.ndarray, weights: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    # Downcast group IDs so NumPy uses radix sort. Each group is then sorted separately to stay in the CPU cache, and in
    # place when there are no weights to reorder.
    groups = groups.astype(np.min_scalar_type(int(groups.max(initial=0))), copy=False)
    order = np.argsort(groups, kind="stable")
    groups = groups.take(order)
    values = values.take(order)
    for start, stop in pairwise([0, *(_find_run_ends(groups) + 1).tolist()]):
        if weights is None:
            values[start:stop].sort()
        else:
            sorted_idx = np.argsort(values[start:stop]) + start
            values[start:stop], order[start:stop] = values.take(sorted_idx), order.take(
                sorted_idx
            )
    return groups, values, None if weights is None else weights.take(order)


def _compress(
    groups: np.ndarray, values: np.ndarray, weights: np.ndarray | None, size: int
) -> np.ndarray:
    """Split each large group into equal-weight buckets and represent each bucket by its median."""
    value_ends = _find_run_ends(groups, values)
    groups = groups.take(value_ends)
    cum_weights = (
        value_ends + 1.0 if weights is None else np.cumsum(weights).take(value_ends)
    )
    group_ends = _find_run_ends(groups)
    counts = np.diff(group_ends, prepend=-1)
    totals = np.diff(cum_weights[group_ends], prepend=0)
    is_bucket_end = np.repeat(counts <= size, counts)
    cut_idx = np.searchsorted(
        cum_weights,
        cum_weights[group_ends, None] - totals[:, None] * np.arange(size)[::-1] / size,
    )
    is_bucket_end[cut_idx] = True
    # Isolate any value that exceeds the target bucket weight so it does not absorb the preceding values.
    is_heavy_hitter = (
        cum_weights[cut_idx] - np.where(cut_idx > 0, cum_weights[cut_idx - 1], 0)
        > totals[:, None] / size
    )
    is_bucket_end[cut_idx[is_heavy_hitter] - 1] = True
    bucket_ends = np.flatnonzero(is_bucket_end)
    bucket_weights = np.diff(cum_weights[bucket_ends], prepend=0)
    median_idx = np.searchsorted(
        cum_weights, cum_weights[bucket_ends] - bucket_weights / 2
    )
    return np.array(
        [groups[bucket_ends], values[value_ends[median_idx]], bucket_weights], float
    )


def _find_run_ends(*columns: np.ndarray) -> np.ndarray:
    """Return the last index of each run of consecutive equal rows."""
    is_last = np.ones(len(columns[0]), bool)
    is_last[:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_last)
