"""Dictionary encoding of a block's binned rows, so that repeated bin patterns are processed once.

In panel data, most features are constant within a subject and most of the rest depend on the date. Features are
therefore split into two bundles, and each row is stored as one pattern ID per bundle. Histograms first aggregate rows
by pattern, then add each pattern's total once per feature. The result is exact for any data, and on panel data it takes
two operations per row instead of one per feature.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from itertools import accumulate

import numpy as np

# Feature indices, each row's pattern ID, and the distinct bin patterns (one per matrix row).
Bundle = tuple[list[int], np.ndarray, np.ndarray]


def bundle_features(bins: np.ndarray, subjects: np.ndarray) -> list[Bundle]:
    """Build bundles from a (features, rows) bin matrix in which each subject's rows are mostly contiguous."""
    varies_within_subject = (
        (bins[:, 1:] != bins[:, :-1]) & (subjects[1:] == subjects[:-1])
    ).any(axis=1)
    bundles = []
    for features in filter(
        len,
        (np.flatnonzero(~varies_within_subject), np.flatnonzero(varies_within_subject)),
    ):
        rows = np.ascontiguousarray(bins[features].T)
        _, first_idx, pattern_ids = np.unique(
            rows.view(f"V{rows[0].nbytes}").ravel(), True, True
        )
        bundles.append(
            (
                features.tolist(),
                pattern_ids.astype(np.min_scalar_type(len(first_idx))),
                rows[first_idx],
            )
        )
    return bundles


def cast_to_index_dtype(bundles: list[Bundle]) -> list[Bundle]:
    """Cast pattern IDs to ``np.intp`` up front to avoid an implicit conversion on every lookup."""
    return [
        (features, pattern_ids.astype(np.intp), patterns)
        for features, pattern_ids, patterns in bundles
    ]


def columns(bundles: list[Bundle]) -> Callable[[int], np.ndarray]:
    """Return a function that lazily decodes and caches a feature's bins for all rows."""

    @cache
    def get_bins(feature: int) -> np.ndarray:
        features, pattern_ids, patterns = next(
            bundle for bundle in bundles if feature in bundle[0]
        )
        # Pattern IDs are always in range, so use "wrap" to skip NumPy's slower bounds check.
        return patterns[:, features.index(feature)].take(pattern_ids, mode="wrap")

    return get_bins


def histograms(
    bundles: list[Bundle],
    starts: np.ndarray,
    members: list[np.ndarray],
    weights: np.ndarray,
) -> np.ndarray:
    """Return weighted histograms with shape (nodes, bins).

    ``members`` holds each node's row indices, and ``weights`` has one entry per index, in the same order.
    """
    result = np.zeros((len(members), starts[-1]))
    end_offsets = list(accumulate(map(len, members)))
    for features, pattern_ids, patterns in bundles:
        bins = patterns + starts[features]
        # Process one node at a time so the working set stays in the CPU cache.
        for histogram, rows, end in zip(result, members, end_offsets):
            totals = np.bincount(
                pattern_ids.take(rows, mode="wrap"), weights[end - len(rows) : end]
            )
            (nonzero_ids,) = (totals != 0).nonzero()
            np.add.at(
                histogram,
                bins.take(nonzero_ids, axis=0).ravel(),
                totals.take(nonzero_ids).repeat(len(features)),
            )
    return result
