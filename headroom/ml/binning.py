"""Feature binning for histogram-based trees, which operate only on bin indices."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom.ml import sketches

_MAX_CATEGORIES = 1000

# A dictionary-encoded feature: its distinct values and each row's index into them.
EncodedFeature = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Features:
    """A model's input columns. Categorical levels are indexed from 1 in alphabetical order."""

    names: Sequence[str]
    levels: Mapping[str, Sequence[str]]

    @classmethod
    def learn(cls, df: DataFrame, names: Sequence[str]) -> Features:
        """Infer categorical levels from the data, treating string columns as categorical."""
        levels = {}
        for name in (
            name for name, sql_type in df.select(*names).dtypes if sql_type == "string"
        ):
            levels[name] = sorted(
                row[0]
                for row in df.select(name).dropna().distinct().take(_MAX_CATEGORIES + 1)
            )
            if len(levels[name]) > _MAX_CATEGORIES:
                raise ValueError(f"{name} has more than {_MAX_CATEGORIES} categories")
        return cls(names, levels)

    def vector(self) -> Column:
        """Assemble the features into an array of doubles. Unseen levels become null, like other missing values."""

        def to_numeric(name: str) -> Column:
            if name not in self.levels:
                return F.expr(f"double(`{name}`)")
            level_index = F.array_position(
                F.lit(self.levels[name]).cast("array<string>"), F.col(name)
            )
            return F.nullifzero(level_index).cast("double")

        return F.array(*map(to_numeric, self.names))


@dataclass(frozen=True)
class Binning:
    """Ascending upper bin edges for each feature, excluding the last bin. Bin 0 is reserved for missing values.

    ``categorical`` holds the indices of categorical features, which have one unordered bin per level.
    """

    edges: Sequence[Sequence[float]]
    categorical: Sequence[int]

    @classmethod
    def from_sketch(
        cls, features: Features, sketch: np.ndarray, max_bins: int
    ) -> Binning:
        """Use one bin per distinct value if ``max_bins`` allows; otherwise use quantile bins."""
        edges = [
            (
                np.arange(1, len(features.levels[name])) + 0.5
                if name in features.levels
                else _quantile_edges(
                    *sketches.points(sketch, feature_idx), max_bins - 1
                )
            )
            for feature_idx, name in enumerate(features.names)
        ]
        categorical = [
            feature_idx
            for feature_idx, name in enumerate(features.names)
            if name in features.levels
        ]
        return cls([feature_edges.tolist() for feature_edges in edges], categorical)

    @property
    def starts(self) -> np.ndarray:
        """Each feature's start offset in the flattened bin array, followed by the total number of bins."""
        return np.cumsum([0, *(len(edges) + 2 for edges in self.edges)])

    @property
    def feature_of_bin(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.edges)), np.diff(self.starts))

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        """Convert a (rows, features) matrix to bin indices, with one contiguous row per feature."""
        return np.array(self._bins(matrix.T))

    def apply_coded(self, features: Sequence[EncodedFeature]) -> np.ndarray:
        """Like ``apply``, but for dictionary-encoded features, so each distinct value is binned only once."""
        uniques, codes = zip(*features)
        return np.array(list(map(np.take, self._bins(uniques), codes)))

    def _bins(self, features: Iterable[np.ndarray]) -> list[np.ndarray]:
        bin_dtype = np.min_scalar_type(np.diff(self.starts).max())
        binned = (
            (np.searchsorted(edges, values) + 1) * ~np.isnan(values)
            for edges, values in zip(self.edges, features)
        )
        return [bins.astype(bin_dtype) for bins in binned]


def coded(values: np.ndarray) -> EncodedFeature:
    """Dictionary-encode a feature losslessly. Low-cardinality data (counts, flags, dates) takes 1-2 bytes per row."""
    uniques = np.unique(values)
    return uniques, np.searchsorted(uniques, values).astype(
        np.min_scalar_type(len(uniques))
    )


def build_feature_sketch(
    features: Sequence[EncodedFeature], num_rows: int, size: int
) -> np.ndarray:
    """Build a quantile sketch of the first ``num_rows`` rows, with one group per feature."""
    feature_sketches = []
    for feature_idx, (uniques, codes) in enumerate(features):
        weights = np.bincount(codes[:num_rows], minlength=len(uniques))
        valid = np.flatnonzero(weights * ~np.isnan(uniques))
        feature_sketches.append(
            sketches.sketch_of(
                np.full(len(valid), feature_idx), uniques[valid], size, weights[valid]
            )
        )
    return np.hstack(feature_sketches)


def _quantile_edges(
    values: np.ndarray, weights: np.ndarray, num_bins: int
) -> np.ndarray:
    bin_ends = np.arange(len(values) - 1)
    if len(values) > num_bins:
        # Cap the weights: a very frequent value occupies only one bin, leaving more bins for the other values.
        cum_weights = np.cumsum(np.minimum(weights, weights.sum() / num_bins))
        bin_ends = np.intersect1d(
            np.searchsorted(
                cum_weights, cum_weights[-1] * np.arange(1, num_bins) / num_bins
            ),
            bin_ends,
        )
    low, high = values[bin_ends], values[bin_ends + 1]
    midpoints = np.nan_to_num(low) / 2 + np.nan_to_num(high) / 2
    return np.where(midpoints < high, midpoints, low)
