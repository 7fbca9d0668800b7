from functools import partial, reduce

import numpy as np
import pytest

from headroom.ml import bundles, sketches
from headroom.ml.binning import Binning, Features, coded, build_feature_sketch

QUANTILE_LEVELS = [0.0, 0.01, 0.25, 0.5, 0.9, 1.0]


def build_merged_sketch(groups, values, num_partitions, size):
    partial_sketches = map(
        partial(sketches.sketch_of, size=size),
        np.array_split(groups, num_partitions),
        np.array_split(values, num_partitions),
    )
    return reduce(partial(sketches.merged, size=size), partial_sketches)


@pytest.mark.parametrize("level", QUANTILE_LEVELS)
def test_quantiles_are_exact_for_low_cardinality_groups(level):
    rng = np.random.default_rng(0)
    groups = rng.choice([0, 3, 300], 5_000)
    values = rng.choice([-np.inf, -1e300, 0, 1e-300, *range(10)], 5_000)
    expected = [
        np.quantile(values[groups == group], level, method="inverted_cdf")
        for group in (0, 3, 300)
    ]
    assert (
        sketches.quantiles(build_merged_sketch(groups, values, 7, 16), level).tolist()
        == expected
    )


@pytest.mark.parametrize("ordered", [False, True])
def test_merged_sketch_has_bounded_size_and_rank_error(ordered):
    rng = np.random.default_rng(1)
    values = np.concatenate(
        [rng.lognormal(0, 20, 200_000), 1e9 + rng.random(200_000), np.zeros(100_000)]
    )
    values = np.sort(values) if ordered else rng.permutation(values)
    sketch = build_merged_sketch(np.zeros(len(values), int), values, 1_000, 32)
    assert sketch[2].sum() == len(values) and sketch.shape[1] <= 128 * 32
    for level in QUANTILE_LEVELS:
        (estimate,) = sketches.quantiles(sketch, level)
        assert (
            (values < estimate).mean() - 1 / 64
            <= level
            <= (values <= estimate).mean() + 1 / 64
        )


def test_binning_follows_quantiles_and_assigns_frequent_value_one_bin():
    rng = np.random.default_rng(2)
    wide = rng.lognormal(0, 10, 40_000)
    matrix = np.column_stack(
        [
            wide,
            wide * (rng.random(40_000) < 0.3),
            rng.choice([1, 2, np.inf, np.nan], 40_000),
        ]
    )
    features = list(map(coded, matrix.T))
    sketch = build_feature_sketch(features, len(matrix), 1_000)
    binning = Binning.from_sketch(
        Features(["wide", "mostly zero", "few"], {}), sketch, 21
    )
    assert np.array_equal(binning.apply_coded(features), binning.apply(matrix))
    wide, sparse, low_cardinality = (
        np.bincount(bins) for bins in binning.apply(matrix)
    )
    assert wide.tolist() == pytest.approx([0, *[2_000] * 20], rel=0.05)
    assert len(sparse) >= 18 and sparse[2:].max() < 1_000
    assert len(low_cardinality) == 4 and low_cardinality.min() > 9_000


def test_bundled_histograms_match_unbundled_histograms():
    rng = np.random.default_rng(3)
    subjects = np.repeat(np.arange(50), 12)
    gradients = rng.normal(size=600)
    bins = np.vstack(
        [rng.integers(0, 4, (2, 50))[:, subjects], rng.integers(0, 4, (2, 600))]
    )[[0, 2, 1, 3]]
    feature_bundles = bundles.bundle_features(bins.astype(np.uint8), subjects)
    node_rows = [np.arange(0, 600, 3), np.arange(0), np.arange(1, 9)]
    assert [features for features, _, _ in feature_bundles] == [[0, 2], [1, 3]]
    expected = [
        np.concatenate(
            [
                np.bincount(feature_bins[rows], gradients[rows], 4)
                for feature_bins in bins
            ]
        )
        for rows in node_rows
    ]
    weights = gradients[np.concatenate(node_rows)]
    actual = bundles.histograms(
        bundles.cast_to_index_dtype(feature_bundles),
        np.arange(0, 17, 4),
        node_rows,
        weights,
    )
    assert actual == pytest.approx(np.array(expected))


@pytest.mark.parametrize("distinct", [1, 253, 254, 70_000])
def test_feature_encoding_is_lossless_and_sketch_respects_row_limit(distinct):
    values = np.random.default_rng(distinct).permutation(
        [*range(distinct), np.nan, np.inf, -np.inf] * 3
    )
    feature = coded(values)
    assert np.array_equal(np.take(*feature), values, equal_nan=True)
    for num_rows in (0, distinct, len(values)):
        non_missing = values[:num_rows][~np.isnan(values[:num_rows])]
        assert np.array_equal(
            build_feature_sketch([feature], num_rows, 50),
            sketches.sketch_of(np.zeros(len(non_missing)), non_missing, 50),
        )
