from itertools import permutations
from statistics import NormalDist

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from headroom.config import BoostingParams, ClusteringParams
from headroom.ml import blocks
from headroom.ml.boosting import BoostedTrees, fit_boosted_trees, predictions
from headroom.ml.kmeans import fit_kmeans
from headroom.ml.losses import QuantileLoss, SquaredLoss
from headroom.ml.shapley import shapley_values
from headroom.ml.trees import is_in_bitmask
from headroom.sources.storage import create_local_table
from tests.support import recorded_stages

FEATURES = ["size", "kind", "sparse", "noise", "constant"]
PARAMS = BoostingParams()


def generate_synthetic_df(spark, seed, num_rows):
    """Generate rows with a normally distributed target whose mean and standard deviation are set by the features."""
    rng = np.random.default_rng(seed)
    size = rng.integers(0, 20, num_rows)
    kind = rng.choice(list("abc"), num_rows)
    non_null = rng.random(num_rows) < 0.7
    mean = 5.0 * size + 60 * (kind == "b") - 30 * ~non_null
    stddev = 2.0 + size
    sparse = [0.0 if has_value else None for has_value in non_null]
    noise = rng.random(num_rows)
    target = rng.normal(mean, stddev)
    columns = (
        size,
        kind,
        np.array(sparse),
        noise,
        np.ones(num_rows),
        mean,
        stddev,
        target,
    )
    schema = "size int, kind string, sparse double, noise double, constant double, mean double, spread double, y double"
    return create_local_table(
        spark, zip(*(column.tolist() for column in columns)), schema
    )


@pytest.fixture(scope="module")
def training(spark):
    return generate_synthetic_df(spark, 1, 12_000)


@pytest.fixture(scope="module")
def models(training):
    return fit_boosted_trees(
        training,
        FEATURES,
        "y",
        [QuantileLoss(0.5), QuantileLoss(0.9), SquaredLoss()],
        PARAMS,
    )


def test_boosting_recovers_true_quantiles_on_holdout_data(spark, models):
    holdout_df = generate_synthetic_df(spark, 2, 4000).withColumns(
        {f"m{i}": m.prediction() for i, m in enumerate(models)}
    )
    pdf = holdout_df.toPandas()
    for column, level in (("m0", 0.5), ("m1", 0.9), ("m2", 0.5)):
        expected = pdf["mean"] + pdf["spread"] * NormalDist().inv_cdf(level)
        assert (pdf[column] - expected).abs().mean() < 0.1 * expected.std()
        assert (pdf["y"] <= pdf[column]).mean() == pytest.approx(level, abs=0.03)


def test_trees_respect_size_limits_and_assign_gain_to_informative_features(models):
    for model in models:
        assert len(model.trees) == PARAMS.max_trees
        for tree in model.trees:
            depths = [0]
            for node, _, _ in tree.splits:
                depths += [depths[node] + 1] * 2
            assert (
                max(depths) <= PARAMS.max_depth
                and len(tree.leaves) <= PARAMS.max_leaves
            )
            assert min(tree.rows) >= PARAMS.min_leaf_rows
        gains = model.gains()
        assert gains["constant"] == 0 and gains["noise"] < min(
            gains["size"], gains["kind"]
        )


def test_model_is_independent_of_row_order_and_jointly_trained_models(training, models):
    (standalone_model,) = fit_boosted_trees(
        training.orderBy("noise"), FEATURES, "y", [QuantileLoss(0.9)], PARAMS
    )
    assert [tree.splits for tree in standalone_model.trees] == [
        tree.splits for tree in models[1].trees
    ]


def test_boosting_stops_early_when_validation_loss_does_not_improve(training):
    inverted_df = training.selectExpr(*FEATURES, "120 - y AS y")
    (model,) = fit_boosted_trees(
        training, FEATURES, "y", [QuantileLoss(0.5)], PARAMS, inverted_df
    )
    assert (
        len(model.trees) == 1
        and len(model.validation_losses) == 1 + PARAMS.patience == 21
    )


def test_each_tree_fits_residuals_of_previous_trees(training, models):
    median_model, _, mean_model = models
    vectors, targets = map(
        np.array, zip(*training.select(mean_model.features.vector(), "y").collect())
    )
    bins = mean_model.binning.apply(vectors.astype(float))
    for model in (mean_model, median_model):
        residuals = targets - model.base
        for tree in model.trees:
            nodes = tree.route(bins)
            for leaf, step in zip(tree.leaves, tree.values / PARAMS.learning_rate):
                leaf_residuals = residuals[nodes == leaf]
                assert len(leaf_residuals) == tree.rows[leaf]
                if model is mean_model:
                    assert step == pytest.approx(
                        leaf_residuals.mean(), rel=1e-6, abs=1e-6
                    )
                else:
                    assert (
                        (leaf_residuals < step - 1e-9).mean() - 1 / 128
                        <= 0.5
                        <= (leaf_residuals <= step + 1e-9).mean() + 1 / 128
                    )
            residuals = residuals - tree.predict(bins)


def test_learns_categorical_effect_that_reverses_between_branches(spark):
    """All categories have the same mean, so no global category ordering lets a depth-2 tree fit both halves."""
    uplift_condition = (
        "IF(id % 2 = 0, kind IN ('a', 'c', 'e'), kind IN ('b', 'd', 'f'))"
    )
    df = spark.range(1200).selectExpr(
        "id", "id % 2 AS half", "char(97 + id DIV 2 % 6) AS kind"
    )
    df = df.selectExpr(
        "half", "kind", f"100 * half + IF({uplift_condition}, 10, 0) AS y"
    )
    params = BoostingParams(max_trees=1, learning_rate=1.0, max_depth=2, max_leaves=4)
    (model,) = fit_boosted_trees(df, ["half", "kind"], "y", [SquaredLoss()], params)
    assert df.where(F.abs(model.prediction() - F.col("y")) > 1e-9).isEmpty()


@pytest.mark.parametrize(("origin", "unit"), [(1e15, 1.0), (0.0, 1e-12), (0.0, 1e30)])
def test_boosting_handles_extreme_feature_and_target_scales(spark, origin, unit):
    exprs = (
        f"{origin!r}D + {unit!r}D * ({step_expr})"
        for step_expr in ("id % 50", "IF(id % 50 < 17, 3, 8)")
    )
    df = spark.range(1000).selectExpr(*exprs).toDF("x", "y")
    params = BoostingParams(max_trees=1, learning_rate=1.0)
    (model,) = fit_boosted_trees(df, ["x"], "y", [QuantileLoss(0.2)], params)
    assert df.where(F.abs(model.prediction() - F.col("y")) > 1e-9 * unit).isEmpty()


def test_sequentially_grown_trees_split_on_latest_residuals(training):
    params = BoostingParams(
        max_trees=6, learning_rate=0.5, max_depth=1, max_leaves=2, trees_at_once=1
    )
    (model,) = fit_boosted_trees(training, ["size"], "y", [SquaredLoss()], params)
    sizes, targets = map(np.array, zip(*training.select("size", "y").collect()))
    residuals, bins = targets - model.base, model.binning.apply(
        sizes[:, None].astype(float)
    )
    for tree in model.trees:
        splits = (
            (residuals[sizes <= threshold], residuals[sizes > threshold])
            for threshold in range(19)
        )
        squared_errors = [
            sum(side.var() * len(side) for side in sides) for sides in splits
        ]
        assert tree.rows[1] == (sizes <= np.argmin(squared_errors)).sum()
        residuals = residuals - tree.predict(bins)


def test_native_spark_predictions_match_numpy(spark, training, models):
    edge_cases = [
        (None, "new", np.nan, np.inf, None),
        (99, None, -np.inf, -np.inf, 0.0),
        (3, "b", None, None, 1.0),
    ]
    df = training.select(FEATURES).limit(300)
    df = df.union(create_local_table(spark, edge_cases, df.schema.toDDL()))
    native_df = predictions(
        df, ["noise"], {f"m{i}": model for i, model in enumerate(models)}
    )
    assert set(native_df.collect()) == set(
        df.select("noise", *(model.prediction() for model in models)).collect()
    )
    assert "Python" not in native_df._jdf.queryExecution().executedPlan().toString()


def test_json_round_trip_preserves_predictions(training, models):
    restored = BoostedTrees.from_json(models[1].to_json())
    assert training.where(restored.prediction() != models[1].prediction()).isEmpty()


def test_shapley_values_equal_average_over_all_feature_permutations(models):
    tree = models[2].trees[25]
    leaf_values = dict(zip(tree.leaves, tree.values))
    splits = {
        node: (feature, right_mask, 2 * i + 1)
        for i, (node, feature, right_mask) in enumerate(tree.splits)
    }

    def compute_expectation(row, coalition, node=0):
        if node in leaf_values:
            return leaf_values[node]
        feature, right_mask, left = splits[node]
        if feature in coalition:
            return compute_expectation(
                row, coalition, left + (right_mask >> int(row[feature]) & 1)
            )
        return (
            sum(
                tree.rows[child] * compute_expectation(row, coalition, child)
                for child in (left, left + 1)
            )
            / tree.rows[node]
        )

    bins = (
        np.random.default_rng(5)
        .integers(0, np.diff(models[2].binning.starts), (6, len(FEATURES)))
        .T
    )
    orders = list(permutations(range(len(FEATURES))))
    expected = np.zeros(bins.shape)
    for sample_index, row in enumerate(bins.T):
        for order in orders:
            contributions = np.diff(
                [
                    compute_expectation(row, order[:count])
                    for count in range(len(order) + 1)
                ]
            )
            expected[list(order), sample_index] += contributions / len(orders)
    assert shapley_values([tree], bins) == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("fan_in", [2, 32])
def test_executor_side_reduce_gives_same_model_without_collecting_sketches(
    training, monkeypatch, fan_in
):
    def fit_and_measure_result_size():
        with recorded_stages(training.sparkSession) as stages:
            (model,) = fit_boosted_trees(
                training,
                FEATURES,
                "y",
                [QuantileLoss(0.9)],
                BoostingParams(max_trees=4),
            )
        return model.to_json(), sum(
            stage.resultSize() for stage in stages if not stage.shuffleWriteRecords()
        )

    monkeypatch.setattr(blocks, "_BLOCK_NUMBERS", 15_000)
    monkeypatch.setattr(blocks, "_REDUCE_FAN_IN", fan_in)
    model_json, result_bytes = fit_and_measure_result_size()
    monkeypatch.setattr(
        blocks.Blocks,
        "conclude",
        lambda *args: args[3](blocks.Blocks.reduce(*args[:3])),
        False,
    )
    baseline_json, baseline_bytes = fit_and_measure_result_size()
    assert model_json == baseline_json and result_bytes < baseline_bytes / 5


@pytest.mark.parametrize("fan_in", [2, 32])
def test_each_aggregate_key_is_finalized_in_separate_task(spark, monkeypatch, fan_in):
    monkeypatch.setattr(blocks, "_REDUCE_FAN_IN", fan_in)
    monkeypatch.setattr(blocks, "_BLOCK_NUMBERS", 64 * 100)
    with blocks.Blocks(spark.range(20_000)) as cached:
        results = cached.conclude(
            lambda block: {
                power: int((block["id"] ** power).sum()) for power in (2, 0, 1)
            },
            lambda left, right: {power: left[power] + right[power] for power in left},
            lambda totals: {
                power: (total, TaskContext.get().partitionId())
                for power, total in totals.items()
            },
            [2, 0, 1],
        )
    assert [results[power][0] for power in range(3)] == [
        sum(n**power for n in range(20_000)) for power in range(3)
    ]
    assert len({partition_id for _, partition_id in results.values()}) == 3


@pytest.mark.parametrize(
    "bits", [0, 1, 0b10, 0b101101, 2**256 - 1, 2**256 - 2**200 + 1, int("10" * 128, 2)]
)
def test_is_in_bitmask_matches_set_bits(bits):
    assert is_in_bitmask(np.arange(256, dtype=np.uint8), bits).tolist() == [
        bool(bits >> i & 1) for i in range(256)
    ]


def test_blocks_recover_from_cache_eviction(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_UPDATES_PER_CHECKPOINT", 2)
    with blocks.Blocks(spark.range(10_000)) as cached:
        for num_updates in range(1, 4):
            cached.update(lambda block: {"id": block["id"] + 1})
            for _ in range(2):
                (total,) = cached.sum(lambda block: [block["id"].sum(keepdims=True)])
                assert total[0] == sum(range(10_000)) + num_updates * 10_000
                for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                    rdd.unpersist(True)


def create_weighted_points_df(spark, points, weights):
    df = create_local_table(
        spark, zip(points, weights), "point array<double>, weight int"
    )
    return df.selectExpr("*", "xxhash64(point) AS tag")


def test_kmeans_finds_weighted_centroids_of_separated_clusters(spark):
    rng = np.random.default_rng(6)
    clusters = [rng.normal(centre, 1, (200, 2)) for centre in (0, 30, 60, 90)]
    weights = rng.integers(1, 9, 200)
    points_df = create_weighted_points_df(
        spark, np.vstack(clusters).tolist(), np.tile(weights, 4).tolist()
    )
    model_k2, model_k4 = fit_kmeans(points_df, [2, 4], ClusteringParams(starts=3))
    means = [np.average(cluster, axis=0, weights=weights) for cluster in clusters]
    assert np.sort(model_k4.centres, axis=0) == pytest.approx(np.array(means))
    assert model_k4.squared_error == pytest.approx(
        sum(weights @ ((c - m) ** 2).sum(axis=1) for c, m in zip(clusters, means))
    )
    assert model_k2.squared_error > model_k4.squared_error


def test_kmeans_caps_centroids_at_distinct_point_count(spark):
    (model,) = fit_kmeans(
        create_weighted_points_df(spark, [[1.0], [1.0], [4.0]], [1, 1, 1]),
        [5],
        ClusteringParams(starts=2),
    )
    assert (sorted(model.centres.tolist()), model.squared_error) == ([[1.0], [4.0]], 0)


def test_kmeans_warns_when_not_converged(spark, caplog):
    points_df = create_weighted_points_df(
        spark, [[float(value**2)] for value in range(50)], [1] * 50
    )
    (model,) = fit_kmeans(points_df, [3], ClusteringParams(starts=1, max_iterations=1))
    assert not model.has_converged and "has not converged" in caplog.text


def test_kmeans_init_takes_one_pass_per_centroid_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    rng = np.random.default_rng(7)
    clusters = np.vstack([rng.normal(1_000 * i, 1, (50, 2)) for i in range(6)])
    points_df = create_weighted_points_df(spark, clusters.tolist(), [1] * 300)
    params = ClusteringParams(starts=1, max_iterations=1)
    (baseline,) = fit_kmeans(points_df, [6], params)
    assert sorted(np.round(baseline.centres[:, 0] / 1_000)) == list(range(6))

    reduce_calls = []
    original_reduce = blocks.Blocks.reduce
    monkeypatch.setattr(
        blocks.Blocks,
        "reduce",
        lambda *args: reduce_calls.append(args) or original_reduce(*args),
    )
    monkeypatch.setattr(blocks, "_MIN_PARTITION_ROWS", 100)
    (partitioned,) = fit_kmeans(points_df, [6], params)
    assert (
        np.array_equal(partitioned.centres, baseline.centres)
        and len(reduce_calls) == 1 + 6 + params.max_iterations
    )
