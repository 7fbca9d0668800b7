import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from headroom.llm import lanczos
from headroom.llm.queries import whitened_embeddings
from headroom.llm.whitening import Whitener, fit_whitener, identity_error
from headroom.ml.blocks import Blocks
from headroom.sources.storage import create_local_table
from tests.llm.corpora import with_conflicting_columns


def embeddings(spark, vectors):
    vector_list = vectors.tolist() if isinstance(vectors, np.ndarray) else vectors
    return create_local_table(
        spark, enumerate(vector_list), "vec_id bigint, embedding array<double>"
    )


def generate_vectors_with_spectrum(deviations, rows=400):
    """Generate vectors with exactly the given standard deviations along random principal axes."""
    rng = np.random.default_rng(len(deviations))
    noise = rng.normal(size=(rows, len(deviations)))
    left = np.linalg.qr(noise - noise.mean(axis=0))[0]
    right = np.linalg.qr(rng.normal(size=(len(deviations),) * 2))[0]
    return math.sqrt(rows) * left * deviations @ right + 7


def assert_eigenpairs(whitener, vectors, num_components):
    covariance = np.cov(vectors.T, bias=True)
    variances = np.linalg.eigvalsh(covariance)[::-1]
    assert whitener.deviations**2 == pytest.approx(variances[:num_components], rel=1e-9)
    assert whitener.total_variance == pytest.approx(variances.sum())
    assert whitener.components @ whitener.components.T == pytest.approx(
        np.eye(num_components), abs=1e-12
    )
    scaled_components = whitener.deviations[:, None] ** 2 * whitener.components
    assert whitener.components @ covariance == pytest.approx(
        scaled_components, abs=1e-12 * variances[0]
    )


def assert_report_matches_reference(report_df, vectors):
    """Check the report against integer arithmetic and a dense eigendecomposition, given valid vectors keyed by ID."""
    x = np.array(
        [
            [math.floor(1024 * entry) + 100_000 for entry in vector]
            for _, vector in sorted(vectors.items())
        ]
    )
    centred = x - x.sum(axis=0) / len(x)
    variances, eigenvectors = (
        part[..., ::-1] for part in np.linalg.eigh(centred.T @ centred / len(x))
    )
    num_components = min(8, np.linalg.matrix_rank(len(x) * x - x.sum(axis=0)))
    report = report_df.toPandas().sort_values(["vec_id", "component"])
    assert report.vec_id.tolist() == np.repeat(
        sorted(vectors), num_components
    ).tolist() and set(report.n) == {len(x)}
    assert report.component.tolist() == list(range(1, num_components + 1)) * len(x)
    assert (
        report.deviation.tolist()
        == np.repeat(
            ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1), num_components
        ).tolist()
    )
    whitened = report.whitened.to_numpy().reshape(-1, num_components)
    expected = (
        centred @ eigenvectors[:, :num_components] / np.sqrt(variances[:num_components])
    )
    assert whitened * np.sign((whitened * expected).sum(axis=0)) == pytest.approx(
        expected, abs=1e-10
    )
    assert report.explained[:num_components].tolist() == pytest.approx(
        variances[:num_components] / variances.sum(), rel=1e-10
    )
    assert report.identity_error.nunique() == 1 and report.identity_error.max() < 1e-11


def test_whitening_matches_dense_eigendecomposition(spark, sample_dir):
    columns = pq.read_table(sample_dir / "embeddings.parquet").to_pydict()
    assert_report_matches_reference(
        whitened_embeddings(spark, str(sample_dir)),
        dict(zip(columns["vec_id"], columns["embedding"])),
    )


def test_report_excludes_invalid_vectors_and_counts_duplicates(spark, tmp_path):
    valid = [[0.5, 0.25, 1.0], [0.5, 0.25, 1.0], [-0.75, 0.125, 1.0], [0.0, -3.0, 1.0]]
    invalid = [
        None,
        [],
        [1.0, None, 1.0],
        [math.nan, 0.0, 0.0],
        [0.0, -math.inf, 0.0],
        [1e30, 0.0, 0.0],
        [1.0],
    ]
    vectors = pa.array([*valid, *invalid], pa.list_(pa.float32()))
    table = pa.table(
        {
            "vec_id": range(len(vectors)),
            "embedding": vectors,
            "x": ["extra"] * len(vectors),
        }
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert_report_matches_reference(
        whitened_embeddings(spark, str(tmp_path)), dict(enumerate(valid))
    )
    for num_rows in (0, 2):
        pq.write_table(table[:num_rows], tmp_path / "embeddings.parquet")
        assert whitened_embeddings(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("deviations", "count"),
    [
        ([2.0] * 6, 4),
        ([9, 9, 9, 3, 3, *np.geomspace(0.01, 0.001, 35)], 4),
        ([5, 1, 0, 0, 0, 0], 2),
    ],
    ids=["all equal", "ties above a tail", "flat directions"],
)
def test_handles_repeated_and_zero_eigenvalues(spark, deviations, count):
    vectors = generate_vectors_with_spectrum(deviations)
    assert_eigenpairs(fit_whitener(embeddings(spark, vectors), 4), vectors, count)


def test_recovers_component_below_covariance_matrix_precision(spark):
    df = embeddings(spark, generate_vectors_with_spectrum([1e5, 1.0, 1e-4]))
    whitener = fit_whitener(df, 3)
    assert whitener.deviations == pytest.approx([1e5, 1.0, 1e-4], rel=1e-5)
    assert identity_error(whitener.whiten(df)) < 1e-5


def test_high_dimensional_fit_takes_few_passes_and_survives_cache_eviction(
    spark, monkeypatch
):
    passes, original_reduce = [], Blocks.reduce

    def reduce_with_eviction(blocks, measure, combine):
        passes.append(measure)
        if len(passes) % 9 == 0:
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
        return original_reduce(blocks, measure, combine)

    monkeypatch.setattr(Blocks, "reduce", reduce_with_eviction)
    vectors = generate_vectors_with_spectrum(0.6 ** np.arange(150), rows=9_000)
    assert_eigenpairs(fit_whitener(embeddings(spark, vectors), 2), vectors, 2)
    assert len(passes) < 40


def test_whiten_preserves_all_rows_and_columns(spark):
    df = with_conflicting_columns(
        embeddings(spark, [[1.0, 0.0], [3.0, 0.0], None, [math.nan, 0.0], [1.0]])
    )
    whitened_df = fit_whitener(df, 8).whiten(df.withColumn("whitened", df.vec_id))
    assert whitened_df.columns == [*df.columns, "whitened"]
    expected = [pytest.approx([-1]), pytest.approx([1]), None, None, None]
    assert [row.whitened for row in sorted(whitened_df.collect())] == expected


def test_identical_vectors_and_empty_input_have_no_components(spark):
    for vectors in ([[0.1, 0.7]] * 7, []):
        whitener = fit_whitener(embeddings(spark, vectors), 8)
        whitened_df = whitener.whiten(embeddings(spark, vectors))
        assert whitener.rows == len(vectors) and identity_error(whitened_df) is None
        assert [row.whitened for row in whitened_df.collect()] == [[]] * len(vectors)


def test_identity_error_measures_scale_and_correlation_but_ignores_mean(spark):
    values = np.random.default_rng(0).normal(5, 1, (50, 3))
    actual = identity_error(
        embeddings(spark, values).withColumnRenamed("embedding", "whitened")
    )
    assert actual == pytest.approx(
        np.abs(np.cov(values.T, bias=True) - np.eye(3)).max()
    )


def test_recaches_rows_only_at_update_interval(spark, monkeypatch):
    update_calls, original_update = [], Blocks.update
    monkeypatch.setattr(
        Blocks,
        "update",
        lambda *args: update_calls.append(args) or original_update(*args),
    )
    monkeypatch.setattr(lanczos, "_STEPS_PER_UPDATE", 5)
    vectors = generate_vectors_with_spectrum(np.linspace(2, 1, 12))
    assert_eigenpairs(fit_whitener(embeddings(spark, vectors), 12), vectors, 12)
    assert len(update_calls) == 1 + 12 // 5


def test_deserialized_whitener_restores_low_rank_approximation(spark):
    vectors = generate_vectors_with_spectrum([5.0, 2.0, 0.1], rows=30)
    whitener = Whitener.from_json(fit_whitener(embeddings(spark, vectors), 2).to_json())
    df = with_conflicting_columns(
        embeddings(spark, [*vectors.tolist(), None, [math.nan, 0.0, 0.0], [1.0]])
    )
    restored = [
        row.restored for row in sorted(whitener.restore(whitener.whiten(df)).collect())
    ]
    u, singular_values, vt = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    assert np.array(restored[:30]) == pytest.approx(
        u[:, :2] * singular_values[:2] @ vt[:2] + vectors.mean(axis=0)
    )
    assert restored[30:] == [None] * 3

    empty_whitener = Whitener.from_json(
        fit_whitener(embeddings(spark, []), 2).to_json()
    )
    assert {
        row.restored
        for row in empty_whitener.restore(empty_whitener.whiten(df)).collect()
    } == {None}
