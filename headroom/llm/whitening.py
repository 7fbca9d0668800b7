"""PCA whitening: project embeddings onto their top principal components and scale each to unit variance.

A few directions dominate most embedding spaces, and therefore cosine similarity. Whitening weights them all equally.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom.llm.batches import map_slices, lengths_to_offsets
from headroom.llm.lanczos import compute_truncated_svd
from headroom.ml.blocks import Blocks, to_numpy

# Standard deviations below these fractions of the total standard deviation or of the mean's norm are rounding error.
_LEAST_DEVIATION, _LEAST_OF_MEAN = 1e-10, 1e-15


@dataclass(frozen=True)
class Whitener:
    """A whitening transform fitted on ``rows`` vectors.

    ``components`` has one unit vector per row, in descending order of standard deviation (``deviations``). Variances
    are population variances (divided by ``rows``). The largest-magnitude entry of each component is positive.
    """

    rows: int
    mean: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.deviations**2 / self.total_variance

    def accepts(self, vector: Column) -> Column:
        """Check whether a vector has the fitted dimension and only finite entries."""
        return _is_finite(vector) & (F.size(vector) == len(self.mean))

    def whiten(self, df: DataFrame, vector_column: str = "embedding") -> DataFrame:
        """Add or overwrite the ``whitened`` column, which has one value per component.

        All rows are preserved, with no shuffle. Vectors rejected by ``accepts`` produce null.
        """
        whitened = _affine_transform(
            df, vector_column, self.mean, self.components.T / self.deviations, 0.0
        )
        return df.withColumn("whitened", whitened)

    def restore(self, df: DataFrame, whitened_column: str = "whitened") -> DataFrame:
        """Add or overwrite the ``restored`` column: the closest reconstruction of the original from the components.

        All rows are preserved. Vectors without exactly one finite value per component produce null.
        """
        restored = _affine_transform(
            df,
            whitened_column,
            0.0,
            self.deviations[:, None] * self.components,
            self.mean,
        )
        return df.withColumn("restored", restored)

    def to_json(self) -> str:
        """Serialize to JSON so that the same transform can be applied to new vectors, such as search queries."""
        return json.dumps(vars(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> Whitener:
        params = json.loads(text)
        mean = np.array(params["mean"])
        stddevs = np.array(params["deviations"])
        components = np.reshape(params["components"], (len(stddevs), len(mean)))
        return cls(params["rows"], mean, components, stddevs, params["total_variance"])


def fit_whitener(
    df: DataFrame, num_components: int, vector_column: str = "embedding"
) -> Whitener:
    """Fit up to ``num_components`` principal components on all vectors, to double precision.

    Vectors that are null or empty, or contain a null or non-finite entry, are excluded. So are those that do not have
    the most common dimension (ties go to the largest). Duplicate rows are counted separately. Zero-variance directions
    are dropped, so empty input or identical vectors yield no components. Components with equal variance form an
    arbitrary orthonormal basis of their subspace. Only ``vector_column`` is read.
    """
    if num_components < 1:
        raise ValueError("components must be at least 1")
    vectors = df.select(
        F.col(vector_column).cast("array<double>").alias("rows")
    ).filter(_is_finite(F.col("rows")))
    most_common = (
        vectors.groupBy(F.size("rows").alias("length"))
        .count()
        .orderBy(F.desc("count"), F.desc("length"))
        .first()
    )
    if most_common is None:
        return Whitener(0, np.empty(0), np.empty((0, 0)), np.empty(0), 0.0)
    with Blocks(
        vectors.filter(F.size("rows") == most_common.length), width=most_common.length
    ) as blocks:
        approx_mean = (
            blocks.sum(lambda block: [block["rows"].sum(axis=0)])[0] / blocks.rows
        )
        correction = (
            blocks.sum(lambda block: [(block["rows"] - approx_mean).sum(axis=0)])[0]
            / blocks.rows
        )
        blocks.update(lambda block: {"rows": block["rows"] - approx_mean - correction})
        variance = (
            blocks.reduce(lambda block: np.square(block["rows"]).sum(), np.add)
            / blocks.rows
        )
        singular_values, components = compute_truncated_svd(
            blocks, most_common.length, num_components
        )
    stddevs = singular_values / math.sqrt(blocks.rows)
    has_variance = stddevs > max(
        _LEAST_DEVIATION * math.sqrt(variance),
        _LEAST_OF_MEAN * np.linalg.norm(approx_mean),
    )
    signs = np.sign(
        np.take_along_axis(
            components, np.abs(components).argmax(axis=1, keepdims=True), axis=1
        )
    )
    return Whitener(
        blocks.rows,
        approx_mean + correction,
        (signs * components)[has_variance],
        stddevs[has_variance],
        float(variance),
    )


def identity_error(df: DataFrame) -> float | None:
    """Return the max absolute difference between the covariance of ``whitened`` and the identity matrix.

    Returns None if there are no non-empty vectors.
    """

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            augmented = np.column_stack(
                [np.ones(len(batch)), to_numpy(batch["whitened"])]
            )
            gram_entries = (augmented.T @ augmented).ravel()
            yield pa.record_batch(
                {"cell": np.arange(len(gram_entries)), "total": gram_entries}
            )

    vectors = df.select("whitened").filter(F.size("whitened") > 0)
    cells = sorted(
        vectors.mapInArrow(compute_moments, "cell bigint, total double")
        .groupBy("cell")
        .sum("total")
        .collect()
    )
    if not cells:
        return None
    moments = (
        np.array([total for _, total in cells]).reshape(math.isqrt(len(cells)), -1)
        / cells[0][1]
    )
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def _affine_transform(
    df: DataFrame,
    column: str,
    origin: np.ndarray | float,
    matrix: np.ndarray,
    offset: np.ndarray | float,
) -> Column:
    """Compute ``(vector - origin) @ matrix + offset`` for finite vectors of matching dimension, and null otherwise."""
    matrix_broadcast = df.sparkSession.sparkContext.broadcast(matrix)

    def project(vectors: pa.ListArray) -> pa.ListArray:
        input_dim, output_dim = matrix_broadcast.value.shape
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        valid_vectors = vectors.flatten().to_numpy().reshape(is_valid.sum(), input_dim)
        projected = (valid_vectors - origin) @ matrix_broadcast.value + offset
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_valid * output_dim),
            projected.ravel(),
            mask=vectors.is_null(),
        )

    vector = F.col(column).cast("array<double>")
    validated_vector = F.when(
        _is_finite(vector) & (F.size(vector) == len(matrix)), vector
    )
    return map_slices(validated_vector, lambda: project, "array<double>")


def _is_finite(vector: Column) -> Column:
    return (F.size(vector) > 0) & F.forall(
        vector, lambda entry: F.abs(entry) < math.inf
    ).eqNullSafe(True)
