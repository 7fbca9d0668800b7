"""Principal component analysis of low-dimensional, mean-centred data using a single aggregation."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Component:
    """A unit-length principal component whose largest-magnitude loading is positive.

    ``variance_share`` is the explained variance ratio, or None if the data has zero variance.
    """

    loadings: list[float]
    variance_share: float | None

    def projection(self, point_col: str) -> Column:
        terms = (
            f"get({point_col}, {index}) * {loading!r}D"
            for index, loading in enumerate(self.loadings)
        )
        return F.expr(" + ".join(terms))


def fit_pca(
    df: DataFrame, point_col: str, num_dims: int, count: int
) -> list[Component]:
    """Return the top ``count`` principal components of the array column ``point_col``, which must have zero mean."""
    lower_triangle = np.tril_indices(num_dims)
    cov_exprs = (
        f"coalesce(avg({point_col}[{i}] * {point_col}[{j}]), 0)"
        for i, j in zip(*lower_triangle)
    )
    covariance = np.zeros((num_dims, num_dims))
    covariance[lower_triangle] = df.selectExpr(*cov_exprs).first()
    total_var = covariance.trace()
    eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="L")
    components = []
    for variance, eigenvector in list(zip(eigenvalues, eigenvectors.T))[::-1][:count]:
        loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
        components.append(
            Component(
                loadings.tolist(),
                float(max(variance, 0) / total_var) if total_var else None,
            )
        )
    return components
