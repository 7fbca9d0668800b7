"""What boosted trees can minimise, expressed as summaries that merge across blocks of rows."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from headroom.ml import sketches


class Loss(Protocol):
    """A residual is the target minus the current prediction."""

    def total(self, residuals: np.ndarray) -> float:
        """The summed loss."""

    def pulls(self, residuals: np.ndarray) -> np.ndarray:
        """How hard each row pulls the prediction upwards: the loss's negative gradient, up to a constant."""

    def leaf_summary(
        self, leaf_of_row: np.ndarray, residuals: np.ndarray, leaves: list[int]
    ) -> np.ndarray:
        """What ``leaf_steps`` needs to know about some of the rows in the leaves of a tree."""

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The summary of the rows of two summaries."""

    def leaf_steps(self, summary: np.ndarray) -> np.ndarray:
        """The constant that minimises each leaf's loss."""


@dataclass(frozen=True)
class QuantileLoss:
    """The pinball loss, whose minimiser is the ``alpha`` quantile. A row pulls upwards or not, whatever its size.

    A leaf's step is one of its residuals, from a sketch with ``sketch_size`` points per leaf and block.
    """

    alpha: float
    sketch_size: int = 128

    def column(self, actual: Column, predicted: Column) -> Column:
        """Each row's loss."""
        return F.greatest(
            self.alpha * (actual - predicted), (self.alpha - 1) * (actual - predicted)
        )

    def total(self, residuals: np.ndarray) -> float:
        return np.maximum(self.alpha * residuals, (self.alpha - 1) * residuals).sum()

    def pulls(self, residuals: np.ndarray) -> np.ndarray:
        return residuals > 0

    def leaf_summary(
        self, leaf_of_row: np.ndarray, residuals: np.ndarray, leaves: list[int]
    ) -> np.ndarray:
        return sketches.sketch_of(leaf_of_row, residuals, self.sketch_size)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return sketches.merged(left, right, self.sketch_size)

    def leaf_steps(self, summary: np.ndarray) -> np.ndarray:
        return sketches.quantiles(summary, self.alpha)


@dataclass(frozen=True)
class SquaredLoss:
    """The squared error, whose minimiser is the mean."""

    def total(self, residuals: np.ndarray) -> float:
        return residuals @ residuals

    def pulls(self, residuals: np.ndarray) -> np.ndarray:
        return residuals

    def leaf_summary(
        self, leaf_of_row: np.ndarray, residuals: np.ndarray, leaves: list[int]
    ) -> np.ndarray:
        return np.array(
            [
                np.bincount(leaf_of_row, weights, leaves[-1] + 1)[leaves]
                for weights in (None, residuals)
            ]
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left + right

    def leaf_steps(self, summary: np.ndarray) -> np.ndarray:
        return summary[1] / summary[0]
