"""Lazy evaluation of expensive values: use cheap bounds and compute exact values only where a selection needs them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.operators.skew import with_join_hint, skew_safe_join
from headroom.sources.storage import materialize

# If a selection has not converged after this many iterations, the bounds are too loose, so all rows are evaluated.
_SELECTIVE_ROUNDS = 12


class BoundedEstimates:
    """A ``table`` in which each ``item``'s exact value lies between ``least_value`` and ``value``.

    ``evaluate_fn`` returns the ``item`` and exact ``value`` for a subset of rows. If omitted, all values are treated as
    exact. Each entry in ``contests`` lists the grouping keys of rows that are likely to compete for selection.
    """

    def __init__(
        self,
        table: DataFrame,
        evaluate_fn: Callable[[DataFrame], DataFrame] | None = None,
        contests: Sequence[Sequence[str]] = (),
    ):
        self.table = table
        self._appraise = evaluate_fn
        self._contests = contests
        self._lock = Lock()

    def settle(self, select_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Materialize and return the rows that ``select_fn`` would select if all values were exact.

        Lowering the value of an unselected row must not change the selection, as with top-N per group or a greedy
        algorithm. A selection based on upper bounds is then final once every selected row has an exact value.
        """
        with self._lock:
            for iteration in count(1):
                selected_df = materialize(select_fn(self.table))
                if self._appraise is None:
                    return selected_df
                inexact_df = self.table.filter("least_value < value")
                pending_df = materialize(
                    inexact_df.join(
                        with_join_hint(selected_df.select("item")), "item", "left_semi"
                    )
                )
                if pending_df.isEmpty():
                    return selected_df
                self.refine(
                    self._with_rivals(pending_df, inexact_df)
                    if iteration <= _SELECTIVE_ROUNDS
                    else inexact_df
                )

    def refine(self, rows: DataFrame) -> None:
        """Replace the bounds of the given rows with their exact values."""
        exact_df = self._appraise(materialize(rows)).selectExpr(
            "item", "value AS _true"
        )
        new_bounds = {
            name: F.coalesce("_true", name) for name in ("least_value", "value")
        }
        self.table = materialize(
            self.table.join(exact_df, "item", "left")
            .withColumns(new_bounds)
            .drop("_true")
        )

    def _with_rivals(self, pending_df: DataFrame, inexact_df: DataFrame) -> DataFrame:
        """Add rows whose bounds overlap their group's lowest pending bounds, which avoids most further iterations."""

        def find_overlapping_rows(keys: Sequence[str]) -> DataFrame:
            bounds_df = pending_df.groupBy(*keys).agg(
                F.min("least_value").alias("_low"), F.min("value").alias("_high")
            )
            joined_df = skew_safe_join(
                inexact_df, materialize(bounds_df), keys, spread_by="item"
            )
            return joined_df.filter("value >= _low AND least_value <= _high").drop(
                "_low", "_high"
            )

        return reduce(
            DataFrame.unionByName,
            map(find_overlapping_rows, self._contests),
            pending_df,
        ).dropDuplicates(["item"])
