"""Global prefix sums from per-partition totals.

A first pass range-partitions only the sort keys and weights to collect each partition's lower bound and totals. That
small summary determines every row's partition and offset, so the full rows are shuffled once and are never sampled.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from headroom.llm.frames import unique_column_name
from headroom.session import get_task_count


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous ranges of a struct key with roughly equal row counts. Equal keys fall in the same range."""

    count: int
    first_keys: Column
    offsets: Mapping[str, Sequence[int]]
    totals: Mapping[str, int]

    @classmethod
    def of(
        cls, df: DataFrame, key: Column, weights: Mapping[str, Column] | None = None
    ) -> KeyRanges:
        """Build one range per task, with each named integer weight summed over all preceding ranges."""
        weights = weights or {}
        keys_df = df.select(
            key.alias("key"),
            F.struct(*(w.alias(name) for name, w in weights.items())).alias("w"),
        )
        partitioned_df = keys_df.repartitionByRange(
            get_task_count(df.sparkSession), "key"
        )
        sums = (F.sum(F.col("w")[name]).alias(name) for name in weights)
        summary_df = (
            partitioned_df.withColumn("part", F.spark_partition_id())
            .groupBy("part")
            .agg(F.to_json(F.min("key")), *sums)
        )
        partition_stats = sorted(summary_df.collect())
        key_type = ArrayType(keys_df.schema["key"].dataType)
        first_keys = F.from_json(
            F.lit(f"[{','.join(row[1] for row in partition_stats)}]"), key_type
        )
        offsets = {
            name: list(accumulate((row[name] for row in partition_stats), initial=0))
            for name in weights
        }
        return cls(
            max(len(partition_stats), 1),
            first_keys,
            offsets,
            {name: offsets[name][-1] for name in weights},
        )

    def index(self, key: Column) -> Column:
        """Return the index of the range containing ``key``."""
        return binary_search_floor(self.first_keys, self.count, key)

    def with_prefix_sums(
        self, df: DataFrame, key: Column, weights: Mapping[str, Column]
    ) -> DataFrame:
        """Add an exclusive prefix sum column named after each weight. Rows with equal keys are ordered arbitrarily.

        ``df`` must have the same keys and weights that the ranges were built from.
        """
        range_column = unique_column_name(df, "range")
        sort_column = unique_column_name(df, "order")
        partitioned_df = (
            df.withColumn(sort_column, key)
            .withColumn(range_column, self.index(F.col(sort_column)))
            .repartitionById(self.count, range_column)
        )
        window = (
            Window.partitionBy(range_column)
            .orderBy(sort_column)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        prefix_sums = {
            name: long_array(self.offsets[name])[F.col(range_column)]
            + F.sum(weight).over(window)
            - weight
            for name, weight in weights.items()
        }
        return partitioned_df.withColumns(prefix_sums).drop(range_column, sort_column)


def with_row_index(df: DataFrame, key: Column, name: str) -> DataFrame:
    """Add a consecutive, zero-based row index ordered by a struct key."""
    unit_weights = {name: F.lit(1)}
    return KeyRanges.of(df, key, unit_weights).with_prefix_sums(df, key, unit_weights)


def long_array(values: Sequence[int]) -> Column:
    """Build a constant bigint array that is a single literal in the query plan, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def binary_search_floor(sorted_array: Column, length: int, value: Column) -> Column:
    """Binary search an ascending array for the index of the last element <= ``value``, or 0 if there is none."""
    steps = F.array(
        *(F.lit(1 << bit) for bit in reversed(range(max(length, 1).bit_length())))
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, index + step) <= value, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)
