"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` collects a group's distinct values in one task, so it is used only on small inputs. Larger inputs
are first reduced to value counts. If those are still large, each target rank is found by iterative bucketing: a pass
builds an equal-width histogram of the range containing the rank, and the bucket it falls in becomes the next range.
Only counts are shuffled, and the range usually converges to a single value in two to four passes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headroom.operators.skew import skew_safe_join
from headroom.sources.storage import estimate_input_bytes, materialize

SMALL_INPUT_BYTES = 16 * 2**20
_NUM_BUCKETS = 4096


def grouped_quantiles(
    table: DataFrame,
    keys: Sequence[str],
    value: str,
    levels: Mapping[str, float],
    *aggregates: Column,
    small_input_bytes: int = SMALL_INPUT_BYTES,
) -> DataFrame:
    """Return one row per group, with any extra ``aggregates`` and a column per named quantile level of ``value``.

    Values must be finite or null; nulls are ignored. Null keys form their own groups. The size of ``table`` is
    estimated from its input bytes, so materialize it first if it has many more rows than it reads.
    """
    group_key = (F.struct(*keys) if keys else F.lit(0)).alias("_group")
    counts = table.select(
        *keys, F.col(value).cast("double").alias("v"), F.lit(1).alias("n")
    )
    if estimate_input_bytes(counts) > small_input_bytes:
        counts = materialize(counts.groupBy(*keys, "v").agg(F.count("*").alias("n")))
    counts = counts.select(group_key, "v", "n")
    if estimate_input_bytes(counts) > small_input_bytes:
        quantiles = _compute_quantiles_by_bucketing(counts, list(levels.values()))
    else:
        quantiles = counts.groupBy("_group").agg(
            F.percentile("v", list(levels.values()), F.col("n")).alias("_quantiles")
        )
    if aggregates:
        quantiles = (
            table.groupBy(*keys)
            .agg(*aggregates)
            .select(group_key, "*")
            .drop(*keys)
            .join(quantiles, "_group")
        )
    quantile_exprs = (
        f"_quantiles[{index}] AS `{name}`" for index, name in enumerate(levels)
    )
    return quantiles.selectExpr(
        *(f"_group.`{key}`" for key in keys),
        "* EXCEPT (_group, _quantiles)",
        *quantile_exprs,
    )


def compute_quantiles(
    table: DataFrame, value: str, levels: Sequence[float]
) -> list[float | None]:
    """Collect the quantiles of an entire column as a list. Each is None if the column has no values."""
    named_levels = {f"q{index}": level for index, level in enumerate(levels)}
    rows = grouped_quantiles(table, [], value, named_levels).collect()
    return list(rows[0]) if rows else [None] * len(levels)


def _compute_quantiles_by_bucketing(
    counts: DataFrame, levels: Sequence[float]
) -> DataFrame:
    """Compute ``_quantiles``, a map from level index to quantile, for each ``_group``."""
    group_size = F.expr("coalesce(sum(n) FILTER (WHERE v IS NOT NULL), 1) AS size")
    target_ranks = materialize(
        counts.groupBy("_group")
        .agg(group_size, F.min("v").alias("low"), F.max("v").alias("high"))
        .select("*", F.posexplode(F.lit(list(levels))).alias("level_no", "level"))
        .withColumn("position", F.expr("level * (size - 1)"))
        .withColumn(
            "rank", F.expr("explode(sequence(floor(position), ceil(position)))")
        )
    )
    ranges = target_ranks.selectExpr(
        "_group", "rank", "low", "high", "0L AS below"
    ).distinct()
    while not ranges.filter("low < high").isEmpty():
        ranges = materialize(
            ranges.filter("low <=> high").unionByName(
                _narrow_ranges(counts, ranges.filter("low < high"))
            )
        )
    interpolated = "IF(min(low) = max(low), min(low), min(low) * (1 - position % 1) + max(low) * (position % 1))"
    return (
        target_ranks.drop("low", "high")
        .join(ranges, ["_group", "rank"])
        .groupBy("_group", "level_no", "position")
        .agg(F.expr(f"{interpolated} AS quantile"))
        .groupBy("_group")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("level_no", "quantile"))).alias(
                "_quantiles"
            )
        )
    )


def _narrow_ranges(counts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Narrow each range to the bucket containing its rank. ``below`` counts the group's values below the range."""
    # Halve first to avoid overflow. The maximum gets its own bucket, so every pass makes progress.
    fraction = "coalesce(try_divide(v / 2 - low / 2, high / 2 - low / 2), 0)"
    buckets = (
        skew_safe_join(counts, ranges, ["_group"], spread_by="v")
        .filter("v BETWEEN low AND high")
        .groupBy(
            "_group",
            "rank",
            "below",
            F.expr(
                f"IF(v = high, {_NUM_BUCKETS + 1}, floor({fraction} * {_NUM_BUCKETS})) AS slice"
            ),
        )
        .agg(F.sum("n").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
    )
    cumulative_count = F.sum("n").over(
        Window.partitionBy("_group", "rank").orderBy("slice")
    )
    with_offsets = buckets.withColumn(
        "below", F.col("below") + cumulative_count - F.col("n")
    )
    return with_offsets.filter("below <= rank AND rank < below + n").drop("slice", "n")
