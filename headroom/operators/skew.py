"""Skew handling that spreads hot keys across tasks without dropping rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom.session import get_broadcast_threshold, get_task_count
from headroom.sources.storage import estimate_input_bytes

# Track only the hottest keys to bound the list size. Any other key holds under 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000
_ROWS_PER_TASK = 250_000
# Allows for a join side that replicates its input rows, e.g. a point exploded to its nine surrounding grid cells.
_BROADCAST_MARGIN = 10


def find_hot_keys(
    key_counts: DataFrame, key: str, count_col: str, rows_per_task: int = _ROWS_PER_TASK
) -> list:
    """Return the hottest keys whose row count in ``count_col`` exceeds ``rows_per_task``."""
    hot_keys = (
        key_counts.filter(F.col(count_col) > rows_per_task)
        .orderBy(F.desc(count_col), key)
        .limit(_MAX_HOT_KEYS)
    )
    return [row[key] for row in hot_keys.select(key).collect()]


def isin_null_safe(key: str, values: list) -> Column:
    """Check whether ``key`` is in ``values``, using null-safe equality."""
    return F.when(F.isnull(key), None in values).otherwise(
        F.col(key).isin([v for v in values if v is not None])
    )


def repartition_by_key(df: DataFrame, key: str, estimated_rows: int) -> DataFrame:
    """Repartition by ``key``, deriving the partition count from ``estimated_rows``.

    Intended for aggregations that keep nearly every row in memory. Adaptive query execution sizes partitions by
    compressed bytes, which can put millions of narrow rows in a single task.
    """
    if estimated_rows <= _ROWS_PER_TASK:
        return df.repartition(key)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        cores * math.ceil(estimated_rows / _ROWS_PER_TASK / cores), key
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the input of ``df`` is small enough to fit on the driver once decompressed and hashed."""
    return estimate_input_bytes(df) * _BROADCAST_MARGIN <= get_broadcast_threshold(
        df.sparkSession
    )


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint unless the DataFrame passes ``fits_broadcast``.

    The optimizer estimates size from the compressed bytes of the columns read, so a million rows can look small.
    """
    return df if fits_broadcast(df) else df.hint("merge")


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    rows_per_task: int = _ROWS_PER_TASK,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left equi-join, limiting each task to about ``rows_per_task`` left rows per join key.

    ``right`` is broadcast if its input is small. Otherwise ``left`` is read twice: once to find its hot keys and once
    to salt their rows by the hash of ``spread_by``. Right rows are replicated only for hot keys.
    """
    spark = left.sparkSession
    if fits_broadcast(right):
        return left.join(F.broadcast(right), list(keys), how)
    salt_counts = left.groupBy(*keys).agg(
        F.expr(f"ceil(count(*) / {rows_per_task}) AS _shares")
    )
    hot_keys = F.broadcast(
        salt_counts.filter("_shares > 1")
        .orderBy(F.desc("_shares"), *keys)
        .limit(_MAX_HOT_KEYS)
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.join(hot_keys, list(keys), "left")
            .withColumn("_salt", F.expr(salt_expr))
            .drop("_shares")
        )

    salted_left = add_salt(left, f"pmod(xxhash64({spread_by}), coalesce(_shares, 1))")
    # Force a sort-merge join: the optimizer estimates size from compressed bytes and ignores row growth from explode,
    # so it might still broadcast this side.
    salted_right = add_salt(
        right, "explode(sequence(0L, coalesce(_shares, 1) - 1))"
    ).hint("merge")
    salted_keys = [*keys, "_salt"]
    return (
        salted_left.repartition(get_task_count(spark), *salted_keys)
        .join(salted_right, salted_keys, how)
        .drop("_salt")
    )


def repeat_rows(
    df: DataFrame, count_col: str, rows_per_task: int = _ROWS_PER_TASK
) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Counts must be positive.

    Large counts are first split into chunks that are distributed across tasks.
    """
    chunks = df.selectExpr(
        "*", f"explode(sequence(0L, {count_col} - 1, {rows_per_task})) AS _done"
    )
    repeated = chunks.repartition(
        get_task_count(df.sparkSession), *chunks.columns
    ).selectExpr(
        "*",
        f"explode(sequence(1L, least({count_col} - _done, {rows_per_task}))) AS _copy",
    )
    return repeated.drop(count_col, "_done", "_copy")
