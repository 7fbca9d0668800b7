"""Global ranks, running totals and distributions that avoid single-partition windows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headroom.operators.skew import skew_safe_join
from headroom.sources.storage import create_local_table, materialize


def with_running_total(
    df: DataFrame, output_col: str, weight: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the inclusive running total of the integer ``weight`` as ``output_col``. ``order_by`` must have no ties.

    Rows are range-partitioned by ``order_by``. Each partition is summed independently and offset by the total of the
    preceding partitions, so only one number per partition is collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    totals = sorted(partitioned.groupBy("_range").agg(F.sum(weight)).collect())
    offset_rows = zip(
        (index for index, _ in totals),
        accumulate((total for _, total in totals), initial=0),
    )
    offsets = create_local_table(
        df.sparkSession, offset_rows, "_range int, _offset bigint"
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = partitioned.join(F.broadcast(offsets), "_range")
    return with_offsets.withColumn(
        output_col, F.col("_offset") + F.sum(weight).over(running_window)
    ).drop("_range", "_offset")


def with_rank(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a consecutive, 1-based row number as ``output_col``. ``order_by`` must have no ties."""
    return with_running_total(df, output_col, F.lit(1), order_by)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position``. ``order_by`` must have no ties.

    Spark limits each input partition to ``n`` rows per group before the shuffle, but only up to a threshold. Above
    it, the limit is first applied per salted subgroup, so that a huge group is never sorted by a single task.
    """
    has_limit_pushdown = n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    salted_specs = (
        []
        if has_limit_pushdown
        else [[*keys, F.pmod(F.xxhash64(*df.columns), F.lit(1024))]]
    )
    for partition_spec in (*salted_specs, keys):
        position = F.row_number().over(
            Window.partitionBy(*partition_spec).orderBy(*order_by)
        )
        df = df.withColumn("position", position).filter(f"position <= {n}")
    return df


def compute_cumulative_distribution(
    df: DataFrame, key: str, value: str, weight: Column
) -> DataFrame:
    """Return each group's distinct values with their summed ``weight``, ``cumulative_weight`` and ``group_weight``.

    Scales to any number of groups and any number of values per group.
    """
    counts = df.groupBy(key, value).agg(F.sum(weight).alias("weight"))
    running_totals = with_running_total(
        counts, "_running", F.col("weight"), [key, value]
    )
    group_totals = running_totals.groupBy(key).agg(
        F.expr("min(_running - weight) AS _start"),
        F.sum("weight").alias("group_weight"),
    )
    return skew_safe_join(
        running_totals, materialize(group_totals), [key], spread_by=value
    ).selectExpr(
        key, value, "weight", "_running - _start AS cumulative_weight", "group_weight"
    )


def with_percentile_rank(
    df: DataFrame, key: str, value: str, weight: Column, row_id: str
) -> DataFrame:
    """Add ``percentile_rank``: the percentage of the group's weight at or below each row's value."""
    ranks = compute_cumulative_distribution(df, key, value, weight).selectExpr(
        key, value, "100 * cumulative_weight / group_weight AS percentile_rank"
    )
    return skew_safe_join(df, ranks, [key, value], spread_by=row_id).select(
        *df.columns, "percentile_rank"
    )


def uniform(seed: int, *key: Column | str) -> Column:
    """Hash the key and seed to a pseudorandom number in [0, 1), independent of row order and task retries."""
    return F.shiftrightunsigned(F.xxhash64(*key, F.lit(seed)), 11) / 2.0**53


def sample_rows(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows uniformly, or all if there are fewer. Deterministic for the same keys and seed."""
    return df.orderBy(uniform(seed, key), key).limit(size)


def with_share(
    totals: DataFrame, output_col: str, amount_col: str, scale: float = 1.0
) -> DataFrame:
    """Add each row's share of the ``amount_col`` total, multiplied by ``scale``, as ``output_col``."""
    totals = materialize(totals)
    return totals.withColumn(
        output_col,
        F.try_divide(scale * F.col(amount_col), totals.agg(F.sum(amount_col)).scalar()),
    )
