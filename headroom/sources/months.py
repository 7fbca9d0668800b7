"""Partitioning of sales tables by ``yr`` and ``mon``, so that queries on a few months scan only those partitions.

Invalid years share one partition value, as do invalid months, which caps a table at about 3,000 partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

MONTH_PARTITION_COLS = ("period_yr", "period_mon")
MONTH_PARTITION_SCHEMA = "period_yr int, period_mon int"


def build_monthly_writer(df: DataFrame, rebalance: bool = True) -> DataFrameWriter:
    """Return a writer that partitions by month, rebalancing to avoid small files and split large months across tasks.

    With ``rebalance=False`` there is no shuffle, and every task writes one file for each month it holds.
    Overwriting replaces the whole table, even if the session uses dynamic partition overwrite.
    """
    output_df = df.withColumns(dict(zip(MONTH_PARTITION_COLS, _partition_values())))
    output_df = (
        output_df.hint("rebalance", *MONTH_PARTITION_COLS) if rebalance else output_df
    )
    return output_df.write.option("partitionOverwriteMode", "static").partitionBy(
        *MONTH_PARTITION_COLS
    )


def build_partition_filter(df: DataFrame) -> Column:
    """Return a predicate that prunes a table scan to the partitions for the months in ``df``."""
    month_keys = [
        key
        for (key,) in df.select(_month_key(*_partition_values())).distinct().collect()
    ]
    return _month_key(*map(F.col, MONTH_PARTITION_COLS)).isin(month_keys)


def _partition_values() -> tuple[Column, Column]:
    return F.expr("IF(yr BETWEEN 1970 AND 2199, yr, 0)"), F.expr(
        "IF(mon BETWEEN 1 AND 12, mon, 0)"
    )


def _month_key(year: Column, month: Column) -> Column:
    return year * 100 + month
