"""Single-scan profiling of a table's string and numeric columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.functions.scalars import finite_or_null, is_blank
from headroom.sources.storage import create_local_table, materialize


def value_counts(table: DataFrame) -> DataFrame:
    """Return the ``row_count`` per ``column_name`` and value: a ``text``, a finite ``number``, or null in both.

    Counts are partially aggregated before the shuffle, so a dominant value does not cause skew.
    """
    null_text = F.lit(None).cast("string")
    null_number = F.lit(None).cast("double")
    value_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            (F.col(name) if sql_type == "string" else null_text).alias("text"),
            (
                null_number
                if sql_type == "string"
                else finite_or_null(name).cast("double")
            ).alias("number"),
        )
        for name, sql_type in table.dtypes
    )
    cast_df = table.withColumns(
        {
            name: F.col(name).cast("double")
            for name, sql_type in table.dtypes
            if sql_type != "string"
        }
    )
    unpivoted = cast_df.select(F.inline(F.array(*value_structs)))
    return materialize(
        unpivoted.groupBy("column_name", "text", "number").agg(
            F.count("*").alias("row_count")
        )
    )


def profile_columns(table: DataFrame, counts: DataFrame) -> DataFrame:
    """Profile each column from its ``value_counts``, even if empty. Ties for ``top_text`` go to the smallest string."""
    has_value = "text IS NOT NULL OR number IS NOT NULL"
    stats = counts.groupBy("column_name").agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr(f"sum(row_count) FILTER (WHERE NOT ({has_value})) AS missing_values"),
        F.expr(f"count_if({has_value}) AS distinct_values"),
        F.expr(f"max(row_count) FILTER (WHERE {has_value}) AS top_count"),
        F.expr(
            "min_by(text, (-row_count, text)) FILTER (WHERE text IS NOT NULL) AS top_text"
        ),
        F.sum(F.when(F.isnotnull("text") & is_blank("text"), F.col("row_count"))).alias(
            "blank_values"
        ),
        F.expr("min(number) AS min_value"),
        F.expr("max(number) AS max_value"),
    )
    columns = create_local_table(
        table.sparkSession, table.dtypes, "column_name string, sql_type string"
    )
    count_cols = [
        "row_count",
        "missing_values",
        "distinct_values",
        "top_count",
        "blank_values",
    ]
    profile = columns.join(stats, "column_name", "left").fillna(0, count_cols)
    return profile.withColumn(
        "blank_values", F.expr("IF(sql_type = 'string', blank_values, NULL)")
    ).drop("sql_type")
