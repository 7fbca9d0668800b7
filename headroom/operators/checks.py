"""Reusable data-quality checks.

A check never removes a row. It appends a tag, followed by ``"; "``, to the row's ``rejection_reason``, so one row can
fail several checks and the tags keep the order of the checks. A check on a missing column is skipped with a warning.
Chain checks with ``DataFrame.transform``, then split with ``get_valid_rows`` and ``get_rejected_rows``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom.functions.scalars import is_blank, is_full_match
from headroom.operators.skew import fits_broadcast, repeat_rows, skew_safe_join
from headroom.sources.storage import materialize

logger = logging.getLogger(__name__)

REASON_COL = "rejection_reason"
# Present after identical rows are collapsed: the number of input rows that each row represents.
COPIES_COL = "copies"
RETRY_TAG = "DUPLICATE_RETRY:system_upload_failure"
_SEPARATOR = "; "


@dataclass(frozen=True)
class ParentKeys:
    """The distinct keys of a parent table, materialized once for reuse across foreign key checks.

    Materializing tells Spark whether they are small enough to broadcast. If not, adaptive execution can split a skewed
    join partition, which it cannot do against an aggregate. If ``are_missing`` is set, ``values`` instead holds the
    orphan keys of one child table.
    """

    name: str
    values: DataFrame
    spread: tuple[str, ...] = ()
    are_missing: bool = False

    @classmethod
    def of(cls, parent: DataFrame, parent_name: str, key: str) -> ParentKeys:
        return cls(
            f"{parent_name}.{key}",
            materialize(parent.select(F.col(key).alias("_known")).distinct()),
        )

    def spread_by(self, *columns: str) -> ParentKeys:
        """Return a copy that salts hot keys by ``columns``, for checking a materialized table that may be skewed."""
        return replace(self, spread=columns)

    def among(self, key_values: list) -> ParentKeys:
        """Return a broadcast copy limited to a small list of keys, for checking rows that contain only those keys."""
        return replace(
            self,
            values=F.broadcast(self.values.filter(F.col("_known").isin(key_values))),
            spread=(),
        )

    def for_rows_of(self, table: DataFrame, column: str) -> ParentKeys:
        """Return keys for checking only ``table``, to avoid shuffling it if the parent is large and orphans are few."""
        if self.are_missing or fits_broadcast(self.values):
            return self
        child_keys_df = materialize(
            table.select(F.col(column).alias("_known")).distinct()
        )
        if fits_broadcast(child_keys_df):
            parent_keys_df = F.broadcast(
                self.values.join(F.broadcast(child_keys_df), "_known", "left_semi")
            )
        else:
            parent_keys_df = self.values.hint("merge")
        orphan_keys_df = materialize(
            child_keys_df.join(parent_keys_df, "_known", "left_anti")
        )
        return replace(self, values=orphan_keys_df, are_missing=True)


def check_nulls(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Tag values that are null, empty or whitespace-only."""
    dtypes = dict(table.dtypes)
    failures = {
        f"NULL:{column}": (
            is_blank(column) if dtypes[column] == "string" else F.isnull(column)
        )
        for column in columns
        if _has_columns(table, column)
    }
    return tag(table, failures)


def check_format(table: DataFrame, column: str, pattern: str) -> DataFrame:
    """Tag strings that do not fully match a regular expression. Nulls pass."""
    return _apply_check(
        table,
        column,
        f"FORMAT:{column}!~{pattern}",
        ~is_full_match(F.col(column), pattern),
    )


def check_range(table: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Tag values outside an inclusive range. Nulls pass."""
    return _apply_check(
        table,
        column,
        f"RANGE:{column}<{low}or>{high}",
        ~F.col(column).between(low, high),
    )


def check_allowed_values(
    table: DataFrame, column: str, allowed: Sequence[str]
) -> DataFrame:
    """Tag values that are not in ``allowed``. Nulls pass."""
    return _apply_check(
        table, column, f"INVALID_VALUE:{column}", ~F.col(column).isin(*allowed)
    )


def check_zero_volume(table: DataFrame, column: str) -> DataFrame:
    """Tag rows with zero volume, such as fees and adjustments."""
    return _apply_check(
        table, column, "ZERO_VOLUME:system_adjustment_or_fee", F.col(column) == 0
    )


def check_foreign_key(table: DataFrame, column: str, parent: ParentKeys) -> DataFrame:
    """Tag rows whose foreign key is null or missing from the parent table."""
    if not _has_columns(table, column):
        return tag(table, {})
    if parent.spread:
        parent_keys_df = parent.values.withColumn(column, F.col("_known"))
        joined_df = skew_safe_join(
            table, parent_keys_df, [column], ", ".join(parent.spread), how="left"
        )
        flagged_df = joined_df.select(*table.columns, "_known")
    else:
        flagged_df = table.join(parent.values, F.col(column) == F.col("_known"), "left")
    is_orphan = (
        F.isnull(column) | F.isnotnull("_known")
        if parent.are_missing
        else F.isnull("_known")
    )
    return tag(flagged_df, {f"REF_INTEGRITY:{column}→{parent.name}": is_orphan}).drop(
        "_known"
    )


def check_duplicates(
    table: DataFrame,
    keys: Sequence[str],
    keep: Literal["first", "last", "none"] = "first",
    order: str = "row_id",
) -> DataFrame:
    """Tag rows with duplicate keys, except any that ``keep`` retains by the unique ``order``. Nulls compare equal."""
    if not _has_columns(table, *keys):
        return tag(table, {})
    flagged_df = flag_duplicates(table, keys, "_repeated", keep, order)
    return tag(flagged_df, {f"DUPLICATE:{'+'.join(keys)}": F.col("_repeated")}).drop(
        "_repeated"
    )


def check_retries(table: DataFrame) -> DataFrame:
    """Collapse exact duplicates into a ``copies`` count and tag all but one copy as retries."""
    counts_df = table.groupBy(*table.columns).agg(F.count("*").alias(COPIES_COL))
    return tag_retries(counts_df, seen_before=F.lit(False))


def tag_retries(counts_df: DataFrame, seen_before: Column) -> DataFrame:
    """Split each distinct row's ``copies`` into the original and its retries; a row seen before has only retries."""
    retry_flags = (
        F.when(seen_before, F.lit([True]))
        .when(F.col(COPIES_COL) > 1, F.lit([False, True]))
        .otherwise(F.lit([False]))
    )
    retry_count = F.col(COPIES_COL) - (~seen_before).cast("int")
    exploded_df = counts_df.withColumn("_retry", F.explode(retry_flags)).withColumn(
        COPIES_COL, F.when(F.col("_retry"), retry_count).otherwise(1)
    )
    return tag(exploded_df, {RETRY_TAG: F.col("_retry")}).drop("_retry")


def flag_duplicates(
    table: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    keep: Literal["first", "last", "none"],
    order: str = "row_id",
) -> DataFrame:
    """Add ``flag_col``, which is true for rows with a duplicate key that the ``keep`` policy does not retain.

    Retained rows are found by aggregation and joined back on the unique ``order`` column rather than on the key, so
    key skew does not affect the join.
    """
    keep_expr = {
        "first": f"min({order})",
        "last": f"max({order})",
        "none": f"IF(count(*) = 1, min({order}), NULL)",
    }[keep]
    retained_df = (
        table.groupBy(*keys).agg(F.expr(f"{keep_expr} AS _keeper")).select("_keeper")
    )
    joined_df = table.join(retained_df, F.expr(f"{order} = _keeper"), "left")
    return joined_df.withColumn(flag_col, F.isnull("_keeper")).drop("_keeper")


def audit_duplicates(
    table: DataFrame, keys: Sequence[str], order: str = "row_id"
) -> DataFrame:
    """Return each row's key, that key's row count, and whether each of the three keep policies would reject the row."""
    keyed_df = table.select(order, F.struct(*keys).alias("_key"))
    key_stats_df = keyed_df.groupBy("_key").agg(
        F.count("*").alias("key_rows"),
        F.min(order).alias("_first"),
        F.max(order).alias("_last"),
    )
    return skew_safe_join(keyed_df, key_stats_df, ["_key"], spread_by=order).selectExpr(
        order,
        "_key.*",
        "key_rows",
        f"{order} <> _first AS rejected_keep_first",
        f"{order} <> _last AS rejected_keep_last",
        "key_rows > 1 AS rejected_keep_none",
    )


def tag(table: DataFrame, failures: dict[str, Column]) -> DataFrame:
    """Append each tag to the rows where its condition is true."""
    existing_tags = F.col(REASON_COL) if REASON_COL in table.columns else F.lit("")
    new_tags = (
        F.when(is_invalid, reason + _SEPARATOR).otherwise("")
        for reason, is_invalid in failures.items()
    )
    return table.withColumn(REASON_COL, F.concat(existing_tags, *new_tags))


def get_valid_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows that passed all checks."""
    return checked_df.filter(f"{REASON_COL} = ''").drop(REASON_COL, COPIES_COL)


def get_rejected_rows(checked_df: DataFrame) -> DataFrame:
    """Return one row, with its rejection reasons, for every input row that failed a check."""
    rejected_df = checked_df.filter(f"{REASON_COL} <> ''")
    return (
        repeat_rows(rejected_df, COPIES_COL)
        if COPIES_COL in checked_df.columns
        else rejected_df
    )


def row_weight(checked_df: DataFrame) -> Column:
    """Return the number of input rows that each checked row represents."""
    return F.col(COPIES_COL) if COPIES_COL in checked_df.columns else F.lit(1)


def explode_tags(checked_df: DataFrame) -> DataFrame:
    """Explode the rejection reasons into one row per tag, in the ``tag`` column."""
    tags_df = checked_df.filter(f"{REASON_COL} <> ''").withColumn(
        "tag", F.explode(F.split(REASON_COL, _SEPARATOR))
    )
    return tags_df.filter("tag <> ''")


def _apply_check(
    table: DataFrame, column: str, reason: str, is_invalid: Column
) -> DataFrame:
    return tag(table, {reason: is_invalid} if _has_columns(table, column) else {})


def _has_columns(table: DataFrame, *columns: str) -> bool:
    missing = [column for column in columns if column not in table.columns]
    if missing:
        logger.warning(
            "Skipping a check: the table has no column %s", ", ".join(missing)
        )
    return not missing
