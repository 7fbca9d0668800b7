"""Publish a validated dataset: reconcile row counts, write valid rows to silver and quarantine the rest."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.operators.checks import (
    REASON_COL,
    get_valid_rows,
    get_rejected_rows,
    row_weight,
    explode_tags,
)
from headroom.session import run_concurrently
from headroom.sources.storage import Lake, counting, materialize, write_parquet

logger = logging.getLogger(__name__)

MANIFEST_TABLE = "silver/rejection_manifest"
_WRITERS = {
    "transactions": Lake.write_by_month,
    "outlet_coordinates": Lake.write_by_area,
    "poi": Lake.write_by_area,
}


class RowsLostError(RuntimeError):
    """Raised when a dataset's valid and rejected row counts do not sum to its input row count."""


@dataclass(frozen=True)
class Run:
    """Identifies a pipeline run in the manifest. Rerunning with the same ID overwrites only that run's entries."""

    run_id: str
    started_at: datetime


@dataclass(frozen=True)
class PublishResult:
    """Row counts and outputs for a published dataset. All three DataFrames are materialized to avoid recomputation."""

    dataset: str
    input_rows: int
    clean_rows: int
    rejected_rows: int
    silver_rows: int
    checked: DataFrame
    silver: DataFrame
    manifest_entries: DataFrame


def publish(
    lake: Lake, run: Run, dataset: str, raw_df: DataFrame, checked_df: DataFrame
) -> PublishResult:
    """Write valid rows to the silver table, quarantine rejected rows and update the manifest.

    Nothing is overwritten unless the row counts reconcile. Checked rows are counted during materialization and
    compared with the row counts in the raw files' footers.
    """
    is_valid = F.col(REASON_COL) == ""
    weight = row_weight(checked_df)
    count_aggs = (
        F.sum(F.when(is_valid, weight)),
        F.sum(F.when(~is_valid, weight)),
        F.count_if(is_valid),
    )
    input_count, (checked_df, (valid_count, rejected_count, silver_count)) = (
        run_concurrently(
            lake.spark,
            raw_df.count,
            partial(counting, materialize, checked_df, *count_aggs),
        )
    )
    if valid_count + rejected_count != input_count:
        raise RowsLostError(
            f"{dataset}: {input_count} rows came in, but {valid_count} are clean and {rejected_count} rejected"
        )
    logger.info(
        "%s: %d clean and %d rejected rows", dataset, valid_count, rejected_count
    )
    write = partial(_WRITERS.get(dataset, Lake.write), lake)
    silver_df, entries, _ = run_concurrently(
        lake.spark,
        lambda: write(f"silver/{dataset}", get_valid_rows(checked_df)),
        lambda: _write_manifest_entries(lake, run, dataset, checked_df),
        lambda: write_rejects(
            lake,
            f"silver/rejected/{dataset}",
            get_rejected_rows(checked_df),
            rejected_count > 0,
        ),
    )
    return PublishResult(
        dataset,
        input_count,
        valid_count,
        rejected_count,
        silver_count,
        checked_df,
        silver_df,
        entries,
    )


def write_rejects(
    lake: Lake, table_name: str, df: DataFrame, has_rows: bool | None = None
) -> DataFrame:
    """Write rejected rows as Parquet, plus CSV for manual review. Empty input only clears an existing table."""
    if has_rows is None:
        df, (has_rows,) = counting(materialize, df, F.count("*"))
    if has_rows or lake.has(table_name):
        df = lake.write(table_name, df)
        lake.write_csv(table_name, df)
    return df


def read_manifest(lake: Lake) -> DataFrame:
    """Read the rejection manifest entries for all runs."""
    return lake.spark.read.parquet(lake.path(MANIFEST_TABLE), recursiveFileLookup=True)


def _write_manifest_entries(
    lake: Lake, run: Run, dataset: str, checked_df: DataFrame
) -> DataFrame:
    failure_counts = (
        explode_tags(checked_df)
        .groupBy(F.substring_index("tag", ":", 1).alias("check_type"))
        .agg(F.sum(row_weight(checked_df)).alias("row_count"))
    )
    run_metadata = {"run_id": run.run_id, "run_at": run.started_at, "dataset": dataset}
    entries = failure_counts.select(
        *(F.lit(value).alias(name) for name, value in run_metadata.items()), "*"
    )
    return write_parquet(entries, lake.path(f"{MANIFEST_TABLE}/{run.run_id}/{dataset}"))
