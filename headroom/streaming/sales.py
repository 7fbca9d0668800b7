"""Streaming tables built from uploaded sales lines. Late-arriving lines are never dropped."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from headroom.config import DemandRules, QualityRules
from headroom.functions.scalars import finite_or_null, coefficient_of_variation
from headroom.operators.checks import (
    COPIES_COL,
    REASON_COL,
    RETRY_TAG,
    ParentKeys,
    get_valid_rows,
    get_rejected_rows,
    tag_retries,
    explode_tags,
)
from headroom.operators.skew import fits_broadcast
from headroom.plans.cleaning import (
    NETTING_AGGS,
    check_sales_lines,
    net_sales,
    select_sales_lines,
)
from headroom.session import run_concurrently
from headroom.sources.ledger import Ledger
from headroom.sources.schemas import (
    PANEL_KEY,
    SALES_KEY,
    SALES_LINE_COLS,
    SALES_LINE_SCHEMA,
)
from headroom.sources.storage import Lake, materialize
from headroom.sources.versioned import UpsertTable, VersionedLog, summed
from headroom.streaming.runner import LiveTable

# Sorting by these columns clusters similar rows, which greatly improves file and shuffle compression.
_CLUSTERING_COLS = ("yr", "mon", "distributor_id", "sku_id", "volume_liters")


@dataclass(frozen=True)
class Uploads:
    """A stream of raw sales lines, with the outlet keys and rules to validate them exactly as the batch job does.

    A retry may arrive months after the original, so the deduplication history can never expire. It is kept in a ledger
    on shared storage instead of the state store, and each batch reads only the parts that may contain its own lines.
    """

    stream: DataFrame
    outlets: ParentKeys
    rules: QualityRules

    def feed(
        self,
        table: VersionedLog,
        lake: Lake,
        *writers: Callable[[int, DataFrame], None],
    ) -> LiveTable:
        """Build a live table that calls ``writers`` with each batch's ID and its tagged, deduplicated lines."""
        ledger = seen_lines(lake)

        def update_ledger(batch_id: int, tagged_df: DataFrame) -> None:
            ledger.enter(
                batch_id,
                tagged_df.where(~F.col(REASON_COL).contains(RETRY_TAG)).select(
                    *SALES_LINE_COLS
                ),
            )

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            lines_df = self._validated(batch_df)
            tagged_df = _with_retry_tags(
                lines_df,
                materialize(
                    ledger.known(lines_df.select(*SALES_LINE_COLS), before=batch_id)
                ),
            )
            run_concurrently(
                lake.spark,
                *(
                    partial(writer, batch_id, tagged_df)
                    for writer in (update_ledger, *writers)
                ),
            )

        return LiveTable(table, self.stream, apply_batch)

    def _validated(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a batch's distinct lines with their ``copies`` count and all tags except the retry tag."""
        lines_df = (
            select_sales_lines(batch_df)
            .groupBy(*SALES_LINE_COLS)
            .agg(F.count("*").alias(COPIES_COL))
        )
        outlets = self.outlets.for_rows_of(batch_df, "outlet_id").spread_by(
            *SALES_LINE_COLS
        )
        return materialize(
            check_sales_lines(lines_df, outlets, self.rules).sortWithinPartitions(
                *_CLUSTERING_COLS
            )
        )


def _with_retry_tags(lines_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Tag retries in materialized lines, avoiding a shuffle and rematerialization if ``seen_df`` can be broadcast."""
    # A struct join key makes the comparison null-safe.
    join_key = F.struct(*SALES_LINE_COLS).alias("_line")
    can_broadcast = fits_broadcast(seen_df)
    lookup_df = seen_df.select(join_key, F.lit(True).alias("_known")).hint(
        "broadcast" if can_broadcast else "merge"
    )
    joined_df = (
        lines_df.select("*", join_key).join(lookup_df, "_line", "left").drop("_line")
    )
    tagged_df = tag_retries(joined_df, seen_before=F.isnotnull("_known")).drop("_known")
    return tagged_df if can_broadcast else materialize(tagged_df)


def seen_lines(lake: Lake) -> Ledger:
    return Ledger(lake.spark, lake.path("seen_lines"), SALES_LINE_SCHEMA)


def netted_sales(uploads: Uploads, lake: Lake) -> LiveTable:
    """Build the netted sales table, partitioned by month. Rejected lines go to the ``get_sales_quarantine`` log."""
    schema = f"{SALES_LINE_SCHEMA}, line_count bigint, is_return boolean"
    merge_aggs = [*NETTING_AGGS, *summed("line_count")]
    path = lake.path("sales")
    table = UpsertTable(
        lake.spark,
        path,
        schema,
        SALES_KEY,
        merge_aggs,
        by_month=True,
        gathers_months=False,
    )

    def upsert_net_sales(batch_id: int, tagged_df: DataFrame) -> None:
        table.upsert(
            batch_id,
            get_valid_rows(
                net_sales(tagged_df).withColumnRenamed(COPIES_COL, "line_count")
            ),
        )

    def write_quarantine(batch_id: int, tagged_df: DataFrame) -> None:
        get_sales_quarantine(lake).write(batch_id, get_rejected_rows(tagged_df))

    return uploads.feed(table, lake, upsert_net_sales, write_quarantine)


def get_sales_quarantine(lake: Lake) -> VersionedLog:
    return VersionedLog(
        lake.spark, lake.path("rejected"), f"{SALES_LINE_SCHEMA}, {REASON_COL} string"
    )


def rejection_counts(uploads: Uploads, lake: Lake) -> LiveTable:
    """Build a live table of line counts by sales month and rejection tag."""
    keys = ["yr", "mon", "tag"]
    schema = "yr int, mon int, tag string, line_count bigint"
    table = UpsertTable(
        lake.spark, lake.path("counts"), schema, keys, summed("line_count")
    )

    def upsert_counts(batch_id: int, tagged_df: DataFrame) -> None:
        table.upsert(
            batch_id,
            explode_tags(tagged_df)
            .groupBy(*keys)
            .agg(F.sum(COPIES_COL).alias("line_count")),
        )

    return uploads.feed(table, lake, upsert_counts)


def monitor_flatlines(uploads: Uploads, lake: Lake, rules: DemandRules) -> LiveTable:
    """Track the variation in each outlet's monthly volume using two chained streams.

    The first validates uploads and logs each batch's volume deltas by outlet and month, which reduces even a very large
    outlet to a few rows. The second reads that log and keeps each outlet's monthly totals as keyed state. A late line
    or a return then needs only a state lookup for its outlet, and no other data is reread.
    """
    spark = lake.spark
    delta_schema = "outlet_id string, period string, batch bigint, volume double"
    change_log = VersionedLog(spark, lake.path("month_changes"), delta_schema)
    stats_schema = (
        "outlet_id string, periods bigint, mean_volume double, max_volume double"
    )
    output_schema = f"{stats_schema}, volume_cv double, is_flatlined boolean"
    stats_table = UpsertTable(spark, lake.path("figures"), output_schema, ["outlet_id"])

    def log_changes(batch_id: int, tagged_df: DataFrame) -> None:
        monthly_groups = get_valid_rows(tagged_df).groupBy(
            "outlet_id", F.concat_ws(" ", *PANEL_KEY[1:]).alias("period")
        )
        change_log.write(
            batch_id,
            monthly_groups.agg(
                F.expr(f"{batch_id}L AS batch"), F.sum("volume_liters").alias("volume")
            ),
        )

    changes = (
        spark.readStream.schema(change_log.schema)
        .option("ignoreMissingFiles", True)
        .parquet(f"{change_log.path}/version=*")
    )
    state_schema = "periods array<string>, batches array<bigint>, volumes array<double>"
    stats_df = changes.groupBy("outlet_id").applyInPandasWithState(
        _update_monthly_state,
        f"{stats_schema}, deviation double",
        state_schema,
        "update",
        "NoTimeout",
    )
    cv = coefficient_of_variation(F.col("deviation"), F.col("mean_volume"))
    is_flatlined = (cv < rules.flatline_cv) & (F.col("mean_volume") > 0)
    return LiveTable(
        stats_table,
        stats_df.withColumns({"volume_cv": cv, "is_flatlined": is_flatlined}).drop(
            "deviation"
        ),
        lambda batch_df, batch_id: stats_table.upsert(batch_id, batch_df),
        upstream=uploads.feed(change_log, lake, log_changes),
    )


def _update_monthly_state(
    key: tuple, changes: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update an outlet's monthly totals and yield its stats. Each month's last batch ID makes replays idempotent."""
    monthly_state = (
        {period: (batch_id, volume) for period, batch_id, volume in zip(*state.get)}
        if state.exists
        else {}
    )
    delta_chunks = (
        zip(*(pdf[name].tolist() for name in ("batch", "period", "volume")))
        for pdf in changes
    )
    for batch_id, period, delta in sorted(chain.from_iterable(delta_chunks)):
        last_batch_id, volume = monthly_state.get(period, (-1, 0.0))
        if batch_id > last_batch_id:
            monthly_state[period] = batch_id, volume + delta
    batch_ids, volumes = map(list, zip(*monthly_state.values()))
    state.update((list(monthly_state), batch_ids, volumes))
    stddev = np.std(volumes, ddof=1) if len(volumes) > 1 else 0.0
    stats = {
        "periods": len(volumes),
        "mean_volume": np.mean(volumes),
        "max_volume": max(volumes),
    }
    yield pd.DataFrame({"outlet_id": key, **stats, "deviation": stddev})


def monitor_uploads(stream_df: DataFrame, lake: Lake) -> LiveTable:
    """Count total, late, return and fee (zero-volume) lines by distributor and upload date, without validation."""
    schema = (
        "upload_date date, distributor_id string, line_count bigint, late_lines bigint, return_lines bigint, "
        "zero_lines bigint"
    )
    table = UpsertTable(
        lake.spark, lake.path("counts"), schema, ["upload_date", "distributor_id"]
    )
    counts_df = stream_df.groupBy(
        F.expr("date(uploaded_at) AS upload_date"), "distributor_id"
    ).agg(
        F.count("*").alias("line_count"),
        F.expr(
            "count_if(yr * 12L + mon < year(uploaded_at) * 12 + month(uploaded_at)) AS late_lines"
        ),
        F.count_if(finite_or_null("volume_liters") < 0).alias("return_lines"),
        F.count_if(F.col("volume_liters") == 0).alias("zero_lines"),
    )
    return LiveTable(
        table, counts_df, lambda batch_df, batch_id: table.upsert(batch_id, batch_df)
    )
