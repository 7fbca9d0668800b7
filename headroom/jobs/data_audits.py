"""Jobs that audit source data quality and measure the effects of cleaning."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.market import Source, open_market
from headroom.operators.checks import audit_duplicates
from headroom.operators.profiling import profile_columns, value_counts
from headroom.plans import cleaning, diagnostics
from headroom.session import run_concurrently
from headroom.sources.schemas import DATASET_TABLES

# Columns expected to have low cardinality, so their full value counts are worth reviewing.
_CATEGORICAL_COLUMNS = (
    "outlet_size",
    "outlet_type",
    "seasonality_index",
    "holiday_type",
)


def lazy_rep_outlets(spark: SparkSession, source: Source) -> DataFrame:
    """Return every raw outlet id, flagged if it has above-median sales all booked against one or two SKUs."""
    return open_market(spark, source).lazy_reps


def outlet_dynamic_tiers(spark: SparkSession, source: Source) -> DataFrame:
    """Return each outlet master row's average monthly volume and its tier, based on exact volume quartiles."""
    return open_market(spark, source).tiered_master.select(
        "row_id", "outlet_id", "avg_monthly_volume", "dynamic_tier"
    )


def approx_dynamic_tiers(spark: SparkSession, source: Source) -> DataFrame:
    """Assign tiers as in ``outlet_dynamic_tiers`` using single-pass approximate quartiles, which are also returned."""
    outlets = open_market(spark, source).master_volumes
    return cleaning.with_approximate_tier(
        outlets.select("row_id", "outlet_id", "avg_monthly_volume")
    )


def master_decay_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count outlet master rows by recorded size and sales tier to show how stale the master data is."""
    return diagnostics.detect_stale_master_records(
        open_market(spark, source).checked_master
    )


def duplicate_key_audit(
    spark: SparkSession,
    source: Source,
    table: str = "outlet_coordinates",
    keys: Sequence[str] = ("outlet_id",),
) -> DataFrame:
    """Report which rows of a raw table each deduplication policy (keep-first, keep-last, keep-none) would reject."""
    return audit_duplicates(open_market(spark, source).raw(table), keys)


def raw_data_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every business column of the six raw tables: missing, blank and distinct counts, mode and range.

    Also writes value counts for size, outlet type, season and holiday type, as a basis for the cleaning rules.
    """
    market = open_market(spark, source)
    tables = {
        name: market.raw(name).drop("row_id", "uploaded_at")
        for name in DATASET_TABLES.values()
    }
    counts = run_concurrently(
        spark, *(partial(value_counts, table) for table in tables.values())
    )

    def union_with_table_name(dfs: Iterable[DataFrame]) -> DataFrame:
        tagged_dfs = (
            df.select(F.lit(name).alias("table_name"), "*")
            for name, df in zip(tables, dfs)
        )
        return reduce(DataFrame.union, tagged_dfs)

    category_counts = union_with_table_name(counts).filter(
        F.col("column_name").isin(*_CATEGORICAL_COLUMNS)
    )
    market.lake.write(
        "audits/raw_value_counts",
        category_counts.select("table_name", "column_name", "text", "row_count"),
    )
    return union_with_table_name(map(profile_columns, tables.values(), counts))


def sales_volume_outliers(
    spark: SparkSession, source: Source, threshold: float = 3.5
) -> DataFrame:
    """Return valid sales lines whose volume is an outlier for their outlet and SKU, with their ``z_score``.

    Outliers are reported for review but not removed, since a bulk purchase looks the same as a data entry error.
    """
    market = open_market(spark, source)
    lines = cleaning.get_valid_sales_lines(
        market.raw("transactions_history"), market.known_outlets, market.config.quality
    )
    return diagnostics.find_volume_outliers(lines, threshold)


def outlet_volume_plateaus(
    spark: SparkSession, source: Source, min_months: int = 3
) -> DataFrame:
    """Find runs of consecutive months in which an outlet's net volume is identical, which suggests a supply cap.

    ``is_at_peak`` flags plateaus at the outlet's maximum volume.
    """
    return diagnostics.find_volume_plateaus(
        open_market(spark, source).netted_sales, min_months
    )


def raw_volume_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile raw volumes per distributor: missing values, returns, fee lines, exact quartiles, minimum and maximum."""
    return diagnostics.profile_volumes(
        open_market(spark, source).raw("transactions_history")
    )


def log_volume_density(spark: SparkSession, source: Source) -> DataFrame:
    """Compute density curves of log volume before and after cleaning, at 200 points each."""
    market = open_market(spark, source)
    return diagnostics.compute_log_volume_density(
        raw=market.raw("transactions_history"), clean=market.netted_sales
    )


def volume_spread_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a 50-bin histogram of per-outlet standard deviations of cleaned volume, for values below 500 liters."""
    return diagnostics.compute_stddev_histogram(open_market(spark, source).netted_sales)


def smoothing_effect(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row comparing the mean per-outlet variability of monthly volume before and after smoothing."""
    return diagnostics.measure_smoothing_effect(
        *open_market(spark, source).together("netted_sales", "panel")
    )


def smoothing_volume_density(spark: SparkSession, source: Source) -> DataFrame:
    """Compute density curves of log monthly volume before and after smoothing, at 200 points each."""
    return diagnostics.compute_smoothing_density(
        *open_market(spark, source).together("netted_sales", "panel")
    )
