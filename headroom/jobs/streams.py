"""Streaming jobs that process all available files and return the updated live table.

Rerunning a job against the same lake resumes from its checkpoint. For continuous updates, call ``start`` on the
``LiveTable`` from ``headroom.streaming`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headroom.market import Market, Source, open_market
from headroom.sources.schemas import RAW_TABLE_SCHEMAS
from headroom.sources.storage import Lake
from headroom.streaming import places, sales
from headroom.streaming.runner import read_parquet_stream


def stream_transaction_netting(spark: SparkSession, source: Source) -> DataFrame:
    """Update net sales from new uploads. Invalid lines and retries are quarantined, however late they arrive."""
    return sales.netted_sales(
        *_open_upload_stream(open_market(spark, source), "netting")
    ).catch_up()


def stream_rejection_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Update running failure counts per data quality check and sales month."""
    return sales.rejection_counts(
        *_open_upload_stream(open_market(spark, source), "rejections")
    ).catch_up()


def stream_flatline_watch(spark: SparkSession, source: Source) -> DataFrame:
    """Track each outlet's variation in monthly volume to date and flag outlets that appear supply-constrained."""
    market = open_market(spark, source)
    live_table = sales.monitor_flatlines(
        *_open_upload_stream(market, "flatlines"), market.config.demand
    )
    return live_table.catch_up()


def stream_upload_monitor(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each distributor's daily uploads, including late lines, returns and fee lines."""
    return sales.monitor_uploads(
        *_open_raw_stream(open_market(spark, source), "transactions_history", "uploads")
    ).catch_up()


def stream_poi_catchment(spark: SparkSession, source: Source) -> DataFrame:
    """Update nearby footfall driver and competitor counts from new POIs, and return outlets with at least one."""
    market = open_market(spark, source)
    stream_df, stream_lake = _open_raw_stream(market, "poi_raw", "catchments")
    live_table = places.stream_catchment_counts(
        stream_df,
        *market.together("coordinates", "taxonomy"),
        stream_lake,
        market.config.catchment,
    )
    return live_table.catch_up().filter("poi_total_catchment > 0")


def _open_raw_stream(
    market: Market, table_name: str, stream_name: str
) -> tuple[DataFrame, Lake]:
    """Return a streaming DataFrame for a raw table and the lake folder for its output tables and checkpoint."""
    stream_lake = Lake(market.spark, market.lake.path(f"live/{stream_name}"))
    return (
        read_parquet_stream(
            market.spark,
            market.raw_path(table_name),
            RAW_TABLE_SCHEMAS[table_name],
            stream_lake.path("landing"),
        ),
        stream_lake,
    )


def _open_upload_stream(market: Market, stream_name: str) -> tuple[sales.Uploads, Lake]:
    stream_df, stream_lake = _open_raw_stream(
        market, "transactions_history", stream_name
    )
    return (
        sales.Uploads(stream_df, market.known_outlets, market.config.quality),
        stream_lake,
    )
