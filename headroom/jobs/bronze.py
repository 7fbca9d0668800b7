"""Bronze-layer ingestion jobs."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.market import Market, Source, open_market
from headroom.plans import deliveries
from headroom.plans.ingest import Delivery, extract_places
from headroom.session import run_concurrently
from headroom.sources.exports import read_export_lines
from headroom.sources.schemas import EXPORT_SCHEMAS
from headroom.sources.storage import counting, list_files

logger = logging.getLogger(__name__)


def bronze_ingest_transactions(
    spark: SparkSession, source: Source, csv_dir: str | None = None
) -> DataFrame:
    """Parse the sales exports, or the CSV files in ``csv_dir``, and return all typed records with ``is_malformed``.

    Well-formed records overwrite the bronze table; malformed ones are quarantined with their file name and raw text.
    """
    market = open_market(spark, source)
    lines = (
        read_export_lines(spark, csv_dir, "transactions")
        if csv_dir
        else market.export_lines
    )
    delivery = Delivery.parse(lines, "transactions")
    delivery.store(market.lake)
    return delivery.records


def bronze_ingest_all(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest the exports of all five datasets into bronze tables and return one reconciliation row per dataset.

    A dataset with no files is skipped with a warning, and its existing table is left unchanged.
    """
    market = open_market(spark, source)
    summaries = run_concurrently(
        spark,
        *(
            partial(_ingest, market, market.export_lines, dataset)
            for dataset in EXPORT_SCHEMAS
        ),
    )
    return reduce(DataFrame.unionByName, summaries)


def bronze_extract_places(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the market's relevant POIs from a nested global map release into a flat bronze table."""
    market = open_market(spark, source)
    places = extract_places(
        market.raw("map_places"),
        market.raw("poi_taxonomy"),
        market.config.quality.market,
    )
    places_with_id = places.selectExpr("monotonically_increasing_id() AS row_id", "*")
    bronze_df, counts = counting(
        partial(market.lake.write, "bronze/poi_raw"), places_with_id, F.count("*")
    )
    logger.info("Extracted %d places", *counts)
    return bronze_df.drop("row_id")


def merge_late_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Merge late-arriving sales files into the netted sales table and return it with each row's ``merge_action``.

    Malformed, invalid and re-sent records are quarantined. The merge is idempotent.
    """
    market = open_market(spark, source)
    delivery = Delivery.parse(market.export_lines, "transactions")
    history = market.raw("transactions_history")
    files = list_files(spark, market.raw_path("transactions_history"))
    return deliveries.merge_sales(
        market.lake,
        history,
        files,
        market.known_outlets,
        delivery,
        market.config.quality,
    )


def upsert_outlet_master(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert incoming changes into the outlet master table and return it with each outlet's ``merge_action``.

    Every attribute takes its last non-null value. The upsert is idempotent.
    """
    market = open_market(spark, source)
    delivery = Delivery.parse(market.export_lines, "outlet_master")
    return deliveries.merge_master(market.lake, market.raw("outlet_master"), delivery)


def _ingest(market: Market, lines: DataFrame, dataset: str) -> DataFrame:
    delivery = Delivery.parse(lines, dataset)
    if delivery.lines.isEmpty():
        logger.warning("No files were delivered for %s", dataset)
    else:
        delivery.store(market.lake)
    return delivery.account()
