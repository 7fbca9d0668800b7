"""Tests for the lake output of the bronze and silver jobs, including reruns and failures."""

from dataclasses import replace
from pathlib import Path

import pytest

from headroom.config import Config
from headroom.jobs import bronze
from headroom.market import Market
from headroom.plans.quarantine import RowsLostError, publish
from headroom.sources.exports import read_export_lines
from headroom.sources.storage import Lake
from tests.awkward import build_edge_case_tables
from tests.support import assert_matches_sql_spec


@pytest.fixture
def config(awkward_dir, tmp_path):
    return Config(awkward_dir, str(tmp_path / "lake"))


@pytest.fixture
def lake(spark, config):
    return Lake(spark, config.lake_dir)


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    for name in ("a b+.csv", "c.csv"):
        (tmp_path / "notes" / name).write_text(
            "".join(f"{number}\r\n" for number in range(1, 2001)), newline=""
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    try:
        lines = sorted(read_export_lines(spark, str(tmp_path)).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [
        ("notes", f"notes/{name}", n, f"{n}\r")
        for name in ("a b+.csv", "c.csv")
        for n in range(1, 2001)
    ]
    assert lines == [(row_id, *line) for row_id, line in enumerate(expected, start=1)]


def test_csv_ingestion_matches_line_table_ingestion(spark, config, lake, tmp_path):
    csv_dir = tmp_path / "transactions"
    csv_dir.mkdir()
    lines = [
        text or ""
        for _, dataset, _, _, text in build_edge_case_tables()["export_lines"]
        if dataset == "transactions"
    ]
    (csv_dir / "000000.csv").write_text("\n".join(lines), encoding="utf-8", newline="")
    transactions_df = bronze.bronze_ingest_transactions(
        spark, config, csv_dir=str(csv_dir)
    )
    assert_matches_sql_spec(
        transactions_df, "bronze_ingest_transactions", config.raw_dir
    )
    assert ("transactions/000000.csv", 11, "END OF REPORT") in lake.read(
        "bronze/malformed/transactions"
    ).collect()


def test_bronze_rerun_overwrites_tables_and_warns_of_missing_datasets(
    spark, config, lake, caplog
):
    bronze.bronze_ingest_all(spark, config)
    summary = (
        bronze.bronze_ingest_all(spark, config)
        .filter("dataset = 'transactions'")
        .first()
    )
    assert lake.read("bronze/transactions_history").count() == summary.loaded_rows
    assert lake.read("bronze/malformed/transactions").count() == summary.malformed_lines
    assert "No files were delivered for outlet_coordinates" in caplog.text


def test_row_count_mismatch_fails_before_overwrite(spark, config, lake):
    market = Market(spark, config)
    with pytest.raises(RowsLostError):
        publish(
            lake,
            market.run,
            "holiday_list",
            market.raw("holiday_list"),
            market.checked_holidays.offset(1),
        )
    assert not lake.has("silver/holiday_list")


def get_parquet_mtimes(lake, table):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(lake.path(table)).rglob("*.parquet")
    }


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (bronze.merge_late_transactions, "merged/transactions"),
        (bronze.upsert_outlet_master, "merged/outlet_master"),
    ],
)
def test_reprocessing_same_files_is_idempotent(spark, config, lake, job, table):
    job(spark, config)
    mtimes_before = get_parquet_mtimes(lake, table)
    assert_matches_sql_spec(job(spark, config), job.__name__, config.raw_dir)
    assert mtimes_before and get_parquet_mtimes(lake, table) == mtimes_before
