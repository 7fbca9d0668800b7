"""Tests for month-partitioned tables. Unrequested partitions are deliberately corrupted to verify pruning."""

from pathlib import Path

from headroom.sources.storage import Lake, create_local_table

SCHEMA = "item string, yr int, mon int, amount bigint"
KEY_COLUMNS = ["item", "yr", "mon"]
ROWS = [
    ("a", 2025, 3, 1),
    ("a", 2025, 4, 2),
    ("b", 2025, 13, 3),
    ("b", 2025, 0, 4),
    ("c", None, None, 5),
]


def corrupt_month_partition(base_dir, month):
    files = list(Path(base_dir).rglob(f"period_mon={month}/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"spoiled")


def test_lake_table_preserves_invalid_months_and_prunes_partitions(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    assert sorted(
        lake.write_by_month("sales", create_local_table(spark, ROWS, SCHEMA)).collect()
    ) == sorted(ROWS)
    corrupt_month_partition(tmp_path, 4)
    assert sorted(lake.read_months("sales", [(2025, 3), (2025, 13)]).collect()) == [
        ROWS[0],
        ROWS[2],
    ]


def test_overwrite_removes_stale_month_partitions(spark, tmp_path, request):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    )
    lake = Lake(spark, str(tmp_path))
    for rows in (ROWS, ROWS[:1], []):
        lake.write_by_month("sales", create_local_table(spark, rows, SCHEMA))
        assert sorted(lake.read("sales").collect()) == sorted(rows)
    assert lake.read_months("sales", [(2025, 3)]).columns == [*KEY_COLUMNS, "amount"]
