"""Test that the code paths for large or skewed data preserve results and distribute work across tasks."""

import pytest
from pyspark.sql import functions as F

from headroom.config import QualityRules
from headroom.operators.checks import REASON_COL, ParentKeys, check_foreign_key
from headroom.operators.skew import repeat_rows, skew_safe_join
from headroom.plans import cleaning, portfolio
from headroom.sources.storage import (
    estimate_input_bytes,
    create_local_table,
    materialize,
)
from tests.support import assert_same_rows, recorded_stages, collect_rows


def get_max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(
    spark, no_broadcasts, how
):
    left = spark.range(6000).selectExpr(
        "id", "CASE WHEN id < 5000 THEN 0 WHEN id % 9 > 0 THEN id % 40 END AS key"
    )
    right = spark.range(60).selectExpr("id % 30 AS key", "id AS payload")
    joined = skew_safe_join(left, right, ["key"], "id", rows_per_task=100, how=how)
    assert_same_rows(collect_rows(joined), collect_rows(left.join(right, "key", how)))
    assert get_max_partition_size(joined) < joined.count() / 3


def test_join_does_not_broadcast_table_that_is_small_only_on_disk(spark):
    right = materialize(
        spark.range(200_000).selectExpr("id AS key", "xxhash64(id) AS payload")
    )
    left = spark.range(2_000_000).selectExpr("id", "id % 400000 AS key")
    with recorded_stages(spark) as stages:
        counts = (
            skew_safe_join(left, right, ["key"], "id", how="left")
            .selectExpr("count(*)", "count(payload)")
            .first()
        )
    assert counts == (2_000_000, 1_000_000)
    assert sum(stage.resultSize() for stage in stages) < estimate_input_bytes(right) / 4


def test_repeat_rows_splits_large_counts_across_partitions(spark):
    repeat_counts = create_local_table(
        spark, [("many", 1001), ("even", 200), ("one", 1)], "name string, times bigint"
    )
    repeated = repeat_rows(repeat_counts, "times", rows_per_task=100)
    assert dict(repeated.groupBy("name").count().collect()) == {
        "many": 1001,
        "even": 200,
        "one": 1,
    }
    assert get_max_partition_size(repeated) < 1001


def test_foreign_key_check_distributes_hot_key_across_tasks(spark, no_broadcasts):
    transactions = spark.range(3_000_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 1000) AS outlet"
    )
    parent_keys = ParentKeys.of(spark.range(999), "master", "id").spread_by("id")
    checked = check_foreign_key(transactions, "outlet", parent_keys).withColumn(
        "task", F.spark_partition_id()
    )
    task_counts = (
        checked.groupBy("task")
        .agg(F.expr("count_if(outlet = 0)"), F.expr(f"count_if({REASON_COL} <> '')"))
        .collect()
    )
    _, hot_key_counts, orphan_counts = zip(*task_counts)
    assert (
        sum(orphan_counts) == 2_000
        and sum(hot_key_counts) == 1_002_000
        and max(hot_key_counts) < 0.65 * sum(hot_key_counts)
    )


@pytest.fixture
def many_sales(spark):
    """Yield one transaction per outlet and month for 600 outlets, with shuffle partitions temporarily set to 1."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    yield spark.range(600_000).selectExpr(
        *(
            "concat('OUT_', 10000 + id % 600) AS outlet_id",
            "int(id DIV 6000) AS yr",
            "int(id DIV 600 % 10) AS mon",
        ),
        *(
            "'DIST_W_01' AS distributor_id",
            "'SKU_01' AS sku_id",
            "1D AS volume_liters",
            "2D AS total_bill_value",
        ),
    )
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def get_partition_sizes(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def test_transaction_cleaning_scales_partitions_with_input_size(many_sales):
    line_counts = many_sales.groupBy("outlet_id").agg(F.count("*").alias("line_count"))
    outlets = ParentKeys.of(line_counts, "outlet_master", "outlet_id")
    partition_sizes = get_partition_sizes(
        cleaning.clean_transactions(many_sales, outlets, line_counts, QualityRules())
    )
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) < 300_000


def test_monthly_aggregation_scales_partitions_with_input_size(many_sales):
    peers = F.broadcast(
        many_sales.selectExpr("outlet_id", "'all' AS peer_group").distinct()
    )
    partition_sizes = get_partition_sizes(
        portfolio.compute_peer_monthly_volumes(many_sales, peers)
    )
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) < 300_000
