"""Streams end at the batch result although files arrive out of order, in several runs, and a batch dies halfway."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from headroom.config import Config, QualityRules
from headroom.jobs import streams
from headroom.operators.checks import ParentKeys
from headroom.sources.storage import Lake
from headroom.streaming.runner import LiveTable
from headroom.streaming.sales import Uploads, netted_sales
from tests.awkward import build_edge_case_tables
from tests.support import (
    assert_matches_sql_spec,
    recorded_stages,
    write_rows,
    write_tables,
)


@pytest.fixture
def run_with_a_crash(spark, tmp_path, monkeypatch):
    start = LiveTable.start

    def start_and_die_in_the_second_batch(live, **trigger):
        def apply_then_die(batch, batch_id):
            live.apply_batch(batch, batch_id)
            if batch_id == 1:
                raise ConnectionError(
                    "lost after writing, before the batch was committed"
                )

        return start(replace(live, apply_batch=apply_then_die), **trigger)

    def run(job, table):
        tables = build_edge_case_tables()
        rows = tables.pop(table)
        config = Config(write_tables(tmp_path / "raw", tables), str(tmp_path / "lake"))
        for part in (2, 1):
            write_rows(
                f"{config.raw_dir}/{table}.parquet/{part}.parquet", table, rows[part::3]
            )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost after writing"
        ):
            patch.setattr(LiveTable, "start", start_and_die_in_the_second_batch)
            job(spark, config)
        write_rows(f"{config.raw_dir}/{table}.parquet/0.parquet", table, rows[0::3])
        assert_matches_sql_spec(job(spark, config), job.__name__, config.raw_dir)
        return config

    return run


def test_a_batch_is_shuffled_and_stored_only_a_few_times_against_a_large_master(
    spark, tmp_path
):
    def lines(first, last):
        return spark.range(first, last).selectExpr(
            *(
                "concat('OUT_', abs(xxhash64(id % 500))) AS outlet_id",
                "2025 AS yr",
                "int(1 + id DIV 25000) AS mon",
            ),
            *(
                "'DIST_W_01' AS distributor_id",
                "concat('SKU_', 10 + id DIV 500 % 50) AS sku_id",
            ),
            *("1D AS volume_liters", "2D AS total_bill_value"),
        )

    master = spark.range(150_000).selectExpr(
        "concat('OUT_', abs(xxhash64(id))) AS outlet_id"
    )
    uploads = Uploads(
        lines(0, 0), ParentKeys.of(master, "outlet_master", "outlet_id"), QualityRules()
    )
    live = netted_sales(uploads, Lake(spark, str(tmp_path)))
    live.apply_batch(lines(0, 100), 0)
    with recorded_stages(spark) as stages:
        live.apply_batch(lines(0, 300_000), 1)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 4.5 * 300_000
    assert sum(stage.outputRecords() for stage in stages) < 3.5 * 300_000
    assert live.table.current().selectExpr("count(*)", "max(line_count)").first() == (
        300_000,
        1,
    )


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_rejection_counts,
        streams.stream_flatline_watch,
        streams.stream_upload_monitor,
    ],
)
def test_running_figures(run_with_a_crash, job):
    run_with_a_crash(job, "transactions_history")


def test_a_single_file_is_read_in_several_batches_and_only_once(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        counts = streams.stream_upload_monitor(
            spark, Config(awkward_dir, str(tmp_path))
        )
        assert len(list(tmp_path.glob("live/uploads/counts/version=*"))) == 3
    assert_matches_sql_spec(counts, "stream_upload_monitor", awkward_dir)


def test_a_folder_of_one_file_comes_in_batches_and_may_grow_but_not_change(
    spark, tmp_path
):
    rows = build_edge_case_tables()["transactions_history"]
    config = Config(str(tmp_path / "raw"), str(tmp_path / "lake"))

    def deliver(name, part):
        write_rows(
            f"{config.raw_dir}/transactions_history.parquet/{name}.parquet",
            "transactions_history",
            part,
        )
        return streams.stream_upload_monitor(spark, config)

    deliver("first file", rows[:500])
    assert len(list(tmp_path.glob("lake/live/uploads/counts/version=*"))) == 3
    assert_matches_sql_spec(
        deliver("second", rows[500:]), "stream_upload_monitor", config.raw_dir
    )
    with pytest.raises(RuntimeError, match="has changed"):
        deliver("first file", rows)
