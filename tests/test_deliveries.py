"""Tests that merges reach the same state however files are batched, ordered or replayed. All data is synthetic."""

from datetime import datetime

import pytest

from headroom.config import Config
from headroom.jobs import bronze
from headroom.sources.storage import Lake
from tests.support import write_tables

OUTLET_MASTER_ROWS = [
    (1, "OUT_00001", "Small", 1, "Kiosk"),
    (2, "OUT_00002", "Large", 2, None),
]


@pytest.fixture
def deliver(spark, tmp_path_factory):
    """Return a function that runs a job on a batch of files, given as a mapping of file name to lines.

    All calls share one lake. A raw table is rewritten only if its rows have changed.
    """
    config = Config(*(str(tmp_path_factory.mktemp(name)) for name in ("raw", "lake")))
    written_tables = {}

    def run_job(job, dataset, files, history=(), master=OUTLET_MASTER_ROWS):
        lines = [
            (name, line_number, text)
            for name in files
            for line_number, text in enumerate(["header", *files[name]], 1)
        ]
        tables = {
            "export_lines": [
                (row_id, dataset, *line) for row_id, line in enumerate(lines)
            ],
            "transactions_history": [
                (*make_sales_row(*line), datetime(2025, 9, 1)) for line in history
            ],
            "outlet_master": master,
        }
        write_tables(
            config.raw_dir,
            {
                name: rows
                for name, rows in tables.items()
                if written_tables.get(name) != rows
            },
        )
        written_tables.update(tables)
        return sorted(job(spark, config).collect())

    run_job.lake = Lake(spark, config.lake_dir)
    return run_job


def make_sales_row(month, liters, outlet="OUT_00001"):
    return outlet, 2025, month, "DIST_W_01", "SKU_01", float(liters), 10.0 * liters


def make_csv_line(*args):
    return ",".join(map(str, make_sales_row(*args)))


def test_merges_late_transactions_across_batches(deliver):
    first_batch = {
        "a": [
            make_csv_line(1, 5),
            make_csv_line(1, 2),
            make_csv_line(2, 7),
            make_csv_line(2, 0),
            "broken",
        ]
    }
    second_batch = {
        "b": [
            make_csv_line(2, 7),
            make_csv_line(2, -1),
            make_csv_line(4, 3, "OUT_00003"),
            "torn",
        ]
    }

    def run_merge(files, history=((1, 5), (3, 4)), master=OUTLET_MASTER_ROWS):
        rows = deliver(
            bronze.merge_late_transactions, "transactions", files, history, master
        )
        return [
            (row.mon, row.volume_liters, row.is_return, row.merge_action)
            for row in rows
        ]

    def read_quarantine():
        rejected, malformed = (
            deliver.lake.read(f"merged/{kind}/transactions")
            for kind in ("rejected", "malformed")
        )
        reasons = sorted(
            (row.volume_liters, row.rejection_reason.split(":")[0])
            for row in rejected.collect()
        )
        return reasons, sorted(row.line_text for row in malformed.collect())

    assert run_merge(first_batch) == [
        (1, 7, False, "updated"),
        (2, 7, False, "inserted"),
        (3, 4, False, "unchanged"),
    ]
    reasons = [
        (0, "ZERO_VOLUME"),
        (3, "REF_INTEGRITY"),
        (5, "DUPLICATE_RETRY"),
        (7, "DUPLICATE_RETRY"),
    ]
    for files in (second_batch, first_batch | second_batch):
        assert run_merge(files) == [
            (1, 7, False, "updated"),
            (2, 6, True, "inserted"),
            (3, 4, False, "unchanged"),
        ]
        assert read_quarantine() == (reasons, ["broken", "torn"])

    # Add two rows to the history, one from an earlier batch and one from this batch. Then add an outlet to the master.
    history = [(1, 5), (3, 4), (1, 2), (3, 9)]
    expected = [
        (1, 7, False, "unchanged"),
        (2, 6, True, "inserted"),
        (3, 13, False, "unchanged"),
    ]
    assert run_merge({"c": [make_csv_line(3, 9)]}, history) == expected
    assert run_merge({}, history, [*OUTLET_MASTER_ROWS, (3, "OUT_00003")]) == [
        *expected,
        (4, 3, False, "inserted"),
    ]


def test_upserts_outlet_master_across_batches(deliver):
    first_batch = {
        "a": [
            "OUT_00001,Medium,,",
            "OUT_00002,,,Hotel",
            "OUT_00009,Small,0,Bakery",
            "broken",
        ]
    }
    second_batch = {"b": ["OUT_00001,Small,,", "OUT_00009,,4,", "torn"]}
    assert (
        deliver(bronze.upsert_outlet_master, "outlet_master", first_batch)[
            0
        ].merge_action
        == "updated"
    )
    for files in (second_batch, first_batch):
        assert deliver(bronze.upsert_outlet_master, "outlet_master", files) == [
            ("OUT_00001", "Small", 1, "Kiosk", "unchanged"),
            ("OUT_00002", "Large", 2, "Hotel", "updated"),
            ("OUT_00009", "Small", 4, "Bakery", "inserted"),
        ]
        malformed = deliver.lake.read("merged/malformed/outlet_master")
        assert sorted(row.line_text for row in malformed.collect()) == [
            "broken",
            "torn",
        ]
