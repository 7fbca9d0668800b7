import re
import zlib
from collections import Counter, defaultdict
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from headroom.llm.queries import balanced_shards
from headroom.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import documents, build_edge_case_rows, generate_text


def assert_balanced_and_contiguous(rows, num_shards):
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    shard_sizes, next_slots, offset = Counter(), Counter(), 0
    for row in rows:
        assert (row.slot, row.byte_offset) == (
            next_slots[row.shard],
            offset,
        ) and 0 <= row.shard < num_shards
        shard_sizes[row.shard] += row.size
        next_slots[row.shard] += 1
        offset += row.size
    assert all(
        abs(shard_sizes[shard] - offset / num_shards) <= max(row.size for row in rows)
        for shard in range(num_shards)
    )


def test_assigns_shard_by_document_byte_midpoint(spark):
    # Sizes 4, 4, 6, 1, 5 total 20 bytes. The shard boundary at 10 precedes the third document's midpoint at 11.
    docs = documents(
        spark,
        [
            (1, "abc", "s"),
            (2, "aé", "s"),
            (3, "abcde", "s"),
            (4, None, "s"),
            (5, "abcd", "s"),
        ],
    )
    assignments = sorted(
        assign_shards(docs, 2).select("doc_id", "size", "shard", "slot").collect()
    )
    assert assignments == [
        (1, 4, 0, 0),
        (2, 4, 0, 1),
        (3, 6, 1, 0),
        (4, 1, 1, 1),
        (5, 5, 1, 2),
    ]


def test_splits_corpus_into_eight_balanced_shards(spark, sample_dir, sample_texts):
    rows = balanced_shards(spark, str(sample_dir)).collect()
    assert_balanced_and_contiguous(rows, 8)
    expected = [
        (i, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for i, text in sample_texts.items()
    ]
    assert sorted(row[:4] for row in rows) == expected


def test_splits_only_oversized_duplicate_groups(spark):
    rows = [(i, generate_text(i // 4, 10), "s") for i in range(400)] + [
        (i, generate_text(-1, 10), "s") for i in range(400, 600)
    ]
    docs = documents(spark, [*rows, (600, generate_text(-2, 70), "s")])
    assignments = assign_shards(docs, 30, copies_together=True).collect()
    assert_balanced_and_contiguous(assignments, 30)
    shards_by_text = defaultdict(set)
    for row in assignments:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        generate_text(-1, 10)
    ]


def test_assigns_all_edge_case_rows_with_more_shards_than_rows(odd_docs):
    rows = assign_shards(odd_docs, 40).collect()
    assert_balanced_and_contiguous(rows, 40)
    assert len(rows) == len(build_edge_case_rows()) and {
        row["_range"] for row in rows
    } == {"extra"}


def test_accepts_empty_input_and_rejects_zero_shards(no_docs):
    assert assign_shards(no_docs, 8, copies_together=True).collect() == []
    with pytest.raises(ValueError):
        assign_shards(no_docs, 0)


def test_writes_documents_in_order_with_one_shuffle(spark, tmp_path, capsys):
    assigned_df = assign_shards(
        documents(spark, [(i, generate_text(i, 5), "s") for i in range(200)]), 3
    )
    write_shards(assigned_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    assert [
        i for file in files for i in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ] == list(range(200))
    assigned_df.explain("formatted")
    assert (
        len(re.findall(r"^\(\d+\) Exchange", capsys.readouterr().out, re.MULTILINE))
        == 1
    )


def reference_shard_assignments(rows, num_shards):
    """Return the expected shard for each document ID, processing rows in byte offset order."""
    rows = sorted(rows, key=lambda row: row.byte_offset)
    total_bytes, offset, shard_by_id = sum(row.size for row in rows), 0, {}
    for _, group in groupby(rows, key=lambda row: row.text):
        group = list(group)
        for unit in (
            [group]
            if len(group) * group[0].size <= total_bytes / num_shards
            else zip(group)
        ):
            size = sum(row.size for row in unit)
            shard_by_id.update(
                (row.doc_id, int((offset + size / 2) * num_shards // total_bytes))
                for row in unit
            )
            offset += size
    return shard_by_id


def test_duplicate_groups_larger_than_any_document_stay_in_one_shard(
    spark, sample_texts
):
    triplicate_rows = [(i, f"{i // 3:06}", "s") for i in range(4_001)]
    for rows in (triplicate_rows, [(i, text, "s") for i, text in sample_texts.items()]):
        assignments = assign_shards(
            documents(spark, rows), 8, copies_together=True
        ).collect()
        assert {
            row.doc_id: row.shard for row in assignments
        } == reference_shard_assignments(assignments, 8)
        assert len({(row.text, row.shard) for row in assignments}) == len(
            {text for _, text, _ in rows}
        )


def test_duplicate_rows_do_not_skew_partitions(spark):
    docs = documents(spark, [(max(i, 15_000), "text", "s") for i in range(30_000)])
    rows = (
        assign_shards(docs, 8).selectExpr("*", "spark_partition_id() AS task").collect()
    )
    assert_balanced_and_contiguous(rows, 8)
    assert (
        len(rows) == 30_000 and max(Counter(row.task for row in rows).values()) < 7_500
    )


def test_preserves_edge_case_rows_when_colocating_duplicates(odd_docs):
    rows = assign_shards(odd_docs, 3, copies_together=True).collect()
    assert_balanced_and_contiguous(rows, 3)
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        row[:2] for row in build_edge_case_rows()
    )
