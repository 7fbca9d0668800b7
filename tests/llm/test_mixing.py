from collections import Counter

import pytest
from pyspark.sql import functions as F

from headroom.llm import mixing
from headroom.llm.queries import compute_mix_rates, source_mix
from headroom.llm.text import word_count
from headroom.sources.storage import create_local_table
from tests.llm.corpora import build_edge_case_rows, split_words

SOURCES_SCHEMA = "source string, source_size bigint, weight double"


def test_redistributes_excess_until_no_source_exceeds_max_rate(spark):
    # Of the 1,500 budget, a's share of 750 is capped at 200. Then b's 867 is capped at 800, leaving 500 for c.
    rows = [
        ("a", 100, 3.0),
        ("b", 400, 2.0),
        ("c", 400, 1.0),
        ("empty", 0, 5.0),
        ("unwanted", 100, None),
    ]
    rates_df = mixing.compute_repetition_rates(
        create_local_table(spark, rows, SOURCES_SCHEMA), total_share=1.5, max_rate=2
    )
    actual = sorted(rates_df.select("source", "target", "rate").collect())
    assert actual == [
        ("a", 200, 2),
        ("b", 800, 2),
        ("c", 500, 1.25),
        ("empty", 0, 0),
        ("unwanted", 0, 0),
    ]


def test_oversized_budget_caps_every_source_at_max_rate(spark):
    rates_df = mixing.compute_repetition_rates(
        create_local_table(spark, [("a", 10, 1.0), ("b", 90, 1.0)], SOURCES_SCHEMA),
        5,
        2,
    )
    assert [row.rate for row in rates_df.collect()] == [2, 2]


def test_assigns_weights_cyclically_in_code_point_order(spark):
    names = ["", "B", "a", "a10", "a2", "é", "\uffff", "😀", None]
    sources_df = create_local_table(
        spark, [(name,) for name in reversed(names)], "source string"
    )
    assert dict(mixing.with_cyclic_weights(sources_df, [3, 1, 2]).collect()) == dict(
        zip(names, [3, 1, 2] * 3)
    )


def test_copy_count_is_integer_rate_plus_seeded_sample_of_fraction(
    spark, no_broadcasts
):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "CASE id % 3 WHEN 0 THEN 'a' WHEN 1 THEN 'b' END AS source"
    )
    rate_rows = [("a", 1, 1.0, 2.25), (None, 1, 1.0, 0.5)]
    rates_df = create_local_table(
        spark,
        rate_rows,
        "source string, source_size bigint, target double, rate double",
    )

    def collect_mix(df, seed):
        return sorted(
            mixing.explode_copies(mixing.with_copy_counts(df, rates_df, seed))
            .select("doc_id", "copy")
            .collect()
        )

    mix = collect_mix(docs, 1)
    counts = Counter((doc_id % 3, copy) for doc_id, copy in mix)
    assert counts.pop((0, 0)) == counts.pop((0, 1)) == 10_000
    assert counts == pytest.approx({(0, 2): 2_500, (2, 0): 5_000}, abs=150)
    assert mix == collect_mix(docs.repartition(5), 1) != collect_mix(docs, 2)


def test_sampled_source_sizes_are_close_to_targets(spark, sample_dir, sample_texts):
    report = source_mix(spark, str(sample_dir)).toPandas().sort_values("doc_id")
    assert report["size"].tolist() == [
        len(split_words(text)) for text in sample_texts.values()
    ]
    assert (
        report.taken == report["size"] * report.copies
    ).all() and report.copies.max() == 2
    sources = report.assign(
        variance=report["size"] ** 2 * (report.rate % 1) * (1 - report.rate % 1)
    )
    sources = sources.groupby(["source_size", "target"], as_index=False).sum()
    assert sources.target.sum() == pytest.approx(1.5 * report["size"].sum())
    assert ((sources.taken - sources.target).abs() <= 4 * sources.variance**0.5).all()


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    copy_counts_df = mixing.with_copy_counts(
        odd_docs, compute_mix_rates(odd_docs, word_count("text"))
    )
    sizes = Counter()
    for _, text, source in build_edge_case_rows():
        sizes[source] += len(split_words(text))
    rows = copy_counts_df.collect()
    assert (
        len(rows) == len(build_edge_case_rows())
        and {row.source: row.source_size for row in rows} == sizes
    )
    assert mixing.explode_copies(copy_counts_df).where(
        "_plan = 'extra'"
    ).count() == sum(row.copies for row in rows)
    assert (
        mixing.with_copy_counts(no_docs, compute_mix_rates(no_docs, F.lit(1))).collect()
        == []
    )


def test_targets_match_iterative_redistribution(spark, sample_dir):
    docs = spark.read.parquet(str(sample_dir / "documents.parquet")).collect()
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(split_words(doc.text))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)
    }, {}
    while len(targets) < len(sources):
        remaining = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        scale = (1.5 * sizes.total() - sum(targets.values())) / sum(remaining.values())
        capped = {
            source: 2 * sizes[source]
            for source, weight in remaining.items()
            if scale * weight > 2 * sizes[source]
        }
        targets |= capped or {
            source: scale * weight for source, weight in remaining.items()
        }
    actual = dict(
        source_mix(spark, str(sample_dir)).select("doc_id", "target").collect()
    )
    assert actual == pytest.approx({doc.doc_id: targets[doc.source] for doc in docs})
