from collections import Counter
from hashlib import sha256

from headroom.llm import exact_dedup
from headroom.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpora import documents, build_edge_case_rows


def test_hashes_full_text_only_when_length_and_prefix_match(spark):
    texts = [
        "alone in length",
        "abcd-1",
        "wxyz-1",
        "abcd-2",
        "same!!",
        "same!!",
        "Same!!",
    ]
    marked_df = mark_exact_duplicates(
        documents(spark, [(i, text, "s") for i, text in enumerate(texts)]),
        prefix_bytes=4,
    )
    assert sorted(marked_df.collect()) == [
        (0, 0, 1, True, False),
        (1, 1, 1, True, True),
        (2, 2, 1, True, False),
        (3, 3, 1, True, True),
        (4, 5, 2, False, True),
        (5, 5, 2, True, True),
        (6, 6, 1, True, False),
    ]


def test_saturated_filter_and_hot_key_do_not_change_results(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(exact_dedup, "_MAX_FILTER_WORDS", 2)
    text_expr = "string(if(id < 3000, -1, if(id < 6000, id DIV 2, id))) AS text"
    docs_df = spark.range(9_000).selectExpr("id AS doc_id", text_expr)
    expected = [
        (i, 2999, 3000) if i < 3000 else (i, i | 1, 2) if i < 6000 else (i, i, 1)
        for i in range(9_000)
    ]
    assert (
        sorted(row[:3] for row in mark_exact_duplicates(docs_df).collect()) == expected
    )


def test_deduplicates_edge_case_rows_by_text(odd_docs):
    max_id_by_text = {}
    for doc_id, text, _ in sorted(
        build_edge_case_rows(), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        max_id_by_text[text or ""] = doc_id
    deduped_df = drop_exact_duplicates(odd_docs.union(odd_docs))
    assert deduped_df.columns == odd_docs.columns
    assert Counter(
        (row.text or "", row.doc_id) for row in deduped_df.collect()
    ) == Counter(max_id_by_text.items())


def test_with_sha256_adds_digests_without_changing_results(odd_docs):
    marked_df = mark_exact_duplicates(odd_docs, with_sha256=True)
    expected_digests = Counter(
        (doc_id, sha256((text or "").encode()).hexdigest())
        for doc_id, text, _ in build_edge_case_rows()
    )
    assert (
        Counter(marked_df.select("doc_id", "text_sha256").collect()) == expected_digests
    )
    assert Counter(marked_df.drop("text_sha256").collect()) == Counter(
        mark_exact_duplicates(odd_docs).collect()
    )


def test_handles_empty_input(no_docs):
    assert mark_exact_duplicates(no_docs).collect() == []
