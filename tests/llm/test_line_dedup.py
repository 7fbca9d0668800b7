from collections import Counter

import pytest

from headroom.llm.line_dedup import remove_boilerplate, find_boilerplate_lines
from headroom.sources.storage import materialize
from tests.llm.corpora import documents, nulls_first, build_edge_case_rows


def test_detects_boilerplate_by_distinct_site_count_not_frequency(spark):
    rows = [
        (1, "menu\nfirst\n\n  menu\r\npair", "a"),
        (2, "pair\n\nmenu\n", "b"),
        (3, "menu", None),
        (4, "Menu\n\n", "c"),
        *((i, "our footer", "a") for i in range(5, 20)),
    ]
    cleaned_df = remove_boilerplate(documents(spark, rows), 3).orderBy("doc_id")
    assert cleaned_df.select("text", "removed_lines").take(5) == [
        ("first\n\npair", [0, 3]),
        ("pair\n\n", [2]),
        ("", [0]),
        ("Menu\n\n", []),
        ("our footer", []),
    ]


def test_lines_near_threshold_are_counted_exactly(spark, no_broadcasts):
    # Line n appears on n sites. A 256-register sketch has about 6% error, so it alone would misclassify many lines.
    lines_df = spark.range(1, 700).selectExpr(
        "id AS line", "explode(sequence(1, id)) AS n"
    )
    lines_df = materialize(lines_df.selectExpr("line", "xxhash64(line, n) AS site"))
    assert sorted(
        row.line
        for row in find_boilerplate_lines(lines_df, 300, sketch_bits=8).collect()
    ) == list(range(300, 700))


def test_preserves_edge_case_rows(odd_docs, no_broadcasts):
    shared_text = build_edge_case_rows()[7][1]
    expected = [
        (doc_id, "" if text == shared_text else text, "extra")
        for doc_id, text, _ in build_edge_case_rows()
    ]
    actual = remove_boilerplate(odd_docs, 2).select("doc_id", "text", "_key").collect()
    assert sorted(actual, key=nulls_first) == sorted(expected, key=nulls_first)


def test_handles_empty_input_and_rejects_invalid_threshold(no_docs):
    assert remove_boilerplate(no_docs).collect() == []
    with pytest.raises(ValueError):
        remove_boilerplate(no_docs, 1)


@pytest.mark.parametrize("spare_copies", [False, True])
def test_corpus_boilerplate_removal_matches_brute_force(
    spark, sample_dir, spare_copies
):
    docs_df = spark.read.parquet(
        str(sample_dir.with_name("sf0.1") / "documents.parquet")
    )
    rows = [
        (row.doc_id, row.source, row.text.encode().split(b"\n"))
        for row in docs_df.dropna(subset="text").collect()
    ]

    def find_cross_site_lines(get_site):
        site_counts = Counter(
            line
            for line, _ in {
                (line.strip(), get_site(row)) for row in rows for line in row[2]
            }
        )
        return {line for line, count in site_counts.items() if line and count >= 10}

    def get_site_or_duplicate_marker(row):
        boilerplate_bytes = sum(
            len(line) for line in row[2] if line.strip() in boilerplate
        )
        return "a copy" if boilerplate_bytes > len(b"\n".join(row[2])) / 2 else row[1]

    boilerplate = find_cross_site_lines(lambda row: row[1])
    boilerplate &= (
        find_cross_site_lines(get_site_or_duplicate_marker)
        if spare_copies
        else boilerplate
    )
    expected = {
        i: b"\n".join(
            line for line in lines if line.strip() not in boilerplate
        ).decode()
        for i, _, lines in rows
    }
    cleaned_df = remove_boilerplate(docs_df, spare_copies=spare_copies).dropna(
        subset="text"
    )
    assert dict(cleaned_df.select("doc_id", "text").collect()) == expected
    emptied_article_ids = [
        i
        for i, _, lines in rows
        if sum(map(len, lines)) > 500 and not expected[i].strip()
    ]
    assert bool(emptied_article_ids) != spare_copies and boilerplate
