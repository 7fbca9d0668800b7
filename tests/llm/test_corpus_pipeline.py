from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from headroom.llm.byte_bpe import ByteBpe
from headroom.llm.queries import BYTE_VOCABULARY
from headroom.llm.tokenizing import resolve_tokenizer_path
from headroom.sources.storage import create_local_table
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    LABELS_SCHEMA,
    documents,
    generate_labelled_rows,
    build_edge_case_rows,
    generate_text,
)

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a corpus with a banner on every page, plus duplicates of document 1 differing in banner, case and spacing."""
    path = tmp_path_factory.mktemp("corpus")
    rows, labels = generate_labelled_rows(240)
    pages = [
        (doc_id, f"Accept all cookies\n{text}", source) for doc_id, text, source in rows
    ]
    duplicates = [
        (500, rows[1][1], "site03"),
        (501, rows[1][1].upper().replace(" ", "  "), "site06"),
    ]
    documents(spark, pages + duplicates).write.parquet(str(path / "documents.parquet"))
    create_local_table(spark, labels[:160], LABELS_SCHEMA).write.parquet(
        str(path / "labels.parquet")
    )
    return str(path)


def test_tokenized_output_reflects_all_stages(spark, folder):
    corpus = (
        ByteBpe.from_ranks(resolve_tokenizer_path(BYTE_VOCABULARY))
        .decode(corpus_pipeline.run(spark, folder))
        .collect()
    )
    expected_texts = {
        doc_id: text for doc_id, text, _ in generate_labelled_rows(240)[0] if doc_id % 5
    }
    assert all(
        row.decoded == expected_texts[row.doc_id]
        and row.lossless
        and row.n_tokens == len(row.ids)
        for row in corpus
    )

    # Equal-sized sources with weights 3, 1 and 2 have sampling rates of 2, 5/6 and 5/3.
    copy_counts = Counter(row.doc_id for row in corpus)
    counts_by_weight = [
        {copy_counts[doc_id] for doc_id in expected_texts if doc_id % 3 == group}
        for group in range(3)
    ]
    assert counts_by_weight == [{2}, {0, 1}, {1, 2}]


def test_boilerplate_removal_updates_character_counts(spark, folder):
    cleaned_df = corpus_pipeline.strip_boilerplate(
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
    )
    assert (
        cleaned_df.filter(
            (F.col("n_chars") == F.length("text")) & ~F.col("text").contains("cookies")
        ).count()
        == 242
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, odd_docs, no_docs, name
):
    result_df = STAGES[name](spark, odd_docs, folder)
    rows = result_df.collect()
    assert rows and STAGES[name](spark, no_docs, folder).collect() == []
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result_df.dtypes == odd_docs.dtypes
        assert {
            row[col_name] for row in rows for col_name in CONFLICTING_COLUMN_NAMES
        } == {"extra"}
    output_counts = Counter(row.doc_id for row in rows)
    input_counts = Counter(doc_id for doc_id, _, _ in build_edge_case_rows())
    if name == "simhash_near_dedup":
        assert output_counts == dict.fromkeys([1, 4, 5, 6, 7, 8, 9, None, -(2**63)], 1)
    elif name == "source_mixing":
        # Every source except the one with the very long text is small, so it is upsampled 2x.
        assert all(
            output_counts[doc_id] == 2 * input_counts[doc_id]
            for doc_id, _, source in build_edge_case_rows()
            if source != "a"
        )
        assert output_counts[7] in (1, 2) and output_counts[8] in (2, 4)
    else:
        assert output_counts == input_counts


def test_keeps_one_copy_of_widely_duplicated_article_and_drops_boilerplate_only_page(
    spark, folder
):
    article = "\n".join(generate_text(seed, 60) for seed in range(5))
    pages = [
        (i, f"Subscribe now\n{generate_text(100 + i, 30)}", f"site{i}")
        for i in range(12)
    ]
    duplicates = [
        (20 + i, article + "\nSubscribe now" * (i % 2), f"site{i}") for i in range(12)
    ]
    docs_df = documents(spark, [*pages, *duplicates, (40, "Subscribe now\n", "site0")])
    deduped_df = corpus_pipeline.drop_near_copies(
        spark, corpus_pipeline.strip_boilerplate(spark, docs_df, folder), folder
    )
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        20: article,
        **{i: generate_text(100 + i, 30) for i in range(12)},
    }
