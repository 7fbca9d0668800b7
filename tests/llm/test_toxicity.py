import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from headroom.llm.lexicon import extract_terms
from headroom.llm.queries import read_table, toxicity_model, toxicity_scores
from headroom.llm.segments import find_maximal_segments
from headroom.llm.toxicity import fit_toxicity
from headroom.sources.storage import create_local_table
from tests.llm.corpora import (
    LABELS_SCHEMA,
    documents,
    generate_labelled_rows,
    build_edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = generate_labelled_rows(300)
    # Fifty duplicates of one toxic text must not cause its harmless rare word to be learned as toxic.
    rows += [(i, f"zuzuzu {rows[0][1]}", "s") for i in range(300, 350)]
    labels += [(i, 1) for i in range(300, 350)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (9_999, 1),
    ]
    return fit_toxicity(
        documents(spark, rows), create_local_table(spark, labels, LABELS_SCHEMA)
    )


def reference_segments(scores, offset=0):
    spans = [
        (start, stop)
        for start in range(len(scores))
        for stop in range(start + 1, len(scores) + 1)
    ]
    start, stop = max(
        spans,
        key=lambda span: (sum(scores[span[0] : span[1]]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:stop]) <= 0:
        return []
    best = (offset + start, offset + stop, sum(scores[start:stop]))
    return [
        *reference_segments(scores[:start], offset),
        best,
        *reference_segments(scores[stop:], offset + stop),
    ]


def test_linear_scan_finds_all_maximal_segments():
    rng = random.Random(0)
    for _ in range(500):
        scores = [rng.randint(-5, 4) for _ in range(rng.randint(0, 25))]
        assert find_maximal_segments(np.array(scores, float)) == reference_segments(
            scores
        )


def test_finds_offsets_of_all_toxic_passages_in_long_text(spark, model):
    # "Blorgz" is an inflection that does not appear in the training data.
    text = f"İİ {generate_text(1, 20_000)} Snarf, blorgen! {generate_text(2, 20_000)} BLORGZ snarf"
    scored_df = model.score(
        documents(
            spark, [(0, text, "s"), (1, f"zuzuzu {generate_text(3, 40_000)}", "s")]
        )
    )
    toxic, clean = scored_df.orderBy("doc_id").collect()
    assert [text[passage.start : passage.end] for passage in toxic.passages] == [
        "Snarf, blorgen",
        "BLORGZ snarf",
    ]
    assert toxic.score > 0.9 and clean.score < 0.1 and clean.passages == []


def test_same_passage_is_less_significant_in_longer_text(spark, model):
    scored_df = model.score(
        documents(
            spark,
            [(n, f"snarf snarf {generate_text(n, n - 2)}", "s") for n in (10, 1_000)],
        )
    )
    short, long = (row.passages[0] for row in scored_df.orderBy("doc_id").collect())
    assert (
        short.log_odds == long.log_odds
        and short.surprise - long.surprise == pytest.approx(np.log(100))
    )


def test_lexicon_contains_only_toxic_terms(model):
    assert "snarf" in model.lexicon and all(
        term.startswith(("snar", "blor")) for term in model.lexicon
    )


def test_model_is_robust_to_label_noise(spark):
    rows, labels = generate_labelled_rows(300)
    # Deliberately mislabel one highly toxic document as clean.
    rows = [*rows, (300, "snarf " * 500, "s")]
    labels = [*labels, (300, 0)]
    noisy_model = fit_toxicity(
        documents(spark, rows), create_local_table(spark, labels, LABELS_SCHEMA)
    )
    assert (
        noisy_model.score(
            documents(
                spark, [(0, f"{generate_text(1, 5_000)} snarf blorgen snarf", "s")]
            )
        )
        .first()
        .score
        > 0.3
    )


def test_held_out_precision_and_recall_are_high(spark, sample_dir):
    data_dir = sample_dir.with_name("sf0.1")
    rows = toxicity_scores(spark, str(data_dir)).drop("passages").toPandas()
    assert rows.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in rows.doc_id
    ]
    assert (
        rows.score.between(0, 1).all() and (rows.predicted == (rows.score >= 0.3)).all()
    )
    held_out = rows[rows.held_out].merge(
        pq.read_table(data_dir / "labels.parquet").to_pandas()
    )
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert (
        true_positives / held_out.predicted.sum() > 0.9
        and true_positives / held_out.toxic.sum() > 0.9
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    labels = pq.read_table(sample_dir / "labels.parquet").to_pandas()
    labels["toxic"] ^= np.array(
        [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels.doc_id]
    )
    pq.write_table(pa.Table.from_pandas(labels), tmp_path / "labels.parquet")
    docs = read_table(spark, str(sample_dir), "documents")
    assert toxicity_model(docs, str(tmp_path)) == toxicity_model(
        docs.repartition(3), str(sample_dir)
    )


def test_edge_case_rows_score_low_without_toxic_examples(spark, odd_docs):
    labels_df = create_local_table(
        spark, [(doc_id, 0) for doc_id, _, _ in build_edge_case_rows()], LABELS_SCHEMA
    )
    rows = (
        fit_toxicity(odd_docs, labels_df, max_examples=5)
        .score(odd_docs)
        .select("score", "_scan")
        .collect()
    )
    assert (
        rows == [rows[0]] * len(build_edge_case_rows())
        and rows[0].score < 0.1
        and rows[0]["_scan"] == "extra"
    )


def test_handles_empty_input(spark, no_docs):
    assert (
        fit_toxicity(no_docs, create_local_table(spark, [], LABELS_SCHEMA))
        .score(no_docs)
        .collect()
        == []
    )


def test_distinct_texts_sharing_a_line_are_not_deduplicated(spark):
    # Most toxic texts have their minimum shingle hash in the shared line, and each insult appears in only ten texts.
    shared_line = generate_text(0, 90)
    insults = [f"{letter}zorg" for letter in "bcfghjqwx"]
    toxic = [
        (i, f"{shared_line}\n{generate_text(i + 1, 25)} {insults[i % 9]}", "s")
        for i in range(90)
    ]
    clean = [
        (i, f"{generate_text(i + 1, 25)}\n{shared_line}\n{generate_text(-i, 400)}", "s")
        for i in range(90, 400)
    ]
    docs = documents(spark, toxic + clean)
    labels_df = create_local_table(
        spark, [(i, int(i < 90)) for i in range(400)], LABELS_SCHEMA
    )
    lexicon = fit_toxicity(docs, labels_df).lexicon
    assert len({lexicon[insult] for insult in insults}) == 1
    with pytest.raises(ValueError, match="raise max_terms"):
        fit_toxicity(docs, labels_df, max_terms=5)


def test_scores_match_reference_computed_from_lexicon(spark, model):
    def reference_score(text):
        words = text.split()
        log_odds = [
            max(model.lexicon.get(term, 0) for term in extract_terms(word)) or -0.02
            for word in words
        ]
        e_values = [
            model.chance.rate * len(words) * np.exp(-model.chance.decay * s)
            for _, _, s in reference_segments(log_odds)
        ]
        evidence = sum(-np.log(e_value) for e_value in e_values if e_value < 0.1)
        return 1 / (1 + np.exp(-model.intercept - model.slope * evidence))

    rows = [
        *generate_labelled_rows(12)[0],
        (12, f"snarf {generate_text(1, 300)} blorgu", "s"),
        (13, "blorgas", "s"),
    ]
    actual = dict(
        model.score(documents(spark, rows)).select("doc_id", "score").collect()
    )
    assert actual == pytest.approx(
        {doc_id: reference_score(text) for doc_id, text, _ in rows}
    )
