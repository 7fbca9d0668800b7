import numpy as np
import pytest
from pyspark.sql import functions as F

from headroom.llm.minhash import MinHash, as_hex
from headroom.llm.text import shingle_hashes
from headroom.sources.storage import create_local_table, materialize
from tests.llm.corpora import build_edge_case_rows, split_words


def likeness(spark, minhash, pairs):
    pairs_df = materialize(create_local_table(spark, pairs, "one string, other string"))
    fingerprints_df = minhash.with_fingerprint(
        minhash.with_fingerprint(pairs_df, "one", "left"), "other", "right"
    )
    return np.array(
        [
            row[0]
            for row in fingerprints_df.select(
                minhash.likeness("left", "right")
            ).collect()
        ]
    )


def make_overlapping_texts(trial, num_shared, num_unique):
    """Return two texts with ``num_shared`` five-word shingles in common and ``num_unique`` unique to each."""
    common_words = [f"w{trial}x{i}" for i in range(num_shared + 4)]
    return tuple(
        " ".join(common_words + [f"{side}{trial}x{i}" for i in range(num_unique)])
        for side in "ab"
    )


@pytest.mark.parametrize(
    ("bits", "shared", "own"),
    [(4, 1_600, 200), (4, 100, 100), (4, 2, 1), (4, 0, 1), (1, 100, 100), (32, 30, 15)],
)
def test_jaccard_estimate_is_unbiased_regardless_of_empty_bins(
    spark, bits, shared, own
):
    estimates = likeness(
        spark,
        MinHash(bits=bits),
        [make_overlapping_texts(trial, shared, own) for trial in range(100)],
    )
    assert estimates.mean() == pytest.approx(shared / (shared + 2 * own), abs=0.02)
    assert estimates.std() < (0.08 if bits == 1 else 0.045)


def test_each_bin_holds_its_minimum_hash(spark):
    minhash = MinHash(bins=64)
    hashed_df = spark.range(1).select(
        shingle_hashes(F.lit(make_overlapping_texts(0, 80, 0)[0]), 5).alias("hashes")
    )
    hashes, minima = hashed_df.select(
        "hashes", minhash._bin_minima(F.col("hashes"))
    ).first()
    values = [value & (2**63 - 2) for value in hashes]
    assert minima == [
        min((value for value in values if value >> 57 == i), default=None)
        for i in range(64)
    ]
    assert None in minima


def test_edge_case_fingerprints_match_iff_words_match(odd_docs):
    rows = (
        MinHash()
        .with_fingerprint(odd_docs)
        .select("text", as_hex("fingerprint"))
        .collect()
    )
    pairs = {(tuple(split_words(text)), fingerprint) for text, fingerprint in rows}
    assert len(rows) == len(build_edge_case_rows()) and {
        len(fingerprint) for _, fingerprint in rows
    } == {256}
    assert (
        len(pairs)
        == len({words for words, _ in pairs})
        == len({fingerprint for _, fingerprint in pairs})
    )


def test_similarity_is_one_for_equivalent_texts_and_null_for_null_fingerprints(spark):
    assert likeness(
        spark, MinHash(), [(None, " "), ("Two  Words", "two words")]
    ).tolist() == [1, 1]
    null_fingerprint = F.lit(None).cast("array<bigint>")
    assert (
        spark.range(1)
        .select(MinHash().likeness(null_fingerprint, null_fingerprint))
        .first()[0]
        is None
    )


def test_plan_has_no_python_udf_or_shuffle(no_docs, capsys):
    fingerprints_df = MinHash().with_fingerprint(no_docs)
    fingerprints_df.explain()
    plan = capsys.readouterr().out
    assert fingerprints_df.collect() == [] and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Exchange")
    )


@pytest.mark.parametrize(
    "settings", [{"bins": 100}, {"bits": 3}, {"bins": 8}, {"shingle_words": 0}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        MinHash(**settings)
