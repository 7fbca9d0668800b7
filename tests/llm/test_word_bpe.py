from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from headroom.llm.queries import BPE_TOKENIZER, WORD_VOCABULARY, word_table_bpe_digests
from headroom.llm.tokenizing import resolve_tokenizer_path
from headroom.llm.word_bpe import WordTableBpe
from headroom.sources.storage import create_local_table
from tests.llm.corpora import (
    documents,
    build_edge_case_rows,
    generate_tokenizer_edge_cases,
)
from tests.support import collect_rows


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(BPE_TOKENIZER))


@pytest.fixture(scope="module")
def bpe():
    return WordTableBpe(resolve_tokenizer_path(BPE_TOKENIZER))


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_corpus_encoding_and_decoding_match_reference_tokenizer(
    spark, sample_dir, sample_texts, library
):
    def compute_digests(doc_id, text):
        ids = encode_text(library, text)
        decoded = library.decode(ids, skip_special_tokens=False)
        return (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )

    actual = word_table_bpe_digests(spark, str(sample_dir)).collect()
    assert sorted(actual) == [compute_digests(*doc) for doc in sample_texts.items()]


@pytest.mark.parametrize(
    "common_bytes",
    [0, 3_000, 1 << 24],
    ids=["all joined", "some broadcast", "all broadcast"],
)
def test_edge_case_token_ids_match_reference_tokenizer(spark, library, common_bytes):
    # Letters, digits and symbols from recent Unicode versions, plus long runs with no word boundary.
    extra_texts = [
        "aࡰb, c\U00031350.d \U00016ac0! x⹓y ᠎ z",
        " " * 30_000,
        "=" * 20_001,
        "ab" * 20_000,
    ]
    texts = [*generate_tokenizer_edge_cases(3, 3_000), *extra_texts]
    docs = documents(
        spark, [(i % 7 or None, text, "a") for i, text in enumerate(texts)]
    )
    encoded_df = WordTableBpe(
        resolve_tokenizer_path(BPE_TOKENIZER), common_bytes
    ).encode(docs)
    assert sorted(collect_rows(encoded_df.select("text", "ids"))) == sorted(
        (text, encode_text(library, text)) for text in texts
    )


def test_round_trips_edge_case_rows(odd_docs, no_docs, library):
    bpe = WordTableBpe(resolve_tokenizer_path(BPE_TOKENIZER), common_bytes=3_000)
    decoded_df = bpe.decode(bpe.encode(odd_docs, packed=True))
    assert decoded_df.columns == [*odd_docs.columns, "packed_ids"]
    actual = collect_rows(
        decoded_df.select("doc_id", "decoded", "packed_ids", "row", "`a.b`")
    )
    packed = {
        text: np.array(encode_text(library, text), "<u4").tobytes()
        for _, text, _ in build_edge_case_rows()
    }
    assert Counter(actual) == Counter(
        (i, text or "", packed[text], "extra", "extra")
        for i, text, _ in build_edge_case_rows()
    )
    assert bpe.decode(bpe.encode(no_docs)).collect() == []


def test_duplicate_rows_do_not_skew_partitions(spark, library, no_broadcasts, request):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    )
    docs = documents(
        spark,
        [
            *[(None, "all the same", "a")] * 2_000,
            *((i, f"text {i}", "a") for i in range(1_000)),
        ],
    )
    encoded_df = WordTableBpe(
        resolve_tokenizer_path(BPE_TOKENIZER), common_bytes=0
    ).encode(docs)
    rows = encoded_df.selectExpr(
        "text", "ids", "spark_partition_id() AS task"
    ).collect()
    assert len(rows) == 3_000 and all(
        row.ids == encode_text(library, row.text) for row in rows
    )
    assert max(Counter(row.task for row in rows).values()) < 1_000


def test_word_table_has_one_row_per_distinct_word(spark, bpe, library):
    words_df = bpe.word_table(
        documents(
            spark, [(1, "to be, or not to be", "a"), (2, "to be,\n<|endoftext|>", "a")]
        )
    )
    word_counts = {
        "to": 2,
        " be": 3,
        ",": 2,
        " or": 1,
        " not": 1,
        " to": 1,
        "\n<|endoftext|>": 1,
    }
    assert sorted(collect_rows(words_df)) == sorted(
        (word, count, encode_text(library, word)) for word, count in word_counts.items()
    )


@pytest.mark.parametrize("skip_special", [False, True])
def test_decoding_arbitrary_ids_matches_reference_without_shuffle(
    spark, bpe, library, skip_special
):
    rng = np.random.default_rng(0)
    id_lists = [
        rng.choice([*range(100, 260), 50_256, 60_000], size).tolist()
        for size in (*range(30), 25_000, 3, 10_000)
    ]
    ids_df = create_local_table(
        spark,
        enumerate([*id_lists, None, [None, 64, -1]]),
        "number int, ids array<int>",
    ).coalesce(2)
    decoded_df = bpe.decode(ids_df, skip_special=skip_special)
    expected = [
        *(library.decode(ids, skip_special_tokens=skip_special) for ids in id_lists),
        "",
        "a",
    ]
    assert [row.decoded for row in sorted(decoded_df.collect())] == expected
    plan = decoded_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_rejects_tokenizer_without_standard_byte_level_split():
    with pytest.raises(ValueError, match="usual byte-level split"):
        WordTableBpe(resolve_tokenizer_path(WORD_VOCABULARY))
