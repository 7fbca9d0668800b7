from base64 import b64decode
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer

from headroom.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from headroom.llm.queries import BYTE_VOCABULARY, byte_bpe_digests
from headroom.llm.tokenizing import resolve_tokenizer_path
from headroom.sources.storage import create_local_table
from tests.llm.corpora import build_edge_case_rows, generate_tokenizer_edge_cases
from tests.support import collect_rows


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.from_ranks(resolve_tokenizer_path(BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def by_rank():
    """An independent reference tokenizer: tiktoken, which merges by rank, with the same vocabulary."""
    lines = map(
        bytes.split,
        Path(resolve_tokenizer_path(BYTE_VOCABULARY)).read_bytes().splitlines(),
    )
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def create_text_df(spark, texts):
    return create_local_table(
        spark, [(text,) for text in texts], "text string"
    ).coalesce(2)


def test_corpus_token_ids_match_tiktoken(spark, sample_dir, sample_texts, by_rank):
    def build_expected_row(doc_id, text):
        ids = by_rank.encode_ordinary(text)
        ids_csv = ",".join(map(str, ids))
        return (
            doc_id,
            len(ids),
            sha256(ids_csv.encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
            len(text),
        )

    assert sorted(byte_bpe_digests(spark, str(sample_dir)).collect()) == [
        build_expected_row(*doc) for doc in sample_texts.items()
    ]


def test_round_trips_edge_cases_and_every_token_in_context(spark, bpe, by_rank):
    tokens = [by_rank.decode([token_id]) for token_id in range(by_rank.n_vocab)]
    concatenated = [
        f"{token}{token}{other}\n{token}"
        for token, other in zip(tokens, reversed(tokens))
    ]
    texts = [
        *generate_tokenizer_edge_cases(0, 3_000),
        *concatenated,
        "a" * 5_000,
        " " * 999 + "x",
    ]
    for text, ids, decoded in collect_rows(
        bpe.round_trip(create_text_df(spark, texts)).select("text", "ids", "decoded")
    ):
        assert (ids, decoded) == (by_rank.encode_ordinary(text), text)


def test_offsets_match_tokenizers_library(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    reference_tokenizer = Tokenizer.from_file(path)
    reference_tokenizer.encode_special_tokens = True
    encoded_df = ByteBpe.from_tokenizer_file(path).encode(
        create_text_df(spark, generate_tokenizer_edge_cases(1, 500))
    )
    for text, ids, starts, ends in collect_rows(encoded_df):
        expected = reference_tokenizer.encode(text, add_special_tokens=False)
        assert (ids, list(zip(starts, ends))) == (expected.ids, expected.offsets)


def test_decode_returns_partial_character_bytes_at_window_boundaries(
    spark, bpe, by_rank
):
    text = "a𓀀𓀁b"
    ids = by_rank.encode_ordinary(text)
    windows = [
        (split, side, window)
        for split in range(len(ids) + 1)
        for side, window in enumerate([ids[:split], ids[split:]])
    ]
    rows = sorted(
        bpe.decode(
            create_local_table(spark, windows, "cut int, side int, ids array<int>")
        ).collect()
    )
    assert any(row.tail_bytes for row in rows)
    for left, right in zip(rows[::2], rows[1::2]):
        assert (
            left.decoded + (left.tail_bytes + right.head_bytes).decode() + right.decoded
            == text
        )


def test_decode_handles_null_and_unknown_ids(spark, bpe, by_rank):
    valid_id = by_rank.encode_single_token("a")
    invalid_utf8_id = by_rank.encode_single_token(b"\xff")
    rows = [
        (0, None),
        (1, []),
        (2, [valid_id, None, -1, 10**6, invalid_utf8_id, valid_id]),
    ]
    decoded_df = bpe.decode(
        create_local_table(spark, rows, "number int, ids array<int>")
    ).orderBy("number")
    assert [row.decoded for row in decoded_df.collect()] == [
        "",
        "",
        "a" + "\ufffd" * 4 + "a",
    ]


def test_handles_edge_case_rows_invalid_utf8_and_empty_input(
    spark, bpe, odd_docs, no_docs
):
    rows = (
        bpe.decode(bpe.encode(odd_docs)).select("text", "decoded", "_result").collect()
    )
    assert len(rows) == len(build_edge_case_rows()) and all(
        row[1:] == (row.text or "", "extra") for row in rows
    )
    # This synthetic text deliberately contains the invalid UTF-8 byte 0xFF.
    assert (
        bpe.round_trip(spark.sql("SELECT string(X'61FF') AS text")).first().decoded
        == "a\ufffd"
    )
    assert bpe.round_trip(no_docs).collect() == []
