import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from headroom.llm import tokenizing, varbyte
from headroom.llm.byte_bpe import ByteBpe
from headroom.llm.queries import BPE_TOKENIZER, WORD_VOCABULARY, token_file_index
from headroom.llm.token_files import read_blocks, read_token_files, write_token_files
from headroom.llm.tokenizing import BatchEncoder, resolve_tokenizer_path
from tests.llm.corpora import (
    documents,
    nulls_first,
    build_edge_case_rows,
    generate_text,
    generate_tokenizer_edge_cases,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(WORD_VOCABULARY))


def reference_token_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(list(texts), add_special_tokens=False)
    ]


def test_varbyte_encoding_matches_known_bytes():
    control, data = varbyte.encode(np.array([255, 256, 65_536, 2**32 - 1, 7]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tobytes().hex(" ") == "ff 00 01 00 00 01 ff ff ff ff 07 00 00 00"


@pytest.mark.parametrize("count", [0, 1, 4, 1_003])
def test_varbyte_round_trips_all_integer_widths(count):
    rng = random.Random(count)
    numbers = np.array(
        [rng.getrandbits(rng.randint(0, 32)) for _ in range(count)], np.uint32
    )
    assert varbyte.decode(*varbyte.encode(numbers), count).tolist() == numbers.tolist()


def test_piece_cache_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_PIECES", 300)
    encoder = BatchEncoder(tokenizer.to_str())
    assert encoder.cuts_words and encoder.spelling
    chars_in_context = [
        f"a{char}, {char} x\n{char}{char}1" for char in map(chr, range(0x3400))
    ]
    for texts in (
        ["", ""],
        chars_in_context,
        *(generate_tokenizer_edge_cases(seed, 1_000) for seed in range(4)),
    ):
        assert encoder.encode(
            pa.array(["skipped", *texts])[1:]
        ).to_pylist() == reference_token_ids(tokenizer, texts)


def test_word_boundaries_are_independent_of_window_size(monkeypatch):
    texts = pa.array([*generate_tokenizer_edge_cases(0, 100), "voilà\nx " * 7])
    pieces, _ = tokenizing._split_texts(texts, at_word_ends=True)
    monkeypatch.setattr(tokenizing, "_WINDOW_BYTES", 7)
    assert tokenizing._split_texts(texts, at_word_ends=True)[0] == pieces


def test_disables_word_splitting_when_tokenizer_keeps_punctuation_attached(tokenizer):
    custom_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    custom_tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    encoder = BatchEncoder(custom_tokenizer.to_str())
    texts = generate_tokenizer_edge_cases(0, 200)
    assert not encoder.cuts_words and encoder.encode(
        pa.array(texts)
    ).to_pylist() == reference_token_ids(custom_tokenizer, texts)


def test_disables_word_splitting_for_unknown_normalizer_missed_by_probes(tokenizer):
    custom_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    custom_tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Lowercase(), normalizers.Replace("ice cream", "gelato")]
    )
    encoder = BatchEncoder(custom_tokenizer.to_str())
    texts = ["some Ice cream, please"]
    assert not encoder.cuts_words and encoder.encode(
        pa.array(texts)
    ).to_pylist() == reference_token_ids(custom_tokenizer, texts)


def test_enables_word_splitting_for_standard_byte_level_tokenizers():
    path = resolve_tokenizer_path(BPE_TOKENIZER)
    for bpe_tokenizer in (
        Tokenizer.from_file(path),
        ByteBpe.from_tokenizer_file(path).tokenizer,
    ):
        assert BatchEncoder(bpe_tokenizer.to_str()).cuts_words


def test_corpus_round_trips_through_token_files(
    spark, sample_dir, sample_texts, tokenizer
):
    ids = [
        np.array([*token_ids, 2], "<u4")
        for token_ids in reference_token_ids(tokenizer, sample_texts.values())
    ]
    expected = zip(
        sample_texts,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert sorted(token_file_index(spark, str(sample_dir)).collect()) == list(expected)


def test_files_can_be_read_in_order_without_spark(spark, tmp_path, tokenizer):
    texts = [generate_text(i, 30) for i in range(400)]
    docs = documents(spark, [(i, text, "s") for i, text in enumerate(texts)])
    path = tmp_path / "tokens"
    write_token_files(
        docs,
        str(path),
        resolve_tokenizer_path(WORD_VOCABULARY),
        2,
        block_tokens=500,
        blocks_per_file=2,
    )
    files = sorted((path / "blocks").glob("part-*"))
    starts, doc_ids, _, ranks = zip(
        *(block for file in files for block in read_blocks(file.read_bytes()))
    )
    rank_table = pq.read_table(path / "ranks").sort_by("rank")
    expected = [
        token for ids in reference_token_ids(tokenizer, texts) for token in [*ids, 2]
    ]

    assert len(files) > 16 and pa.concat_arrays(doc_ids).to_pylist() == list(range(400))
    assert list(starts) == list(accumulate(map(len, ranks[:-1]), initial=0))
    assert rank_table["token_id"].to_numpy()[np.concatenate(ranks)].tolist() == expected
    assert rank_table["count"].to_pylist()[:50] == [
        count for _, count in Counter(expected).most_common(50)
    ]
    assert sum(file.stat().st_size for file in files) < 1.6 * len(expected)
    with pytest.raises(ValueError, match="cut short"):
        list(read_blocks(files[0].read_bytes()[:-5]))
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, str(path), resolve_tokenizer_path(WORD_VOCABULARY), 2)


def test_writes_all_edge_case_rows(spark, odd_docs, tmp_path, tokenizer):
    write_token_files(
        odd_docs, str(tmp_path), resolve_tokenizer_path(WORD_VOCABULARY), 49_408
    )
    actual = (
        read_token_files(spark, str(tmp_path))
        .orderBy("start")
        .select("doc_id", "ids")
        .collect()
    )
    expected = [
        (doc_id, [*reference_token_ids(tokenizer, [text or ""])[0], 49_408])
        for doc_id, text, _ in build_edge_case_rows()
    ]
    assert sorted(actual, key=nulls_first) == sorted(expected, key=nulls_first)
    assert [row.doc_id for row in actual] == [
        doc_id for doc_id, _ in sorted(expected, key=nulls_first)
    ]


@pytest.mark.parametrize("hot_id", [None, 400])
def test_spreads_hot_key_across_partitions_in_deterministic_order(
    spark, tmp_path, hot_id
):
    rows = [(i if i % 2 else hot_id, generate_text(i, 10), "s") for i in range(800)]

    def write_and_read(name, rows):
        write_token_files(
            documents(spark, rows),
            str(tmp_path / name),
            resolve_tokenizer_path(WORD_VOCABULARY),
            2,
        )
        files = sorted((tmp_path / name / "blocks").glob("part-*"))
        _, doc_ids, _, ranks = zip(
            *(block for file in files for block in read_blocks(file.read_bytes()))
        )
        assert max(map(len, doc_ids)) < len(rows) / 4
        return pa.concat_arrays(doc_ids).to_pylist(), np.concatenate(ranks).tolist()

    doc_ids, ranks = write_and_read("forwards", rows)
    assert doc_ids == [row[0] for row in sorted(rows, key=nulls_first)]
    assert write_and_read("backwards", rows[::-1]) == (doc_ids, ranks)


def test_handles_empty_input(spark, no_docs, tmp_path):
    write_token_files(
        no_docs, str(tmp_path), resolve_tokenizer_path(WORD_VOCABULARY), 2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
