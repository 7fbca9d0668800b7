from base64 import b64decode
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from headroom.llm.alignment import TokenAligner
from headroom.llm.queries import BPE_TOKENIZER, PIECE_MODEL, token_alignment
from headroom.llm.tokenizing import resolve_tokenizer_path
from headroom.sources.storage import materialize
from tests.llm.corpora import (
    documents,
    build_edge_case_rows,
    generate_tokenizer_edge_cases,
)
from tests.support import collect_rows

METRIC_COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]


class BruteForceAligner:
    """Reference aligner that tokenizes full texts with both libraries and computes each metric from its definition."""

    def __init__(self):
        self.a = Tokenizer.from_file(resolve_tokenizer_path(BPE_TOKENIZER))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
        ranks = map(
            bytes.split,
            Path(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
            .read_bytes()
            .splitlines(),
        )
        self.a_bytes = {int(rank): b64decode(token) for token, rank in ranks}

    def b_bytes(self, b_id):
        piece = self.b.id_to_piece(b_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if self.b.is_byte(b_id)
            else piece.replace("▁", " ").encode()
        )

    def groups(self, text):
        if not text:
            return []
        ids = self.a.encode(f" {text}", add_special_tokens=False).ids, self.b.encode(
            text
        )
        token_bytes = list(map(self.a_bytes.get, ids[0])), list(
            map(self.b_bytes, ids[1])
        )
        if any(b"".join(tokens) != f" {text}".encode() for tokens in token_bytes):
            return []
        end_offsets = [list(accumulate(map(len, tokens))) for tokens in token_bytes]
        shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
        groups_by_side = ([[]], [[]])
        for side_groups, side_ids, side_ends in zip(groups_by_side, ids, end_offsets):
            for token_id, end in zip(side_ids, side_ends):
                side_groups[-1].append(token_id)
                side_groups += [[]] * (end in shared_boundaries)
        return list(zip(*groups_by_side))[:-1]

    def links(self, groups):
        link_counts = Counter()
        for a_ids, b_ids in groups:
            for a_id, a_count in Counter(a_ids).items():
                link_counts.update(
                    {
                        (a_id, b_id): a_count * b_count
                        for b_id, b_count in Counter(b_ids).items()
                    }
                )
        return link_counts

    def report(self, texts):
        """Return the metrics for each text and the rows of the pair count table."""
        groups_per_text = list(map(self.groups, texts))
        links_per_text = list(map(self.links, groups_per_text))
        pair_counts = Counter(pair for links in links_per_text for pair in links)
        max_counts = defaultdict(int)
        for (a_id, _), count in pair_counts.items():
            max_counts[a_id] = max(max_counts[a_id], count)
        metrics = [
            (
                *(sum(len(group[side]) for group in groups) for side in (0, 1)),
                len(groups),
                links.total(),
                sum(
                    link_count
                    for pair, link_count in links.items()
                    if pair_counts[pair] == max_counts[pair[0]]
                ),
                sum(
                    link_count * pair_counts[pair] for pair, link_count in links.items()
                ),
                ";".join(
                    "|".join(",".join(map(str, ids)) for ids in group)
                    for group in groups
                ),
            )
            for groups, links in zip(groups_per_text, links_per_text)
        ]
        return metrics, sorted(
            (*pair, count, count == max_counts[pair[0]])
            for pair, count in pair_counts.items()
        )


@pytest.fixture(scope="module")
def brute_force():
    return BruteForceAligner()


@pytest.fixture(scope="module")
def aligner():
    return TokenAligner(
        resolve_tokenizer_path(BPE_TOKENIZER), resolve_tokenizer_path(PIECE_MODEL)
    )


def test_corpus_alignment_matches_brute_force(
    spark, sample_dir, sample_texts, brute_force
):
    metrics, _ = brute_force.report(sample_texts.values())
    expected = [
        (doc_id, *counts, groups and sha256(groups.encode()).hexdigest())
        for doc_id, (*counts, groups) in zip(sample_texts, metrics)
    ]
    assert sorted(token_alignment(spark, str(sample_dir)).collect()) == expected


def test_edge_cases_match_brute_force_for_any_broadcast_size(
    spark, aligner, brute_force
):
    extra_cases = [
        "a ▁ b",
        "<s> <0x41> <unk>",
        "x();\r\ny",
        " ",
        "a  ",
        "� ﬁ",
        "a" * 20_001,
        " " * 5_000,
        "-=" * 4_000,
    ]
    texts = [*generate_tokenizer_edge_cases(4, 3_000), *extra_cases]
    aligned_df = materialize(
        aligner.align(
            documents(spark, [(doc_id, text, "a") for doc_id, text in enumerate(texts)])
        )
    )
    counts_df, (metrics, pairs) = materialize(
        aligner.count_pairs(aligned_df)
    ), brute_force.report(texts)
    assert sorted(collect_rows(counts_df)) == pairs
    for common_pairs in (0, 100, 1 << 20):
        assert (
            collect_rows(
                aligner.rate(aligned_df, counts_df, common_pairs)
                .orderBy("doc_id")
                .select(METRIC_COLUMNS)
            )
            == metrics
        )


def test_preserves_edge_case_rows_and_handles_empty_input(
    odd_docs, no_docs, aligner, brute_force
):
    def align_and_score(docs_df):
        aligned_df = materialize(aligner.align(docs_df))
        return aligner.rate(
            aligned_df, materialize(aligner.count_pairs(aligned_df)), common_pairs=50
        )

    result_df, (metrics, _) = align_and_score(odd_docs), brute_force.report(
        [text for _, text, _ in build_edge_case_rows()]
    )
    assert result_df.columns[: len(odd_docs.columns)] == odd_docs.columns
    expected = Counter(
        (doc_id, "extra", *doc_metrics)
        for (doc_id, _, _), doc_metrics in zip(build_edge_case_rows(), metrics)
    )
    assert (
        Counter(collect_rows(result_df.select("doc_id", "row", *METRIC_COLUMNS)))
        == expected
    )
    assert align_and_score(no_docs).collect() == []


def test_tokens_in_both_vocabularies_skip_pair_shuffle(spark, aligner):
    (row,) = aligner.align(
        documents(spark, [(1, "the house and the garden", "a")])
    ).collect()
    assert row.pairs == [] and sorted(row.twin_links) == [1, 1, 1, 2]
    assert all(
        aligner.a.tokens[a_id] == aligner.b.tokens[aligner.twin_of[a_id]]
        for a_id in row.twins
    )
