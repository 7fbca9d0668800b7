"""Split two tokenizations of the same bytes into aligned groups and list their links, for a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from headroom.llm.batches import flatten_bytes, lengths_to_offsets, split_bytes
from headroom.llm.tokenizing import find_word_ends
from headroom.llm.vocabularies import ByteLevelVocabulary, SentencePieceVocabulary

NO_EXACT_MATCH = -1
ALIGNED_SCHEMA = (
    "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
    "twins array<int>, twin_links array<bigint>, pairs array<bigint>, pair_links array<bigint>"
)
_MAX_CACHE_BYTES = 48 << 20


def build_exact_match_map(
    a: ByteLevelVocabulary, b: SentencePieceVocabulary
) -> np.ndarray:
    """Map each A id to the B id with the same bytes, preferring regular pieces over byte-fallback tokens."""
    b_ids_by_priority = sorted(
        range(len(b.tokens)), key=lambda b_id: b_id not in b.fallback_ids
    )
    token_to_b_id = {
        b.tokens[b_id]: b_id for b_id in b_ids_by_priority if b.tokens[b_id]
    }
    return np.array(
        [token_to_b_id.get(token, NO_EXACT_MATCH) for token in a.tokens], np.int32
    )


class TokenGrouper:
    """Aligns texts word by word, using a size-bounded cache of word alignments.

    Texts are split at A's word boundaries, except where a B piece contains the two adjacent bytes. Both tokenizers end
    a token at these split points, so no group spans one.
    """

    def __init__(
        self,
        a: ByteLevelVocabulary,
        b: SentencePieceVocabulary,
        exact_match_map: np.ndarray,
    ):
        self._a = _VocabularyTable(a.tokens, "|")
        self._b = _VocabularyTable(b.tokens, ";")
        self._encoders = a.encoder(plain_specials=True), b.encoder()
        self._twin_of = exact_match_map
        self._b_count = len(b.tokens)
        self._pair_count = len(a.tokens) * len(b.tokens)
        self._inside_piece = np.zeros((256, 256), bool)
        self._inside_piece[
            [x for t in b.tokens for x in t[:-1]], [x for t in b.tokens for x in t[1:]]
        ] = True
        self._words = pa.array([], pa.string())
        self._aligned = self._align_words(self._words)

    def align(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``ALIGNED_SCHEMA`` columns. Each text must be empty or already include its prefix space."""
        word_ids, word_offsets = self._recall(texts)
        is_lossless = (
            _segment_sums(
                ~self._aligned.field("is_lossless").to_numpy(False)[word_ids],
                word_offsets,
            )
            == 0
        )
        word_ids, word_counts = (
            word_ids[np.repeat(is_lossless, np.diff(word_offsets))],
            np.diff(word_offsets) * is_lossless,
        )
        word_offsets = lengths_to_offsets(word_counts)
        word_stats = {
            name: self._aligned.field(name).to_numpy()
            for name in ("n_a", "n_b", "n_groups")
        }
        columns = {
            name: _segment_sums(counts[word_ids], word_offsets)
            for name, counts in word_stats.items()
        }
        text_ids, pair_ids, link_counts = self._links(
            np.repeat(np.arange(len(texts)), word_counts), word_ids
        )
        columns["n_links"] = _segment_sums(
            link_counts, np.searchsorted(text_ids, np.arange(len(texts) + 1))
        )
        group_bytes, byte_offsets = flatten_bytes(
            self._aligned.field("groups").take(word_ids)
        )
        columns["groups"] = pc.ascii_rtrim(
            split_bytes(group_bytes, byte_offsets[word_offsets], pa.string()), ";"
        )
        a_ids = (pair_ids // self._b_count).astype(np.int32)
        is_exact = self._twin_of[a_ids] == pair_ids - a_ids * np.int64(self._b_count)
        columns["twins"], columns["twin_links"] = _to_list_arrays(
            text_ids, len(texts), is_exact, a_ids, link_counts
        )
        columns["pairs"], columns["pair_links"] = _to_list_arrays(
            text_ids, len(texts), ~is_exact, pair_ids, link_counts
        )
        self._forget()
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _recall(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Align and cache unseen words, then return each word's cache index and each text's starting word offset."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = find_word_ends(data)
        word_ends = np.flatnonzero(is_boundary)
        is_boundary[
            word_ends[self._inside_piece[data[word_ends - 1], data[word_ends]]]
        ] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        num_cached = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, split_bytes(data, boundaries, pa.string())]
        ).dictionary_encode()
        self._words = encoded.dictionary
        self._aligned = pa.concat_arrays(
            [self._aligned, self._align_words(self._words[num_cached:])]
        )
        return encoded.indices.to_numpy()[num_cached:], np.searchsorted(
            boundaries, text_offsets
        )

    def _forget(self) -> None:
        """Shrink the cache to its size limit, evicting the newest entries because frequent words appear early."""
        while self._words.nbytes + self._aligned.nbytes > _MAX_CACHE_BYTES:
            num_retained = len(self._words) * 7 // 8
            self._words, self._aligned = (
                self._words[:num_retained],
                self._aligned[:num_retained],
            )

    def _links(
        self, text_ids: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct token pairs and their link counts."""
        text_word_keys, word_counts = np.unique(
            text_ids * len(self._words) + word_ids, return_counts=True
        )
        text_ids, word_ids = np.divmod(text_word_keys, max(len(self._words), 1))
        pair_ids, link_counts = (
            self._aligned.field(name).take(word_ids) for name in ("pairs", "links")
        )
        pairs_per_word = pair_ids.value_lengths().to_numpy()
        keys = (
            np.repeat(text_ids * self._pair_count, pairs_per_word)
            + pair_ids.flatten().to_numpy()
        )
        keys, link_counts = _sum_by_key(
            keys,
            np.repeat(word_counts, pairs_per_word) * link_counts.flatten().to_numpy(),
        )
        return *np.divmod(keys, self._pair_count), link_counts

    def _align_words(self, words: pa.Array) -> pa.StructArray:
        vocabs, encodings = (self._a, self._b), [
            encode(words) for encode in self._encoders
        ]
        is_lossless = pc.and_(
            *(vocab.spells(ids, words) for vocab, ids in zip(vocabs, encodings))
        )
        encodings = [
            pc.if_else(is_lossless, ids, pa.scalar([], ids.type)) for ids in encodings
        ]
        a, b = (ids.flatten().to_numpy() for ids in encodings)
        n_a, n_b = (ids.value_lengths().to_numpy() for ids in encodings)
        a_ends, b_ends = self._a.ends(a), self._b.ends(b)
        a_is_group_end = np.isin(a_ends, b_ends, kind="table")
        b_is_group_end = np.isin(b_ends, a_ends, kind="table")
        a_group_ids = np.cumsum(a_is_group_end) - a_is_group_end
        b_group_ids = np.cumsum(b_is_group_end) - b_is_group_end
        group_offsets = lengths_to_offsets(a_is_group_end)[lengths_to_offsets(n_a)]

        formatted_ids = pa.concat_arrays(
            [self._a.written(a, a_is_group_end), self._b.written(b, b_is_group_end)]
        )
        group_bytes, byte_offsets = flatten_bytes(
            formatted_ids.take(
                np.argsort(np.concatenate([a_group_ids, b_group_ids]), kind="stable")
            )
        )
        group_ids, pair_ids, link_counts = self._group_links(
            a, b, a_group_ids, b_group_ids
        )
        link_offsets = np.searchsorted(group_ids, group_offsets)
        columns = {
            "is_lossless": is_lossless,
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": np.diff(group_offsets).astype(np.int32),
            "groups": split_bytes(
                group_bytes, byte_offsets[lengths_to_offsets(n_a + n_b)]
            ),
            "pairs": pa.ListArray.from_arrays(link_offsets, pair_ids),
            "links": pa.ListArray.from_arrays(link_offsets, link_counts),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _group_links(
        self,
        a: np.ndarray,
        b: np.ndarray,
        a_group_ids: np.ndarray,
        b_group_ids: np.ndarray,
    ) -> list[np.ndarray]:
        """Return each group's distinct token pairs and their link counts, sorted by group.

        A group of one token and its exact match has one link. In other groups, ids are deduplicated and counted before
        the cross product, so a long run of one repeated character stays linear in its length.
        """
        a_sizes = np.bincount(a_group_ids)
        b_sizes = np.bincount(b_group_ids)
        a_first = a[lengths_to_offsets(a_sizes)[:-1]].astype(np.int64)
        b_first = b[lengths_to_offsets(b_sizes)[:-1]]
        is_exact = (a_sizes == 1) & (b_sizes == 1) & (self._twin_of[a_first] == b_first)
        exact_groups = np.flatnonzero(is_exact)

        def count_by_group(
            ids: np.ndarray, group_ids: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            keys, counts = np.unique(
                (group_ids << 32 | ids)[~is_exact[group_ids]], return_counts=True
            )
            return keys >> 32, keys & 0xFFFFFFFF, counts

        (a_join_keys, a_ids, a_counts), (b_join_keys, b_ids, b_counts) = count_by_group(
            a, a_group_ids
        ), count_by_group(b, b_group_ids)
        match_starts = np.searchsorted(b_join_keys, a_join_keys)
        match_counts = np.bincount(b_join_keys, minlength=len(is_exact))[a_join_keys]
        left = np.repeat(np.arange(len(a_join_keys)), match_counts)
        right = (
            np.arange(len(left))
            + (match_starts - lengths_to_offsets(match_counts)[:-1])[left]
        )
        column_chunks = (
            (exact_groups, a_join_keys[left]),
            (
                a_first[exact_groups] * self._b_count + b_first[exact_groups],
                a_ids[left] * self._b_count + b_ids[right],
            ),
            (np.ones_like(exact_groups), a_counts[left] * b_counts[right]),
        )
        columns = [np.concatenate(chunks) for chunks in column_chunks]
        order = np.argsort(columns[0], kind="stable")
        return [column[order] for column in columns]


class _VocabularyTable:
    """Lookup table of a vocabulary's token bytes and its ids formatted with a separator or group terminator."""

    def __init__(self, tokens: list[bytes], terminator: str):
        self._tokens = pa.array(tokens, pa.binary())
        self._lengths = np.array(list(map(len, tokens)))
        self._written = pa.array(
            [
                f"{token_id}{sep}"
                for token_id in range(len(tokens))
                for sep in (",", terminator)
            ]
        )

    def spells(self, ids: pa.ListArray, words: pa.Array) -> pa.BooleanArray:
        data, offsets = flatten_bytes(self._tokens.take(ids.values))
        return pc.equal(
            split_bytes(data, offsets[ids.offsets.to_numpy()]), words.cast(pa.binary())
        )

    def ends(self, ids: np.ndarray) -> np.ndarray:
        return np.cumsum(self._lengths[ids])

    def written(self, ids: np.ndarray, is_group_end: np.ndarray) -> pa.Array:
        return self._written.take(2 * ids + is_group_end)


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the sum of values for each."""
    encoded = pa.array(keys).dictionary_encode()
    distinct_keys = encoded.dictionary.to_numpy()
    totals = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(totals, encoded.indices.to_numpy(), values)
    order = np.argsort(distinct_keys)
    return distinct_keys[order], totals[order]


def _to_list_arrays(
    row_indices: np.ndarray, num_rows: int, mask: np.ndarray, *columns: np.ndarray
) -> list[pa.ListArray]:
    offsets = np.searchsorted(row_indices[mask], np.arange(num_rows + 1))
    return [pa.ListArray.from_arrays(offsets, column[mask]) for column in columns]
