"""Tokenize Arrow batches with the tokenizers library, caching token ids so repeated words are encoded only once."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from itertools import chain, repeat
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from headroom.llm.batches import flatten_bytes, lengths_to_offsets, split_bytes

# Standard byte-level pre-tokenization pattern: contractions, then runs of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Standard pattern for vocabularies with end-of-word markers. It drops whitespace and splits digits individually.
_WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
# Normalizer and pre-tokenizer configs (in tokenizer JSON format) that are known never to cross a word boundary.
_WORD_LEVEL_STEPS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {"Regex": SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]

_REMEMBERED_PIECES = 1 << 19
_MAX_CACHE_CHARACTERS = 1 << 23
# Scan for word boundaries in windows small enough for the intermediate arrays to fit in the CPU cache.
_WINDOW_BYTES = 1 << 16
_LOOKBEHIND_BYTES = 3
_PIECES_PER_CALL = 128
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Punctuation that ends a word. Excludes characters that occur in contractions and special tokens.
_PUNCTUATION = '!"#$%&()*+,-./:;=?@'
_PROBE_TEXT = "It's 42, dear  Señor: déjà vu!\n\n 日本語 x  y\t z\nNé\n" + " ".join(
    f"a{s}é{s}1{s}2 b{s}{s}" for s in _PUNCTUATION
)
# Latin and Cyrillic letters that neither combine with adjacent characters nor have context-dependent casing.
_PLAIN_LETTER = "[A-Za-zÀ-ÖØ-öø-įĲ-ňŊ-žЀ-џ]"

# UTF-8 byte classes used to detect word boundaries. Each class maps to one bit of a byte's flags.
_BYTE_CLASSES = {
    "gap": b" \n",
    "stop": _PUNCTUATION.encode(),
    "alphanumeric": (ascii_letters + digits).encode(),
    "ends_no_space": set(range(0x21, 0x100))
    - {*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF},
    "starts_no_space": range(0xC3, 0xE0),
    # Characters with these lead bytes are letters in either case, except for the multiplication and division signs.
    "starts_letter": [0xC3, *range(0xC5, 0xCA), 0xD0, 0xD1],
    "ends_no_sign": set(range(0x100)) - {0x97, 0xB7},
}
_BYTE_CLASS_FLAGS = bytes(
    sum(
        1 << bit
        for bit, members in enumerate(_BYTE_CLASSES.values())
        if byte in members
    )
    for byte in range(256)
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class BatchEncoder:
    """Encodes Arrow arrays to the same token ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Most tokenizers never merge across word boundaries. For these, texts are split into pieces at the boundaries, only
    uncached pieces are encoded, and the ids are reassembled in Arrow. Most also preprocess words of plain letters with
    a simple per-character mapping, so such words can be translated and passed directly to the tokenizer's model.
    Both fast paths require a tokenizer that consists of known steps and passes checks on probe texts. Any other
    tokenizer falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._places: dict[str, int] = {}
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        self._characters = 0
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self.cuts_words = _respects_word_boundaries(
            tokenizer_json
        ) and self._splits_at_word_ends(added_tokens)
        self.spelling = self._letter_spelling(added_tokens) if self.cuts_words else None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        pieces, piece_offsets = _split_texts(texts, self.cuts_words)
        dict_encoded = pieces.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        self._forget()
        return pa.ListArray.from_arrays(ids.offsets.take(piece_offsets), ids.values)

    def _recall(self, unique_pieces: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct pieces, encoding and caching any cache misses."""
        pieces = unique_pieces.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._places.get, pieces, repeat(-1)), np.int64, len(pieces)
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._places) + np.arange(len(misses))
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_new(unique_pieces.take(misses))]
        )
        self._places.update(zip(pieces[misses], cache_indices[misses].tolist()))
        self._characters += sum(map(len, pieces[misses]))
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        """Shrink the cache to its size limits. Evicts the newest entries, since frequent pieces tend to appear early."""
        while (
            len(self._places) > _REMEMBERED_PIECES
            or self._characters > _MAX_CACHE_CHARACTERS
        ):
            self._ids = self._ids[: len(self._places) * 3 // 4]
            self._characters -= sum(
                len(self._places.popitem()[0])
                for _ in range(len(self._places) - len(self._ids))
            )

    def _encode_new(self, pieces: pa.Array) -> pa.ListArray:
        if self.spelling is None:
            return self._by_tokenizer(pieces)
        is_plain = pc.match_substring_regex(
            pieces, rf"\A ?{_PLAIN_LETTER}+\z"
        ).to_numpy(zero_copy_only=False)
        ids = pa.concat_arrays(
            [
                self._by_tokenizer(pieces.filter(~is_plain)),
                self._by_model(pieces.filter(is_plain)),
            ]
        )
        return ids.take(np.argsort(np.argsort(is_plain, kind="stable"), kind="stable"))

    def _by_model(self, words: pa.Array) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in words.to_numpy(zero_copy_only=False):
            ids += [token.id for token in tokenize(word.translate(self.spelling))]
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))

    def _by_tokenizer(self, pieces: pa.Array) -> pa.ListArray:
        id_batches = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = pieces[start : start + _PIECES_PER_CALL].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.intp), minlength=len(batch)
            )
            id_batches.append(
                pa.ListArray.from_arrays(
                    lengths_to_offsets(lengths), pa.array(encoding.ids, pa.int32())
                )
            )
        return pa.concat_arrays(id_batches)

    def _model_input(self, text: str) -> list[str]:
        normalized = (
            self._tokenizer.normalizer.normalize_str(text)
            if self._tokenizer.normalizer
            else text
        )
        return [
            word
            for word, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def _splits_at_word_ends(self, added_tokens: list[str]) -> bool:
        probe = " ".join([*added_tokens, _PROBE_TEXT])
        pieces, _ = _split_texts(pa.array([probe]), at_word_ends=True)
        words_match = self._model_input(probe) == list(
            chain.from_iterable(map(self._model_input, pieces.to_pylist()))
        )
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        return (
            words_match
            and expected_ids == self._by_tokenizer(pieces).values.to_pylist()
        )

    def _letter_spelling(self, added_tokens: list[str]) -> dict[int, str | None] | None:
        """Build a translation table from plain letters and a leading space to their model input.

        Returns None if a per-character mapping cannot reproduce the tokenizer's preprocessing.
        """
        if any(token.strip().isalpha() or token.isspace() for token in added_tokens):
            return None
        letters = "".join(re.findall(_PLAIN_LETTER, "".join(map(chr, range(0x500)))))
        char_map = {
            ord(letter): "".join(self._model_input(letter)) or None
            for letter in f" {letters}"
        }
        words = (
            f"{space}{word}"
            for space in ("", " ")
            for word in ("a", letters, letters[::-1], "aAaa" * 99)
        )
        return (
            char_map
            if all(
                self._model_input(word) == [word.translate(char_map)] for word in words
            )
            else None
        )


def broadcast_cached_encoder(
    spark: SparkSession, tokenizer_json: str
) -> Callable[[], BatchEncoder]:
    """Return a getter that reuses one encoder, and its cache, across tasks on the same Python worker.

    The encoder is stored in the worker's copy of a broadcast variable, which Spark releases when the worker runs a task
    that does not use it.
    """
    state_broadcast = spark.sparkContext.broadcast({"tokenizer": tokenizer_json})

    def get_encoder() -> BatchEncoder:
        worker_state = state_broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = BatchEncoder(worker_state["tokenizer"])
        return worker_state["encoder"]

    return get_encoder


def find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets, from 0 to ``len(data)`` inclusive, where a word is guaranteed to end.

    A word ends before a space or newline that is not preceded by whitespace, and between a letter or digit and
    punctuation. A single newline between two words counts as a separate word.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    for start in range(0, len(data), _WINDOW_BYTES):
        lookbehind = min(start, _LOOKBEHIND_BYTES)
        stop = min(start + _WINDOW_BYTES, len(data))
        is_boundary[start:stop] = _follows_word_end(data[start - lookbehind : stop])[
            lookbehind:
        ]
    return is_boundary


def _respects_word_boundaries(tokenizer_json: str) -> bool:
    def is_word_level(step: dict) -> bool:
        if step["type"] == "Sequence":
            return all(
                map(
                    is_word_level,
                    step.get("normalizers") or step.get("pretokenizers") or (),
                )
            )
        return any(
            known_step.items() <= step.items() for known_step in _WORD_LEVEL_STEPS
        )

    normalizer, pre_tokenizer = map(
        json.loads(tokenizer_json).get, ("normalizer", "pre_tokenizer")
    )
    return (
        pre_tokenizer is not None
        and is_word_level(pre_tokenizer)
        and (normalizer is None or is_word_level(normalizer))
    )


def _split_texts(texts: pa.Array, at_word_ends: bool) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces and return the flattened pieces with the index of each text's first piece."""
    data, text_offsets = flatten_bytes(texts)
    is_boundary = (
        find_word_ends(data) if at_word_ends else np.zeros(len(data) + 1, bool)
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return split_bytes(data, boundaries, pa.string()), np.searchsorted(
        boundaries, text_offsets
    )


def _follows_word_end(data: np.ndarray) -> np.ndarray:
    flags = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_FLAGS), np.uint8)
    masks = {name: flags & (1 << bit) > 0 for bit, name in enumerate(_BYTE_CLASSES)}
    ends_word = masks["ends_no_space"]
    ends_letter = masks["alphanumeric"].copy()
    ends_word[1:] |= masks["starts_no_space"][:-1]
    ends_letter[1:] |= masks["starts_letter"][:-1] & masks["ends_no_sign"][1:]
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = (
        ends_word[:-1] & masks["gap"][1:] | ends_letter[:-1] & masks["stop"][1:]
    )
    is_boundary[1:] |= (
        is_boundary[:-1] & (data[:-1] == ord("\n")) & masks["alphanumeric"][1:]
    )
    return is_boundary
