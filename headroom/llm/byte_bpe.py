"""Byte-level BPE: encode any text as token ids with character offsets, and decode it losslessly."""

from __future__ import annotations

import codecs
import json
from base64 import b64decode
from collections.abc import Callable, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from headroom.llm.batches import (
    flatten_bytes,
    map_slices,
    lengths_to_offsets,
    sanitize_utf8,
    split_bytes,
)
from headroom.llm.frames import unique_column_name
from headroom.llm.tokenizing import SPLIT_PATTERN, BatchEncoder

# Printable Latin-1 bytes map to themselves; the rest map to consecutive code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_TO_CHAR = {
    **dict(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES)),
    **{byte: 256 + i for i, byte in enumerate(_NON_PRINTABLE_BYTES)},
}
_CHAR_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHAR.items()}
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

_ENCODED_SCHEMA = "ids array<int>, starts array<int>, ends array<int>"
_DECODED_SCHEMA = "head_bytes binary, decoded string, tail_bytes binary"


class ByteBpe:
    """A byte-level BPE tokenizer that is broadcast and applied row by row, without a shuffle.

    Special tokens are never emitted; they are encoded as plain text. All rows are preserved, including duplicates.
    Null text and null id lists are treated as empty, invalid UTF-8 is replaced with U+FFFD, and text is not truncated.
    Empty input produces empty output, and added columns overwrite those of the same name.
    """

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: list[tuple[str, str]],
        pattern: str,
        whole_words: bool,
    ):
        """Build from tokens in the byte-level alphabet. With ``whole_words``, in-vocabulary words skip BPE merges."""
        if not all(chr(character) in vocabulary for character in _CHAR_TO_BYTE):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.tokenizer = Tokenizer(
            models.BPE(dict(vocabulary), merges, ignore_merges=whole_words)
        )
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(pattern), "removed", invert=True),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        id_to_token = {
            token_id: token.translate(_CHAR_TO_BYTE)
            for token, token_id in vocabulary.items()
        }
        unknown_token = "�".encode().decode("latin-1")
        self._tokens = _TokenTable(
            [
                id_to_token.get(token_id, unknown_token).encode("latin-1")
                for token_id in range(max(id_to_token) + 2)
            ]
        )

    @classmethod
    def from_ranks(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a file with one Base64 token and rank per line. Encoding exactly matches lowest-rank-first merging."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        ranks = {
            b64decode(token).decode("latin-1").translate(_BYTE_TO_CHAR): int(rank)
            for token, rank in lines
        }
        splits = (
            _find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get)
        )
        return cls(
            ranks,
            [split for split in splits if len(split) == 2],
            pattern,
            whole_words=True,
        )

    @classmethod
    def from_tokenizer_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load the vocabulary and merges from a byte-level tokenizer's JSON file."""
        model = json.loads(Tokenizer.from_file(path).to_str())["model"]
        return cls(
            model["vocab"],
            [tuple(pair) for pair in model["merges"]],
            pattern,
            model["ignore_merges"],
        )

    def encode(self, docs_df: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``ids`` and each token's ``starts`` and ``ends`` offsets, in code points.

        A token containing part of a character spans the whole character, so adjacent tokens that share one overlap.
        """
        return self._encoding(
            docs_df, text_column, _ENCODED_SCHEMA, self._tokens.with_offsets
        )

    def decode(self, df: DataFrame, ids_column: str = "ids") -> DataFrame:
        """Decode token ids, adding ``decoded``, ``head_bytes`` and ``tail_bytes``.

        The byte columns hold partial characters at either end of a token window; one window's tail and the next one's
        head form a complete character. Null ids, unknown ids and other invalid UTF-8 bytes decode to U+FFFD.
        """
        token_table = self._tokens
        ids = F.coalesce(F.col(ids_column).cast("array<bigint>"), F.array())
        return _with_mapped_columns(
            df, ids, lambda: token_table.decode, _DECODED_SCHEMA
        )

    def round_trip(self, docs_df: DataFrame, text_column: str = "text") -> DataFrame:
        """Run ``encode`` and ``decode`` in a single Python pass, to verify that tokenization is lossless."""
        token_table = self._tokens
        schema = f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}"
        return self._encoding(
            docs_df,
            text_column,
            schema,
            lambda ids: [*token_table.with_offsets(ids), *token_table.decode(ids)],
        )

    def _encoding(
        self, docs_df: DataFrame, text_column: str, schema: str, postprocess: Callable
    ) -> DataFrame:
        tokenizer_bc = docs_df.sparkSession.sparkContext.broadcast(
            self.tokenizer.to_str()
        )

        def make_transform():
            encoder = BatchEncoder(tokenizer_bc.value)
            return lambda texts: postprocess(encoder.encode(texts))

        return _with_mapped_columns(
            docs_df, sanitize_utf8(text_column), make_transform, schema
        )


class _TokenTable:
    """Lookup table from token id to bytes. The last entry is the fallback for out-of-vocabulary ids."""

    def __init__(self, tokens: list[bytes]) -> None:
        self._bytes = pa.array(tokens, pa.binary())
        self._characters_begun = np.array(
            [len(token.translate(None, _UTF8_CONTINUATION_BYTES)) for token in tokens],
            np.int32,
        )
        self._characters_touched = self._characters_begun + [
            b"\x80" <= token[:1] <= b"\xbf" for token in tokens
        ]

    def with_offsets(self, ids: pa.ListArray) -> list[pa.Array]:
        flat_ids = ids.values.to_numpy()
        row_offsets = ids.offsets.to_numpy()
        char_offsets = lengths_to_offsets(self._characters_begun[flat_ids]).astype(
            np.int32
        )
        ends = char_offsets[1:] - np.repeat(
            char_offsets[row_offsets[:-1]], np.diff(row_offsets)
        )
        starts = ends - self._characters_touched[flat_ids]
        return [
            ids,
            pa.ListArray.from_arrays(row_offsets, starts),
            pa.ListArray.from_arrays(row_offsets, ends),
        ]

    def decode(self, ids: pa.ListArray) -> list[pa.Array]:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._bytes) - 1
        data, token_offsets = flatten_bytes(
            self._bytes.take(
                np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
            )
        )
        row_bytes = split_bytes(
            data, token_offsets[lengths_to_offsets(ids.value_lengths().to_numpy())]
        )
        heads, texts, tails = zip(*map(_decode_partial_utf8, row_bytes.to_pylist()))
        return [
            pa.array(heads, pa.binary()),
            pa.array(texts, pa.string()),
            pa.array(tails, pa.binary()),
        ]


def _decode_partial_utf8(raw: bytes) -> tuple[bytes, str, bytes]:
    head_length = len(raw[:3]) - len(raw[:3].lstrip(_UTF8_CONTINUATION_BYTES))
    text, bytes_consumed = codecs.utf_8_decode(raw[head_length:], "replace", False)
    return raw[:head_length], text, raw[head_length + bytes_consumed :]


def _find_last_merge(token: str, ranks: Mapping[str, int]) -> tuple[str, ...]:
    """Return the pair whose merge produces the token, or more than two parts if the token is unreachable by merging.

    Merges within a token's span are independent of the surrounding text, so this pair is unique.
    """
    parts = list(token)
    while len(parts) > 2:
        candidates = [
            (ranks[left + right], i)
            for i, (left, right) in enumerate(pairwise(parts))
            if left + right in ranks
        ]
        if not candidates:
            break
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return tuple(parts)


def _with_mapped_columns(
    df: DataFrame, column: Column, make_transform: Callable[[], Callable], schema: str
) -> DataFrame:
    """Apply a transform that returns one array per field in ``schema``, and add the arrays as columns."""
    field_names = StructType.fromDDL(schema).names
    result_col = unique_column_name(df, "result")

    def make_struct_transform():
        transform = make_transform()
        return lambda batch: pa.StructArray.from_arrays(transform(batch), field_names)

    mapped_df = df.withColumn(
        result_col, map_slices(column, make_struct_transform, schema)
    )
    return mapped_df.withColumns(
        {name: F.col(result_col)[name] for name in field_names}
    ).drop(result_col)
