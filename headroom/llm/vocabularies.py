"""Load public tokenizer files for the word-level operators, exposing each token's bytes and a per-word encoder."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from headroom.llm.batches import lengths_to_offsets

WordEncoder = Callable[[pa.Array], pa.ListArray]

_WORDS_PER_CALL = 2048
_DEFAULT_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
_SPACE_MARK = "▁"
# Protobuf fragment that sets normalizer_spec.add_dummy_prefix to false when appended to a SentencePiece model.
_NO_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"


@dataclass(frozen=True)
class ByteLevelVocabulary:
    """A byte-level BPE vocabulary from the tokenizers library. ``added`` maps added token ids to their text."""

    definition: str
    tokens: list[bytes]
    added: dict[int, str]
    special_ids: frozenset[int]

    @classmethod
    def load(cls, path: str) -> ByteLevelVocabulary:
        """Load a tokenizer file. Raises ValueError if a word's token ids could depend on the surrounding words."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        definition = tokenizer.to_str()
        added_tokens = tokenizer.get_added_tokens_decoder()
        config = json.loads(definition)
        if (
            config["normalizer"]
            or not _DEFAULT_PRE_TOKENIZER.items()
            <= (config["pre_tokenizer"] or {}).items()
        ):
            raise ValueError(
                f"{path} must have the usual byte-level split, no normalizer and no added space"
            )
        if any(
            token.rstrip
            or token.single_word
            or token.content.split() != [token.content]
            for token in added_tokens.values()
        ):
            raise ValueError(f"{path} has an added token that reaches beyond a word")
        id_to_token = {
            token_id: token for token, token_id in tokenizer.get_vocab().items()
        }
        char_to_byte = _build_char_to_byte_map()
        tokens = [
            (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token in (
                id_to_token.get(token_id, "")
                for token_id in range(max(id_to_token) + 1)
            )
        ]
        special_ids = frozenset(
            token_id for token_id, token in added_tokens.items() if token.special
        )
        return cls(
            definition,
            tokens,
            {token_id: token.content for token_id, token in added_tokens.items()},
            special_ids,
        )

    def encoder(self, plain_specials: bool) -> WordEncoder:
        """Return a word encoder. With ``plain_specials``, special tokens in the input are encoded as ordinary text."""
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = plain_specials

        def encode(words: list[str]) -> list[list[int]]:
            return [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    words, add_special_tokens=False
                )
            ]

        return lambda words: _encode_in_batches(encode, words)


@dataclass(frozen=True)
class SentencePieceVocabulary:
    """A SentencePiece model. Control and unknown ids map to empty bytes; ``fallback_ids`` map to single raw bytes."""

    definition: bytes
    tokens: list[bytes]
    fallback_ids: frozenset[int]

    @classmethod
    def load(cls, path: str) -> SentencePieceVocabulary:
        """Load a model file. Raises ValueError unless the model adds one leading space and preserves existing spaces."""
        definition = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=definition)
        ids = range(model.get_piece_size())

        def id_to_bytes(token_id: int) -> bytes:
            piece = model.id_to_piece(token_id)
            if model.is_byte(token_id):
                return bytes.fromhex(piece[3:5])
            is_text = not (model.is_control(token_id) or model.is_unknown(token_id))
            return piece.replace(_SPACE_MARK, " ").encode() if is_text else b""

        if b"".join(map(id_to_bytes, model.encode(" a  a "))) != b"  a  a ":
            raise ValueError(f"{path} must add a leading space and keep all others")
        return cls(
            definition,
            list(map(id_to_bytes, ids)),
            frozenset(filter(model.is_byte, ids)),
        )

    def encoder(self) -> WordEncoder:
        """Return an encoder that tokenizes words as they appear mid-text, without adding a leading space."""
        model = SentencePieceProcessor(
            model_proto=self.definition + _NO_DUMMY_PREFIX_PROTO
        )
        return lambda words: _encode_in_batches(
            lambda batch: model.encode(batch, num_threads=1), words
        )


def _build_char_to_byte_map() -> dict[str, int]:
    """Map the byte-level alphabet to bytes: Latin-1 characters to their code points, others to the rest in order."""
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    printable_bytes = [ord(character) for character in alphabet if ord(character) < 256]
    return dict(
        zip(
            alphabet,
            [*printable_bytes, *sorted(set(range(256)) - set(printable_bytes))],
        )
    )


def _encode_in_batches(
    encode: Callable[[list[str]], Iterable[list[int]]], words: pa.Array
) -> pa.ListArray:
    """Encode words in small batches, since the libraries' result objects use far more memory than the ids alone."""
    lengths, ids = [], [np.empty(0, np.int32)]
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch_ids = encode(
            words[start : start + _WORDS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        lengths += map(len, batch_ids)
        ids.append(np.fromiter(chain.from_iterable(batch_ids), np.int32))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.array(lengths, np.int64)), np.concatenate(ids)
    )
