"""BPE tokenization using a table of the corpus's distinct words, so each word is encoded only once.

Tasks pre-tokenize the texts at boundaries where the tokenizer always splits, and Spark deduplicates the words. Each word
is encoded once, and its token ids are joined back to its occurrences. The table grows with the corpus, so the join has
two parts. Common words, including all hot keys, are broadcast up to a fixed size limit. Only occurrences of rare words
are shuffled, and documents are compressed to one or two bytes per word for the join with the rare words' ids. Decoding
joins each token id to its bytes in the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.llm import varbyte
from headroom.llm.batches import (
    flatten_bytes,
    limit_arrow_batch_size,
    map_slices,
    lengths_to_offsets,
    sanitize_utf8,
    split_bytes,
)
from headroom.llm.frames import (
    document_key,
    has_hot_key,
    skew_aware_join,
    disable_broadcast,
    unique_column_name,
)
from headroom.llm.popular import split_by_frequency
from headroom.llm.tokenizing import find_word_ends
from headroom.llm.vocabularies import ByteLevelVocabulary
from headroom.session import cache_per_worker, get_task_count
from headroom.sources.storage import (
    create_local_table,
    materialize,
    short_lived_shuffles,
)

# Word indices: padding, a placeholder for rare words, then the common words by descending frequency.
_NO_WORD, _RARE_WORD, _FIRST_COMMON = 0, 1, 2
_INDEXED_SCHEMA = "control binary, data binary, rare_words array<string>"
_BYTES_PER_ENTRY = 16
_COUNTED_BYTES = 16 << 20
_ASSEMBLED_BYTES = 1 << 19
# Sending a row to Python costs about 100x as much as joining an id, so each row holds a chunk of ids.
_IDS_PER_RUN = 16


class WordTableBpe:
    """Byte-level BPE loaded from a tokenizer JSON file. Ids and decoded texts match the tokenizers library exactly.

    All rows, including duplicates, and all columns are preserved; output columns overwrite any with the same name. Empty
    input gives empty output. ``common_bytes`` caps the broadcast part of the word table and only affects performance.
    """

    def __init__(self, tokenizer_path: str, common_bytes: int = 24 << 20):
        self.vocabulary = ByteLevelVocabulary.load(tokenizer_path)
        self.common_bytes = common_bytes
        added_tokens = pa.array(self.vocabulary.added.values(), pa.string())
        if len(_words(added_tokens)[0]) > len(added_tokens):
            raise ValueError(
                f"{tokenizer_path} has an added token that reaches beyond a word"
            )

    def word_table(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Return each distinct ``word`` (including leading whitespace) with its count (``uses``) and token ``ids``."""
        spark = docs.sparkSession
        limit_arrow_batch_size(spark)
        counts_df = docs.select(sanitize_utf8(text_column).alias("text")).mapInArrow(
            _count_words, "word string, uses bigint"
        )
        encoder = cache_per_worker(
            spark, partial(self.vocabulary.encoder, plain_specials=False)
        )
        words_df = counts_df.groupBy("word").agg(F.sum("uses").alias("uses"))
        return words_df.withColumn(
            "ids", map_slices(F.col("word"), encoder, "array<int>")
        )

    def encode(
        self,
        docs: DataFrame,
        *,
        packed: bool = False,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Add ``ids`` and, if ``packed``, ``packed_ids`` as little-endian unsigned 32-bit integers.

        Special tokens are not inserted, but any that appear in the text map to their ids. Null text is treated as empty,
        invalid UTF-8 is replaced with U+FFFD, and texts are never truncated. Document ids may be null or duplicated.
        """
        spark, key_col, tmp_col, rare_col = docs.sparkSession, *(
            unique_column_name(docs, hint) for hint in ("key", "split", "rare")
        )
        with short_lived_shuffles(spark):
            words_df = materialize(self.word_table(docs, text_column))
            entry_bytes = (
                F.octet_length("word")
                + 4 * F.size("ids").cast("bigint")
                + _BYTES_PER_ENTRY
            )
            common_df, rare_df = split_by_frequency(
                words_df, F.col("uses"), entry_bytes, self.common_bytes
            )
            lookup = common_df.toArrow().sort_by(
                [("uses", "descending"), ("word", "ascending")]
            )
            words_bc, ids_bc = (
                spark.sparkContext.broadcast(lookup[name].combine_chunks())
                for name in ("word", "ids")
            )
            indexed = map_slices(
                sanitize_utf8(text_column),
                lambda: partial(_index_words, words_bc.value),
                _INDEXED_SCHEMA,
            )
            keyed_df = docs.withColumn(
                key_col, document_key(id_column, text_column)
            ).withColumn(tmp_col, indexed)
            compact_df = keyed_df.withColumn(
                tmp_col, F.col(tmp_col).dropFields("rare_words")
            )
            if rare_df is None:
                joined_df = compact_df.withColumn(
                    rare_col, F.lit(None).cast("array<array<int>>")
                )
            else:
                exploded_df = keyed_df.select(
                    F.col(key_col).alias("key"),
                    F.posexplode(f"{tmp_col}.rare_words").alias("place", "word"),
                )
                rare_ids_df = materialize(
                    _collect_rare_word_ids(exploded_df, rare_df)
                ).toDF(key_col, rare_col)
                joined_df = compact_df.repartition(get_task_count(spark), key_col).join(
                    disable_broadcast(rare_ids_df), key_col, "left"
                )
                # Rows only share a join key if they share a document id, which is much cheaper to check for skew.
                if has_hot_key(docs, id_column):
                    joined_df = skew_aware_join(
                        compact_df,
                        rare_ids_df,
                        key_col,
                        spread_by=F.monotonically_increasing_id(),
                    )

        fields = {"ids": "array<int>", **({"packed_ids": "binary"} if packed else {})}

        def assemble(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for columns in batches:
                # Process in slices because token ids use ten times the memory of word indices.
                num_rows = len(columns[0])
                num_bytes = sum(column.nbytes for column in columns)
                for start in (
                    starts := range(
                        0, num_rows, 1 + num_rows * _ASSEMBLED_BYTES // (num_bytes + 1)
                    )
                ):
                    ids = _assemble_token_ids(
                        ids_bc.value,
                        *(column.slice(start, starts.step) for column in columns),
                    )
                    yield pa.StructArray.from_arrays(
                        [ids, _pack_token_ids(ids)] if packed else [ids], list(fields)
                    )
            pa.default_memory_pool().release_unused()

        assemble_udf = F.arrow_udf(
            assemble, ", ".join(map(" ".join, fields.items()))
        ).asNondeterministic()
        encoded_df = joined_df.withColumn(
            tmp_col, assemble_udf(f"{tmp_col}.control", f"{tmp_col}.data", rare_col)
        )
        return encoded_df.withColumns(
            {name: F.col(tmp_col)[name] for name in fields}
        ).drop(key_col, tmp_col, rare_col)

    def decode(
        self, df: DataFrame, ids_column: str = "ids", skip_special: bool = False
    ) -> DataFrame:
        """Decode token ids into a ``decoded`` column without a shuffle. Select only the columns you need beforehand.

        A null array is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        spark = df.sparkSession
        skip_ids = self.vocabulary.special_ids if skip_special else ()
        vocab_rows = (
            (token_id, piece)
            for token_id, piece in enumerate(self.vocabulary.tokens)
            if token_id not in skip_ids
        )
        vocab_df = create_local_table(spark, vocab_rows, "id bigint, piece binary")
        ids = F.col(ids_column)
        positions = range(_IDS_PER_RUN)
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(ids) - 1, F.lit(0)), F.lit(_IDS_PER_RUN)
        )
        chunks = F.transform(
            starts,
            lambda start: F.array(*(F.get(ids, start + pos) for pos in positions)),
        )
        # Broadcast joins keep a row's chunks contiguous and ordered, so only the first chunk needs the original row.
        chunks_df = df.select(
            F.inline(F.arrays_zip(chunks, F.array(F.struct("*")))).alias("run", "row")
        )
        for pos in positions:
            lookup_df = F.broadcast(vocab_df.toDF("id", f"piece{pos}"))
            chunks_df = chunks_df.join(
                lookup_df, F.expr(f"run[{pos}] = id"), "left"
            ).drop("id")
        chunk_bytes = F.concat(
            *(F.coalesce(f"piece{pos}", F.lit(b"")) for pos in positions)
        )
        chunks_df = chunks_df.select("row", chunk_bytes.alias("piece"))
        limit_arrow_batch_size(spark)
        text_col = unique_column_name(df, "text")
        schema = chunks_df.select("row", F.lit("").alias("text")).schema
        decoded_df = chunks_df.mapInArrow(_concatenate, schema).toDF("row", text_col)
        return (
            decoded_df.select("row.*", text_col)
            .withColumn("decoded", F.col(text_col))
            .drop(text_col)
        )


def _collect_rare_word_ids(occurrences_df: DataFrame, words_df: DataFrame) -> DataFrame:
    """Collect the rare words' token ids per document ``key``, ordered by position. Duplicate rows yield a single list."""
    joined_df = occurrences_df.join(disable_broadcast(words_df), "word")
    return joined_df.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("place", "ids")))["ids"].alias("ids")
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into words. Return the flattened words and each text's offset into them."""
    data, text_offsets = flatten_bytes(texts)
    is_boundary = find_word_ends(data)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return split_bytes(data, boundaries, pa.string()), np.searchsorted(
        boundaries, text_offsets
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word counts across batches, so each task shuffles only a few rows for a frequent word."""
    counts = empty_batch = pa.record_batch(
        {"word": pa.array([], pa.string()), "uses": pa.array([], pa.int64())}
    )
    for batch in batches:
        encoded = pa.concat_arrays(
            [counts["word"], _words(batch["text"])[0]]
        ).dictionary_encode()
        frequencies = np.bincount(
            encoded.indices.to_numpy()[len(counts) :], minlength=len(encoded.dictionary)
        )
        frequencies[: len(counts)] += counts["uses"].to_numpy()
        counts = pa.record_batch({"word": encoded.dictionary, "uses": frequencies})
        if counts.nbytes > _COUNTED_BYTES:
            yield counts
            counts = empty_batch
    yield counts
    pa.default_memory_pool().release_unused()


def _index_words(common_words: pa.Array, texts: pa.Array) -> pa.StructArray:
    """Return each text's varbyte-encoded word indices, padded to whole control bytes, and its rare words in order."""
    words, word_offsets = _words(texts)
    counts = np.diff(word_offsets)
    indices = (
        pc.index_in(words, common_words)
        .fill_null(_RARE_WORD - _FIRST_COMMON)
        .to_numpy()
        + _FIRST_COMMON
    )
    rare_positions = np.flatnonzero(indices == _RARE_WORD)
    padding = -counts % 4
    padded = np.insert(indices, np.repeat(word_offsets[1:], padding), _NO_WORD)
    offsets = lengths_to_offsets(counts + padding)
    control, data = varbyte.encode(padded)
    byte_widths = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24)) + 1
    arrays = [
        split_bytes(control, offsets // 4),
        split_bytes(data, lengths_to_offsets(byte_widths)[offsets]),
        pa.ListArray.from_arrays(
            np.searchsorted(rare_positions, word_offsets), words.take(rare_positions)
        ),
    ]
    return pa.StructArray.from_arrays(arrays, ["control", "data", "rare_words"])


def _assemble_token_ids(
    common_ids: pa.ListArray, control: pa.Array, data: pa.Array, rare_ids: pa.ListArray
) -> pa.ListArray:
    """Expand each document's encoded word indices into its sequence of token ids."""
    control_bytes, control_offsets = flatten_bytes(control)
    indices = varbyte.decode(
        control_bytes, flatten_bytes(data)[0], 4 * len(control_bytes)
    )
    flat_rare_ids = rare_ids.flatten().cast(common_ids.type)
    indices[indices == _RARE_WORD] = (
        _FIRST_COMMON + len(common_ids) + np.arange(len(flat_rare_ids))
    )
    ids = pa.concat_arrays(
        [pa.array([[]] * _FIRST_COMMON, common_ids.type), common_ids, flat_rare_ids]
    ).take(indices)
    return pa.ListArray.from_arrays(ids.offsets.take(4 * control_offsets), ids.values)


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    return split_bytes(
        ids.values.to_numpy().astype("<i4", copy=False), 4 * ids.offsets.to_numpy()
    )


def _concatenate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate pieces into texts. Each non-null ``row`` starts a new text, which may span multiple batches."""

    def build_batch(rows: pa.Array, texts: list[bytearray]) -> pa.RecordBatch:
        decoded = pa.array(
            [text.decode(errors="replace") for text in texts], pa.string()
        )
        return pa.record_batch({"row": rows, "text": decoded})

    pending_rows, texts = [], [bytearray()]
    for batch in batches:
        data, offsets = flatten_bytes(batch["piece"])
        row_starts = pc.indices_nonzero(batch["row"].is_valid()).to_numpy()
        continuation, *new_texts = np.split(data, offsets[row_starts])
        texts[-1] += continuation.data
        if new_texts:
            texts = [*texts[: len(pending_rows)], *map(bytearray, new_texts)]
            all_rows = pa.concat_arrays([*pending_rows, batch["row"].take(row_starts)])
            yield build_batch(all_rows[:-1], texts[:-1])
            pending_rows, texts = [all_rows[-1:]], texts[-1:]
    if pending_rows:
        yield build_batch(pending_rows[0], texts)
