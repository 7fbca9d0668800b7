"""Read and write a tokenized corpus as compact binary files that a training loop can load with only NumPy.

Token ids are replaced by their corpus-wide frequency rank, most frequent first, so most fit in one byte. The output
directory contains ``ranks/``, a Parquet table of ``rank``, ``token_id`` and ``count``, and ``blocks/``, whose files
list the documents by ascending id when read in filename order. Each file is a sequence of little-endian blocks:

    header      "HTK1", global token offset (u64), counts of documents, null ids, tokens and data bytes (u32 each)
    ids         i64 per document; null ids come first and are stored as 0
    lengths     u32 per document
    control     one byte per four tokens (see ``varbyte``)
    data        the encoded ranks
    line feed
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from headroom.llm import varbyte
from headroom.llm.batches import (
    map_slices,
    lengths_to_offsets,
    sanitize_utf8,
    split_bytes,
)
from headroom.llm.ranges import KeyRanges
from headroom.llm.tokenizing import broadcast_cached_encoder

_MAGIC = b"HTK1"
_HEADER = "<4sQIIII"
_HEADER_SIZE = struct.calcsize(_HEADER)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    *,
    block_tokens: int = 1 << 20,
    blocks_per_file: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write the result to the new directory ``path``.

    Document ids are integers, sorted nulls first. Rows with duplicate ids are all written in a deterministic order,
    and a hot id is spread across tasks. A null or empty text produces only ``end_id``, and a document longer than
    ``block_tokens`` gets an oversized block. No other special tokens are added, though the tokenizer recognizes any
    that appear literally in the text. Empty input produces a directory with no blocks. Other columns are ignored,
    regardless of their names.

    Texts are tokenized once, and the token ids are shuffled rather than the text. Files are committed by Spark's
    built-in writer, so any storage backend works and task retries do not duplicate output.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    vocabulary_size = max(Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    if not 0 <= end_id <= vocabulary_size:
        raise ValueError("end_id must be in the vocabulary, or the first id after it")
    id_limit = vocabulary_size + 1
    token_dtype = np.dtype("<u2" if id_limit <= 1 << 16 else "<u4")
    texts_df = docs.select(
        F.col(id_column).cast("bigint").alias("id"),
        sanitize_utf8(text_column).alias("text"),
    )
    sorted_rdd = _tokenize_and_sort(texts_df, tokenizer_json, end_id, token_dtype)

    def count_tokens(
        partition_id: int, rows: Iterable
    ) -> Iterator[tuple[np.ndarray, dict[int, int]]]:
        counts = np.zeros(id_limit, np.int64)
        for _, _, tokens in _iter_blocks(rows, token_dtype, block_tokens):
            counts += np.bincount(tokens, minlength=id_limit)
        yield counts, {partition_id: int(counts.sum())}

    def merge_counts(left: tuple, right: tuple) -> tuple[np.ndarray, dict[int, int]]:
        return left[0] + right[0], left[1] | right[1]

    zero_value = (np.zeros(id_limit, np.int64), {})
    counts, partition_totals = sorted_rdd.mapPartitionsWithIndex(
        count_tokens
    ).treeAggregate(zero_value, merge_counts, merge_counts)
    rank_to_id = np.argsort(-counts, kind="stable")
    partition_offsets = lengths_to_offsets(
        [partition_totals[partition_id] for partition_id in sorted(partition_totals)]
    )
    lookups_broadcast = spark.sparkContext.broadcast(
        (np.argsort(rank_to_id).astype("<u4"), partition_offsets)
    )

    def pack_partition(partition_id: int, rows: Iterable) -> Iterator[tuple[bytes]]:
        id_to_rank, partition_offsets = lookups_broadcast.value
        start = int(partition_offsets[partition_id])
        for doc_ids, lengths, tokens in _iter_blocks(rows, token_dtype, block_tokens):
            yield (_pack_block(start, doc_ids, lengths, id_to_rank[tokens]),)
            start += len(tokens)

    # The text writer outputs each value's bytes unchanged and appends the block's trailing line feed.
    blocks_df = spark.createDataFrame(
        sorted_rdd.mapPartitionsWithIndex(pack_partition),
        "block binary",
        verifySchema=False,
    )
    writer = blocks_df.select(F.col("block").cast("string")).write.option(
        "maxRecordsPerFile", blocks_per_file
    )
    writer.text(f"{path}/blocks", compression="none", lineSep="\n")
    rank_table = pa.table(
        {
            "rank": np.arange(id_limit),
            "token_id": rank_to_id,
            "count": counts[rank_to_id],
        }
    )
    spark.createDataFrame(rank_table).coalesce(1).write.parquet(f"{path}/ranks")


def read_token_files(
    spark: SparkSession, path: str, *, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and original token ``ids``.

    ``ids`` is an array, or little-endian uint32 bytes if ``packed`` is set. A corrupt file raises an error.
    """
    rank_table = spark.read.parquet(f"{path}/ranks").toArrow().sort_by("rank")
    rank_to_id = spark.sparkContext.broadcast(
        rank_table["token_id"].to_numpy().astype("<i4")
    )

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (content for batch in batches for content in batch["content"]):
            for start, doc_ids, lengths, ranks in read_blocks(content.as_buffer()):
                tokens = rank_to_id.value[ranks]
                offsets = lengths_to_offsets(lengths)
                token_ids = (
                    split_bytes(tokens, 4 * offsets)
                    if packed
                    else pa.ListArray.from_arrays(offsets, tokens)
                )
                columns = [doc_ids, start + offsets[:-1], np.diff(offsets), token_ids]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return (
        spark.read.format("binaryFile")
        .load(f"{path}/blocks")
        .select("content")
        .mapInArrow(unpack_batches, schema)
    )


def read_blocks(
    content: bytes | pa.Buffer,
) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """Yield the global token offset, document ids, document lengths and token ranks of each block in a file."""
    remaining = np.frombuffer(content, np.uint8)
    while len(remaining):
        if len(remaining) < _HEADER_SIZE or remaining[:4].tobytes() != _MAGIC:
            raise ValueError("Not a block of a token file")
        _, start, num_docs, num_null_ids, num_tokens, data_size = struct.unpack_from(
            _HEADER, remaining
        )
        section_sizes = [
            _HEADER_SIZE,
            8 * num_docs,
            4 * num_docs,
            (num_tokens + 3) // 4,
            data_size,
            1,
        ]
        _, id_bytes, lengths, control, data, terminator, remaining = np.split(
            remaining, np.cumsum(section_sizes)
        )
        if terminator.tobytes() != b"\n" or lengths.view("<u4").sum() != num_tokens:
            raise ValueError("A block of a token file is damaged or cut short")
        doc_ids = pa.array(
            id_bytes.view("<i8").copy(), mask=np.arange(num_docs) < num_null_ids
        )
        yield start, doc_ids, lengths.view("<u4"), varbyte.decode(
            control, data, num_tokens
        )


def _tokenize_and_sort(
    texts_df: DataFrame, tokenizer_json: str, end_id: int, token_dtype: np.dtype
) -> RDD:
    """Return sorted (document id, token bytes) rows. An RDD lets both passes reuse one shuffle without caching."""
    get_encoder = broadcast_cached_encoder(texts_df.sparkSession, tokenizer_json)

    def make_batch_encoder():
        encoder = get_encoder()

        def encode_batch(batch: pa.Array) -> pa.Array:
            token_ids = encoder.encode(batch)
            offsets = token_ids.offsets.to_numpy()
            tokens = np.insert(
                token_ids.values.to_numpy().astype(token_dtype), offsets[1:], end_id
            )
            return split_bytes(
                tokens, (offsets + np.arange(len(offsets))) * token_dtype.itemsize
            )

        return encode_batch

    # Salt each id with its token hash to spread hot ids across ranges. Any other hash is distributed just as
    # uniformly, so the range bounds can be computed from hashed row ids without reading the text column.
    key = F.struct("id", "spread")
    ranges = KeyRanges.of(
        texts_df.select(
            "id", F.xxhash64(F.monotonically_increasing_id()).alias("spread")
        ),
        key,
    )
    tokenized_df = texts_df.select(
        "id", map_slices(F.col("text"), make_batch_encoder, "binary").alias("tokens")
    )
    partitioned_df = tokenized_df.withColumn(
        "spread", F.xxhash64("tokens")
    ).repartitionById(ranges.count, ranges.index(key))
    return (
        partitioned_df.sortWithinPartitions("id", "spread", "tokens").drop("spread").rdd
    )


def _iter_blocks(
    rows: Iterable, token_dtype: np.dtype, block_tokens: int
) -> Iterator[tuple[list, list[int], np.ndarray]]:
    """Batch whole documents into blocks of about ``block_tokens`` tokens, yielding their ids, lengths and tokens."""
    doc_ids, lengths, tokens = [], [], bytearray()
    for doc_id, token_bytes in rows:
        doc_ids.append(doc_id)
        lengths.append(len(token_bytes) // token_dtype.itemsize)
        tokens += token_bytes
        if len(tokens) >= block_tokens * token_dtype.itemsize:
            yield doc_ids, lengths, np.frombuffer(tokens, token_dtype)
            doc_ids, lengths, tokens = [], [], bytearray()
    if doc_ids:
        yield doc_ids, lengths, np.frombuffer(tokens, token_dtype)


def _pack_block(
    start: int, doc_ids: list, lengths: list[int], ranks: np.ndarray
) -> bytes:
    control, data = varbyte.encode(ranks)
    header = struct.pack(
        _HEADER, _MAGIC, start, len(doc_ids), doc_ids.count(None), len(ranks), len(data)
    )
    return b"".join(
        [
            header,
            np.array([doc_id or 0 for doc_id in doc_ids], "<i8"),
            np.array(lengths, "<u4"),
            control,
            data,
        ]
    )
