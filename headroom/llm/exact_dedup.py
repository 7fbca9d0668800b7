"""Exact text deduplication in stages: compare lengths, then prefix hashes, then SHA-256 digests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom.llm.frames import document_key, filter_documents_by_key, skew_aware_join
from headroom.llm.text import null_to_empty
from headroom.sources.storage import materialize

# The Bloom filter sets three bits of one 64-bit word per key. Its bit array is capped at 32 MB.
_KEYS_PER_WORD = 4
_MAX_FILTER_WORDS = 1 << 22


def mark_exact_duplicates(
    docs_df: DataFrame,
    *,
    prefix_bytes: int = 64,
    with_sha256: bool = False,
    carry: Mapping[str, Column] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept``, ``fully_hashed`` and the columns in ``carry``.

    Among identical texts, the row with the largest id is kept; null ids sort first. Exactly one row per group is
    ``kept``, even if that row is duplicated. Texts are compared in full without normalisation, except that null is
    treated as empty. Empty input produces empty output, and other columns are ignored regardless of their names.

    The first pass computes only each text's length and a hash of its first ``prefix_bytes``. It rules out texts with a
    unique length, then those with a unique prefix. The second pass hashes the full text of the remaining candidates
    within their partitions and flags them as ``fully_hashed``. No text is shuffled.

    ``with_sha256`` adds ``text_sha256`` in lowercase hex for every row. Candidates reuse their digest; all other texts
    are hashed only to populate this column.
    """
    carry = carry or {}
    content = null_to_empty(text_column).cast("binary")
    fingerprinted_df = docs_df.select(
        F.col(id_column).alias("id"),
        content.alias("content"),
        F.octet_length(null_to_empty(text_column)).alias("length"),
        F.xxhash64(F.substring(content, 1, prefix_bytes)).alias("prefix"),
        *(column.alias(f"carried_{name}") for name, column in carry.items()),
    )
    blocking_keys_df = materialize(fingerprinted_df.select("length", "prefix"))
    same_length_df = (
        _mark_duplicate_candidates(blocking_keys_df, blocking_keys_df, ["length"])
        .filter("survives")
        .drop("survives")
    )
    flagged_df = _mark_duplicate_candidates(
        fingerprinted_df, same_length_df, ["length", "prefix"]
    )
    digest = F.when(
        F.col("survives") | F.lit(with_sha256), F.unhex(F.sha2("content", 256))
    )
    hashed_df = flagged_df.withColumns(
        {"digest": digest, "row": F.monotonically_increasing_id()}
    )
    digests_df = materialize(hashed_df.drop("content", "length", "prefix"))

    candidates_df = digests_df.filter("survives")
    groups_df = candidates_df.groupBy("digest").agg(
        F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("copies")
    )
    joined_df = skew_aware_join(
        candidates_df, materialize(groups_df.filter("copies > 1")), "digest", "row"
    )
    canonical_row = F.coalesce("keep", F.struct("id", "row"))
    return joined_df.unionByName(
        digests_df.filter("NOT survives"), allowMissingColumns=True
    ).select(
        F.col("id").alias(id_column),
        canonical_row["id"].alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        (canonical_row["row"] == F.col("row")).alias("kept"),
        *([F.lower(F.hex("digest")).alias("text_sha256")] if with_sha256 else []),
        *(F.col(f"carried_{name}").alias(name) for name in carry),
        F.col("survives").alias("fully_hashed"),
    )


def drop_exact_duplicates(
    docs_df: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` marks as ``kept``, with all their original columns."""
    key = document_key(id_column, text_column)
    marked_df = mark_exact_duplicates(
        docs_df, carry={"document": key}, id_column=id_column, text_column=text_column
    )
    return filter_documents_by_key(
        docs_df, marked_df.filter("kept").select("document"), key
    )


def _mark_duplicate_candidates(
    rows: DataFrame, reference_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add ``survives``: true for all rows whose key is duplicated in ``reference_df``, plus some false positives.

    Duplicate keys are broadcast as a size-capped Bloom filter. The false positive rate is about 1% and rises as the
    filter saturates. A false positive only costs an extra check in the next stage.
    """
    key_hash = F.xxhash64(*key_cols)
    duplicate_keys_df = materialize(
        reference_df.groupBy(*key_cols).count().filter("count > 1").select(*key_cols)
    )
    word_count = min(duplicate_keys_df.count() // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
    word_index = F.pmod(F.shiftrightunsigned(key_hash, 18), F.lit(word_count))
    bit_positions = (
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12)
    )
    bit_mask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            for position in bit_positions
        ),
    )
    bloom_df = duplicate_keys_df.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    joined_df = rows.join(F.broadcast(bloom_df), word_index == F.col("word"), "left")
    return joined_df.withColumn(
        "survives", F.col("bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    ).drop("word", "bits")
