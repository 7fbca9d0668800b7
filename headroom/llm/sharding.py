"""Split documents into contiguous, byte-balanced shards using global prefix sums of their sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom.llm.frames import unique_column_name
from headroom.llm.ranges import KeyRanges, binary_search_floor, long_array
from headroom.llm.text import null_to_empty
from headroom.session import get_task_count
from headroom.sources.storage import materialize

# Capped because the query plan embeds two numbers per shard.
MAX_SHARDS = 1_000_000


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    copies_together: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus a separator), ``byte_offset``, ``shard`` and ``slot`` (zero-based per shard).

    Documents are ordered by id, nulls first. The total byte range is split into ``num_shards`` equal intervals, and
    each document is assigned to the one containing its midpoint. A shard deviates from the target size by at most the
    largest document's size. Shards are empty only if a document exceeds the target size or there are too few documents.

    With ``copies_together``, documents are ordered by text hash instead, a deterministic pseudorandom order that keeps
    duplicates adjacent. Each duplicate group is assigned as a unit by its midpoint and counts as one document in the
    bound above. A group is split only if it exceeds the target size on its own.

    Null and empty texts have size 1, and a text is never split, regardless of length. Duplicate rows get distinct
    slots. Empty input returns no rows. The four output columns overwrite existing columns of the same name. Full rows
    are shuffled once.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"shards must be between 1 and {MAX_SHARDS}")
    text = null_to_empty(text_column)
    content_fields = [F.xxhash64(text).alias("text_hash"), F.col("size")]
    id_field = F.col(id_column).alias("id")
    key_fields = (
        [*content_fields, id_field] if copies_together else [id_field, *content_fields]
    )
    key = F.struct(*key_fields)
    weights = {"byte_offset": F.col("size"), "slot": F.lit(1)}

    sized_df = docs.withColumn("size", F.octet_length(text).cast("bigint") + 1)
    row_id_column = unique_column_name(docs, "serial")
    keys_df = materialize(sized_df.select(key.alias("key"), "size"))
    if _has_hot_key(keys_df):
        # Salt the key with a row id to spread duplicate rows across tasks. Materialize it so it is stable across passes.
        sized_df = materialize(
            sized_df.withColumn(row_id_column, F.monotonically_increasing_id())
        )
        key = F.struct(*key_fields, row_id_column)
        keys_df = materialize(sized_df.select(key.alias("key"), "size"))
    ranges = KeyRanges.of(keys_df, F.col("key"), weights)
    offsets_df = ranges.with_prefix_sums(keys_df, F.col("key"), weights)
    shard_starts = _find_shard_starts(
        offsets_df, ranges.totals["byte_offset"], num_shards, copies_together
    )

    first_slots = long_array([slot for _, slot in shard_starts])
    start_index = binary_search_floor(first_slots, len(shard_starts), F.col("slot"))
    shard = long_array([shard for shard, _ in shard_starts])[start_index].cast("int")
    indexed_df = ranges.with_prefix_sums(sized_df, key, weights).drop(row_id_column)
    return indexed_df.withColumns(
        {"shard": shard, "slot": F.col("slot") - first_slots[start_index]}
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _has_hot_key(keys_df: DataFrame) -> bool:
    max_key_count, num_rows = (
        keys_df.groupBy("key").count().agg(F.max("count"), F.sum("count")).first()
    )
    return bool(num_rows) and max_key_count > max(
        1, num_rows / get_task_count(keys_df.sparkSession)
    )


def _find_shard_starts(
    offsets_df: DataFrame, total_bytes: int, num_shards: int, copies_together: bool
) -> list[tuple[int, int]]:
    """Return each non-empty shard with the global index of its first document."""

    def get_midpoint_shard(start_column: str, size_column: str) -> Column:
        return F.expr(
            f"(2 * CAST({start_column} AS DECIMAL(20)) + {size_column}) * {num_shards} DIV {2 * max(total_bytes, 1)}"
        )

    shard = get_midpoint_shard("byte_offset", "size")
    if copies_together:
        offsets_df = materialize(
            offsets_df.select("key.text_hash", "size", "byte_offset", "slot")
        )
        groups_df = offsets_df.groupBy("text_hash", "size").agg(
            F.min("byte_offset").alias("start"),
            F.sum("size").alias("bytes"),
            (F.min(shard) < F.max(shard)).alias("cut"),
        )
        # At most one group spans each shard boundary, so the overrides are small enough to broadcast.
        boundary_groups_df = groups_df.filter(
            F.col("cut") & (F.col("bytes") <= total_bytes // num_shards)
        )
        overrides_df = boundary_groups_df.select(
            "text_hash",
            "size",
            get_midpoint_shard("start", "bytes").alias("group_shard"),
        )
        offsets_df = offsets_df.join(
            F.broadcast(overrides_df), ["text_hash", "size"], "left"
        )
        shard = F.coalesce("group_shard", shard)
    return sorted(offsets_df.groupBy(shard).agg(F.min("slot")).collect())
