"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.session import get_broadcast_threshold, get_task_count
from headroom.sources.storage import (
    estimate_input_bytes,
    create_local_table,
    new_scratch_path,
    scratch_scope,
    write_parquet,
)

# Hot keys are salted into buckets a quarter the size of an average task. Bucket counts are estimated from a sample.
_BUCKETS_PER_TASK = 4
_SAMPLES_PER_BUCKET = 25


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def document_key(id_column: str, text_column: str) -> Column:
    """Build a null-safe join key that identifies a document even if ids are null or duplicated."""
    # Keep the hash nullable so the key's type matches its materialized copy. Otherwise joins add a cast and a shuffle.
    text_hash = F.when(F.isnotnull(text_column), F.xxhash64(text_column))
    return F.struct(F.col(id_column).alias("id"), text_hash.alias("text_hash"))


def filter_documents_by_key(
    docs: DataFrame, keys_df: DataFrame, key: Column
) -> DataFrame:
    """Return one row of ``docs`` per key in ``keys_df`` (a single column of distinct keys), using one shuffle."""
    key_column = unique_column_name(docs, "key")
    return (
        docs.withColumn(key_column, key)
        .dropDuplicates([key_column])
        .join(disable_broadcast(keys_df.toDF(key_column)), key_column)
        .drop(key_column)
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the corpus and may be far larger in memory than on disk."""
    return df.hint("merge")


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and clean up its intermediate scratch tables."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return write_parquet(compute(), path)


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a materialized lookup table with unique keys, spreading hot keys across tasks.

    The lookup table is broadcast if it fits the session's broadcast threshold. Otherwise hot keys are salted with the
    hash of ``spread_by``, and their lookup rows are replicated for each salt bucket.
    """
    spark = df.sparkSession
    if estimate_input_bytes(lookup_df) <= get_broadcast_threshold(spark):
        return df.join(F.broadcast(lookup_df), key, how)
    hot_keys = _find_hot_keys(df, key)
    if not hot_keys:
        return df.join(lookup_df, key, how)
    hash_column, buckets_column, salt_column = (
        unique_column_name(df, base_name)
        for base_name in ("key_hash", "shares", "salt")
    )
    hot_keys_df = F.broadcast(
        create_local_table(
            spark, hot_keys, f"{hash_column} bigint, {buckets_column} bigint"
        )
    )
    num_buckets = F.coalesce(buckets_column, F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(hot_keys_df, F.xxhash64(key) == F.col(hash_column), "left")
            .withColumn(salt_column, salt)
            .drop(hash_column, buckets_column)
        )

    salted_df = add_salt(df, F.pmod(F.xxhash64(spread_by), num_buckets))
    replicated_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [key, salt_column], how).drop(salt_column)


def has_hot_key(df: DataFrame, key: str) -> bool:
    """Return whether any key is frequent enough for ``skew_aware_join`` to salt it."""
    return bool(_find_hot_keys(df, key))


def _find_hot_keys(df: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return the hash and bucket count of each key that needs multiple salt buckets (at most about two keys per task).

    Keys are sampled at random. This only affects the query plan: the join result is the same for any list of keys.
    """
    sample_size = (
        get_task_count(df.sparkSession) * _BUCKETS_PER_TASK * _SAMPLES_PER_BUCKET
    )
    sample_df = df.select(F.xxhash64(key).alias("code")).sample(
        sample_size / max(df.count(), sample_size), seed=0
    )
    bucket_counts = sample_df.groupBy("code").agg(
        F.floor(F.count("*") / _SAMPLES_PER_BUCKET).alias("shares")
    )
    return bucket_counts.filter("shares > 1").collect()
