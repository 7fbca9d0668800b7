"""Utilities for streaming Parquet directories into stored tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headroom.session import get_task_count
from headroom.sources.storage import (
    get_file_fingerprint,
    is_file,
    create_local_table,
    scratch_scope,
)
from headroom.sources.versioned import UpsertTable, VersionedLog

_SPLIT_FILES_PER_BATCH = 4
_MAX_FILES_PER_BATCH = 10_000
# Late data is always accepted, so state is never evicted and must be stored on disk rather than on the heap.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A high-cardinality aggregation holds a task's entire input in memory, at about 15x its Parquet size.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}
# A query copies the session config when it starts, so queries must not start concurrently.
_settings_lock = Lock()


@dataclass(frozen=True)
class LiveTable:
    """A target table, its change stream, and the function that applies each micro-batch.

    ``apply_batch`` writes versions keyed by batch ID that depend only on earlier versions. Spark replays an incomplete
    batch with the same ID, so a restart neither loses nor duplicates rows. If the changes come from an ``upstream``
    table, that table must also be started.
    """

    table: UpsertTable | VersionedLog
    changes: DataFrame
    apply_batch: Callable[[DataFrame, int], None]
    upstream: LiveTable | None = None

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the streaming query with the given trigger, e.g. ``processingTime="1 minute"``."""
        spark = self.table.spark

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(spark):
                self.apply_batch(batch_df, batch_id)

        writer = (
            self.changes.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        settings = {
            **_ROCKSDB_SETTINGS,
            **_SMALL_SPLIT_SETTINGS,
            "spark.sql.shuffle.partitions": str(get_task_count(spark)),
        }
        with _settings_lock, _temporary_defaults(spark, settings):
            return writer.option(
                "checkpointLocation", f"{self.table.path}_checkpoint"
            ).start()

    def catch_up(self) -> DataFrame:
        """Process all available files, stop the query, and return the current table."""
        for live_table in filter(None, (self.upstream, self)):
            live_table.start(availableNow=True).awaitTermination()
        return self.table.current()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, landing_path: str, batches: int = 3
) -> DataFrame:
    """Stream a Parquet table, processing existing files oldest first in about ``batches`` micro-batches.

    A directory is streamed in place, so files added later are also picked up. A file cannot span micro-batches, so a
    table that starts as a single file is split once into ``landing_path``, preserving row order. If that file later
    changes, new rows cannot be distinguished from old ones and a ``RuntimeError`` is raised.
    """
    files = _list_input_files(spark, path, schema)
    origin_log = VersionedLog(
        spark, f"{landing_path}_origin", "file string, stamp string"
    )
    if not origin_log.versions():
        origin_rows = (
            [(files[0], get_file_fingerprint(spark, files[0]))]
            if len(files) == 1
            else []
        )
        if origin_rows:
            source_df = (
                spark.read.schema(schema).parquet(path).filter(_is_from_file(files[0]))
            )
            rows_per_file = math.ceil(
                source_df.count() / (batches * _SPLIT_FILES_PER_BATCH)
            )
            source_df.write.mode("overwrite").option(
                "maxRecordsPerFile", rows_per_file
            ).parquet(landing_path)
        origin_log.write(0, create_local_table(spark, origin_rows, origin_log.schema))

    def read_stream(directory: str) -> DataFrame:
        files_per_batch = math.ceil(
            len(_list_input_files(spark, directory, schema)) / batches
        )
        reader = spark.readStream.option(
            "maxFilesPerTrigger",
            min(files_per_batch, _MAX_FILES_PER_BATCH) or _MAX_FILES_PER_BATCH,
        )
        return reader.schema(schema).parquet(directory)

    origin = origin_log.read().first()
    if origin is None:
        return read_stream(path)
    if get_file_fingerprint(spark, origin.file) != origin.stamp:
        raise RuntimeError(
            f"{origin.file} has changed since it was read; deliver new rows as new files in a folder"
        )
    if is_file(spark, path):
        return read_stream(landing_path)
    return read_stream(landing_path).union(
        read_stream(path).filter(~_is_from_file(origin.file))
    )


def _list_input_files(spark: SparkSession, path: str, schema: str) -> Sequence[str]:
    """List a table's input files. The array stays in the JVM, so counting it copies no paths to Python."""
    return spark.read.schema(schema).parquet(path)._jdf.inputFiles()


def _is_from_file(uri: str) -> Column:
    """Return a predicate for rows read from the given file, matched by file name within the table's directory."""
    return F.col("_metadata.file_path").endswith(f"/{uri.rpartition('/')[2]}")


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
