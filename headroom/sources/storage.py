"""I/O on any Hadoop-compatible file system: the output data lake, and scratch tables that truncate lineage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from headroom.config import BoundingBox
from headroom.session import get_task_count
from headroom.sources.areas import (
    AREA_PARTITION_COLS,
    POINTS_PER_AREA,
    build_area_writer,
    filter_by_ranges,
)
from headroom.sources.months import (
    MONTH_PARTITION_COLS,
    build_partition_filter,
    build_monthly_writer,
)

# Write a _SUCCESS marker when a write completes, even if the cluster has disabled it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Quotes are doubled per RFC 4180. Surrounding whitespace is preserved because it may be why a row was rejected.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_COORDINATE_COLS = ("longitude", "latitude")
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


@dataclass(frozen=True)
class Lake:
    """A directory of named tables, such as ``silver/transactions``. Writes overwrite the existing table."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return exists(self.spark, self.path(f"{name}.parquet"))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(f"{name}.parquet")).drop(
            *MONTH_PARTITION_COLS, *AREA_PARTITION_COLS
        )

    def read_area(self, name: str, bbox: BoundingBox) -> DataFrame:
        """Read the points inside a bounding box, pruning partitions if the table is partitioned by area."""
        df = self.spark.read.parquet(self.path(f"{name}.parquet"))
        return filter_by_ranges(
            df, _COORDINATE_COLS, [(bbox.west, bbox.east), (bbox.south, bbox.north)]
        )

    def read_months(self, name: str, months: Iterable[tuple[int, int]]) -> DataFrame:
        """Read the rows for the given (year, month) pairs, pruning partitions if the table is partitioned by month."""
        months_df = create_local_table(self.spark, months, "yr int, mon int")
        df = self.spark.read.parquet(self.path(f"{name}.parquet"))
        if set(MONTH_PARTITION_COLS) <= set(df.columns):
            df = df.where(build_partition_filter(months_df)).drop(*MONTH_PARTITION_COLS)
        return df.join(months_df, months_df.columns, "left_semi").select(df.columns)

    def write(self, name: str, table: DataFrame) -> DataFrame:
        """Write a table as Parquet and read it back."""
        return write_parquet(table, self.path(f"{name}.parquet"))

    def write_by_month(self, name: str, table: DataFrame) -> DataFrame:
        """Like ``write``, but partitioned by sales month. An empty table is written as one schema-only file."""
        if table.isEmpty():
            return self.write(name, table)
        build_monthly_writer(table).mode("overwrite").parquet(
            self.path(f"{name}.parquet")
        )
        return self.read(name)

    def write_by_area(
        self, name: str, table: DataFrame, points_per_area: int = POINTS_PER_AREA
    ) -> DataFrame:
        """Like ``write``, for a materialized table of points. Large tables are partitioned by grid cell."""
        build_area_writer(table, _COORDINATE_COLS, points_per_area).mode(
            "overwrite"
        ).parquet(self.path(f"{name}.parquet"))
        return self.read(name)

    def csv_path(self, name: str) -> str:
        return self.path(f"{name}.csv")

    def write_csv(self, name: str, table: DataFrame) -> None:
        """Write a table as a directory of CSV files with headers."""
        table.write.mode("overwrite").options(**_CSV_OPTIONS).csv(self.csv_path(name))


def write_parquet(table: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV files with headers, failing on malformed rows.

    The schema is applied by position. Without one, all columns are read as strings.
    """
    return spark.read.options(**_CSV_OPTIONS, mode="FAILFAST").csv(path, schema=schema)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few rows of settings or totals, so that the optimizer knows its exact size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema=to_arrow_schema(struct)), struct
    )


def materialize(table: DataFrame) -> DataFrame:
    """Compute a table once, write it as Parquet to the shared checkpoint directory and read it back.

    The copy survives executor loss, allows column pruning downstream, and gives the optimizer accurate size statistics
    for choosing broadcast joins.
    """
    return write_parquet(table, new_scratch_path(table.sparkSession))


def materialize_bucketed(table: DataFrame, key: str) -> DataFrame:
    """Like ``materialize``, with one bucket per task, so joins, windows and aggregations on ``key`` avoid a shuffle.

    The input should already be partitioned the same way, e.g. by being derived from another bucketed table. Otherwise
    every task writes a file for every bucket.
    """
    spark = table.sparkSession
    name = f"headroom_{uuid.uuid4().hex}"
    table.write.bucketBy(get_task_count(spark), key).saveAsTable(
        name, format="parquet", path=new_scratch_path(spark)
    )
    # Bucket metadata requires a catalog entry. It can be dropped once the table is resolved; the data files remain.
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def materialize_by_area(
    points: DataFrame, axes: Sequence[str], points_per_area: int = POINTS_PER_AREA
) -> DataFrame:
    """Like ``materialize``, partitioned so ``areas.filter_to_nearby_areas`` and ``areas.filter_by_ranges`` can prune."""
    path = new_scratch_path(points.sparkSession)
    build_area_writer(points, axes, points_per_area).parquet(path)
    return points.sparkSession.read.parquet(path)


def counting(
    store: Callable[[DataFrame], DataFrame], table: DataFrame, *totals: Column
) -> tuple[DataFrame, list[int]]:
    """Write a table with ``store`` and collect ``totals`` as observed metrics of that write (0 for an empty table)."""
    observation = Observation()
    stored = store(
        table.observe(
            observation, *(total.alias(f"total{i}") for i, total in enumerate(totals))
        )
    )
    # The optimizer may eliminate an empty relation along with its observation.
    metrics = observation.get if observation._jo.getRow().length() else {}
    return stored, [metrics.get(f"total{i}") or 0 for i in range(len(totals))]


def estimate_input_bytes(table: DataFrame) -> int:
    """Sum the optimizer's size estimates for a table's leaf relations. Unknown sizes count as very large."""
    leaves = table._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path on storage shared by all executors."""
    return f"{_scope_folder.get() or _get_scratch_root(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write this context's scratch tables to a new directory and delete it on exit, so long runs don't leak storage."""
    scratch_dir = new_scratch_path(spark)
    token = _scope_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query in this context ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the RDD checkpoint directory if missing, as when ``spark.checkpoint.dir`` is set after context startup."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_get_scratch_root(spark))


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the path, modification time and size of a table's files without opening them."""
    return spark.read.load(path, format="binaryFile", recursiveFileLookup=True).drop(
        "content"
    )


def get_file_fingerprint(spark: SparkSession, uri: str) -> str | None:
    """Return the size and modification time for a file URI as listed by Spark, or None if the file is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    if not file_system.exists(hadoop_path):
        return None
    status = file_system.getFileStatus(hadoop_path)
    return f"{status.getLen()} bytes at {status.getModificationTime()}"


def glob(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


@cache
def _get_scratch_root(spark: SparkSession) -> str:
    """Return this session's scratch directory under the checkpoint directory. It is deleted on application exit."""
    root = f"{_get_checkpoint_dir(spark)}/headroom-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, root)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return root


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="headroom-"))
    return sc.getCheckpointDir()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
