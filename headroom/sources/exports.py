"""Read CSV exports as numbered lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headroom.operators.ranking import with_running_total
from headroom.sources.storage import materialize


def read_export_lines(
    spark: SparkSession, input_dir: str, dataset: str | None = None
) -> DataFrame:
    """Recursively read ``*.csv`` files as ``row_id, dataset, file_name, line_no, line_text``.

    ``file_name`` has the form ``<parent directory>/<file>``, and ``dataset`` defaults to the parent directory's name.
    Large files are still read in parallel: a line's number is its position within its input split plus the line count
    of the file's earlier splits.
    """
    raw_lines = spark.read.text(
        input_dir, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    lines = materialize(
        raw_lines.selectExpr(
            "value AS line_text",
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS position",
        )
    )
    split_key = ["path", "split_start"]
    sizes = lines.groupBy(*split_key).agg(
        F.max("position").alias("last_position"), F.count("*").alias("split_lines")
    )
    split_offsets = with_running_total(
        sizes, "last_row_id", F.col("split_lines"), split_key
    ).withColumns(
        {
            "last_line_no": F.sum("split_lines").over(
                Window.partitionBy("path").orderBy("split_start")
            ),
            "file_name": F.expr(
                "url_decode(replace(substring_index(path, '/', -2), '+', '%2B'))"
            ),
        }
    )
    return lines.join(split_offsets, split_key).select(
        F.expr("last_row_id - (last_position - position) AS row_id"),
        (F.lit(dataset) if dataset else F.substring_index("file_name", "/", 1)).alias(
            "dataset"
        ),
        "file_name",
        F.expr("int(last_line_no - (last_position - position)) AS line_no"),
        "line_text",
    )
