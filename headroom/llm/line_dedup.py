"""Remove boilerplate lines that appear on many different sites.

Detection uses the distinct site count rather than raw frequency, since one site may repeat its own text many times.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headroom.llm.frames import (
    document_key,
    skew_aware_join,
    disable_broadcast,
    materialize_result,
    unique_column_name,
)
from headroom.llm.text import ASCII_SPACE, once
from headroom.sources.storage import materialize

# Estimates this many standard errors from the threshold are trusted; the error rate is below one in a billion.
_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    *,
    spare_copies: bool = False,
    sketch_bits: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites from every text, and add ``removed_lines``.

    Texts are split on line feeds, and lines are compared after trimming ASCII whitespace. Blank lines and all other
    content are preserved byte for byte and in order. ``removed_lines`` lists the zero-based numbers of removed lines.

    A widely syndicated article would also qualify as boilerplate. With ``spare_copies``, all texts that consist mostly
    of such lines count as one site. The article is then left for near-deduplication, while a banner that also appears
    alongside original content on enough sites is still removed everywhere.

    All rows are returned, including duplicates. A text containing only boilerplate becomes empty, and a null text stays
    null. All rows with a null site count as one site. Ids may be null or duplicated, and lines may have any length.
    Empty input returns no rows. Other columns are unchanged, except that an existing ``removed_lines`` is overwritten.
    """
    key_column = unique_column_name(docs, "key")
    line_numbers_column = unique_column_name(docs, "numbers")
    keyed_df = docs.withColumn(key_column, document_key(id_column, text_column))

    def filter_to_boilerplate(lines: DataFrame) -> DataFrame:
        lines = materialize(lines)
        boilerplate = materialize(find_boilerplate_lines(lines, min_sites, sketch_bits))
        return skew_aware_join(
            lines, boilerplate, "line", F.struct("document", "number"), "left_semi"
        )

    def find_line_numbers_to_remove() -> DataFrame:
        lines = _hash_lines(keyed_df, key_column, text_column, site_column)
        matched_lines = filter_to_boilerplate(
            _collapse_duplicate_sites(filter_to_boilerplate(lines))
            if spare_copies
            else lines.drop("share")
        )
        return matched_lines.groupBy(F.col("document").alias(key_column)).agg(
            F.sort_array(F.collect_set("number")).alias(line_numbers_column)
        )

    removals_df = disable_broadcast(
        materialize_result(docs.sparkSession, find_line_numbers_to_remove)
    )
    text = F.col(text_column)
    line_numbers = F.col(line_numbers_column)
    output_columns = {
        text_column: F.when(line_numbers.isNull(), text).otherwise(
            _remove_lines(text, line_numbers)
        ),
        "removed_lines": F.coalesce(line_numbers, F.array().cast("array<int>")),
    }
    return (
        keyed_df.join(removals_df, key_column, "left")
        .withColumns(output_columns)
        .drop(key_column, line_numbers_column)
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return the lines that appear on at least ``min_sites`` sites, given rows of ``line`` and ``site`` hashes.

    Distinct sites are estimated by merging per-task HyperLogLog sketches of up to ``2 ** sketch_bits`` registers, so
    even a line found on every page costs only one small row per task. Lines whose estimate is too close to the
    threshold are recounted exactly. These lines have few distinct sites, so the exact count is also cheap.
    """
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2")
    margin = 0.5 + min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    approx_counts = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("sites")
    )
    candidates_df = materialize(
        approx_counts.filter(F.col("sites") >= min_sites - margin)
    )
    is_confident = F.col("sites") > min_sites + margin
    borderline_lines = skew_aware_join(
        lines,
        candidates_df.filter(~is_confident),
        "line",
        F.struct(*lines.columns),
        "left_semi",
    )
    exact_counts = borderline_lines.groupBy("line").agg(
        F.count_distinct("site").alias("sites")
    )
    return (
        candidates_df.filter(is_confident)
        .union(exact_counts.filter(F.col("sites") >= min_sites))
        .select("line")
    )


def _hash_lines(
    docs: DataFrame, key_column: str, text_column: str, site_column: str
) -> DataFrame:
    lines = docs.select(
        F.col(key_column).alias("document"),
        F.xxhash64(site_column).alias("site"),
        F.octet_length(text_column).alias("text_bytes"),
        F.posexplode(F.split(text_column, "\n")).alias("number", "line"),
    )
    trimmed_line = F.btrim("line", F.lit(ASCII_SPACE))
    byte_fraction = (F.octet_length("line") / F.col("text_bytes")).cast("float")
    return (
        lines.filter(trimmed_line != "")
        .withColumns({"line": F.unhex(F.md5(trimmed_line)), "share": byte_fraction})
        .drop("text_bytes")
    )


def _collapse_duplicate_sites(boilerplate_lines: DataFrame) -> DataFrame:
    is_copy = F.sum("share").over(Window.partitionBy("document", "site")) > 0.5
    return boilerplate_lines.distinct().withColumn(
        "site", F.when(is_copy, 0).otherwise(F.col("site"))
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def get_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.transform(remaining_indices, lambda i: lines[i])

    return F.array_join(once(F.split(text, "\n"), get_remaining_lines), "\n")
