"""Exact duplicate detection across batches without scanning the full history.

Rows are stored in hash-bucketed segments, each with a Bloom filter. Compaction is tiered: every fourth batch merges the
previous three segments into its own, every sixteenth also merges three of those larger segments, and so on. Segment
count and write amplification therefore grow logarithmically with the number of batches. A lookup reads the Bloom
filters for the batch's buckets, then reads rows only from buckets with a possible match.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.operators.skew import fits_broadcast
from headroom.sources.storage import exists, glob, create_local_table, materialize

_FAN_IN = 4
# Blocked Bloom filter (Putze et al., 2007), stored as a table of four-word blocks. A row sets two bits in each word.
# With at most this many rows per block, the false positive rate is below 0.1%.
_ROWS_PER_BLOCK = 14
_BLOOM_WORD_EXPRS = {
    f"word{word}": f"shiftleft(1L, int(_hash >> {12 * word} & 63)) | shiftleft(1L, int(_hash >> {12 * word + 6} & 63))"
    for word in range(4)
}
_BLOOM_BLOCK_EXPR = "pmod(xxhash64(_hash), blocks)"
_BLOOM_FILTER_SCHEMA = ", ".join(
    f"{name} bigint" for name in ("block", *_BLOOM_WORD_EXPRS)
)
_PARTITION_PATH_PATTERN = re.compile(r"version=(\d+)/blocks=(\d+)/bucket=(\d+)$")


@dataclass(frozen=True)
class Ledger:
    """A persistent set of rows with null-safe equality. Versions are numbered consecutively from 0.

    Each version depends only on earlier ones, so its write can be retried after a failure.
    """

    spark: SparkSession
    path: str
    schema: str
    blocks_per_bucket: int = 100_000

    def known(self, df: DataFrame, before: int) -> DataFrame:
        """Return the rows seen in versions earlier than ``before``. ``df`` must be deduplicated and materialized."""
        buckets = self._buckets(segments(before))
        if not buckets:
            return create_local_table(self.spark, [], self.schema)
        segment_sizes = ", ".join(
            {f"({version}L, {num_blocks}L)" for version, num_blocks, _ in buckets}
        )
        hashes = _with_row_hash(df).selectExpr(
            "_hash", f"inline(array({segment_sizes})) AS (version, blocks)"
        )
        probes = self._placed(hashes)
        can_prune = any(bucket for _, _, bucket in buckets)
        filters = self._read(
            "filters",
            _BLOOM_FILTER_SCHEMA,
            self._touched(probes, buckets) if can_prune else buckets,
        )
        is_hit = " AND ".join(
            f"({name} & ({mask})) = ({mask})"
            for name, mask in _BLOOM_WORD_EXPRS.items()
        )
        # Without a join hint, the optimizer may broadcast the hashes because it greatly underestimates their row count.
        words = filters.selectExpr(
            "version AS _version", "block AS _block", *_BLOOM_WORD_EXPRS
        )
        words = words.hint("broadcast" if fits_broadcast(filters) else "merge")
        hits = hashes.join(
            words, F.expr(f"version = _version AND {_BLOOM_BLOCK_EXPR} = _block")
        ).filter(is_hit)
        hit_hashes = materialize(self._placed(hits.select(hashes.columns)))
        stored = self._read(
            "rows", self.schema, self._touched(hit_hashes, buckets)
        ).select(df.columns)
        candidates = (
            _with_row_hash(side).join(hit_hashes, "_hash", "left_semi").drop("_hash")
            for side in (stored, df)
        )
        return reduce(DataFrame.intersect, candidates)

    def enter(self, version: int, df: DataFrame) -> None:
        """Add materialized rows as ``version``. Rows that are already ``known`` are harmless but waste storage."""
        buckets_to_compact = self._buckets(
            set(segments(version)) - set(segments(version + 1))
        )
        df = df.union(
            self._read("rows", self.schema, buckets_to_compact).select(df.columns)
        )
        num_blocks = math.ceil(df.count() / _ROWS_PER_BLOCK) or 1
        word_aggs = (
            F.expr(f"bit_or({mask}) AS {name}")
            for name, mask in _BLOOM_WORD_EXPRS.items()
        )

        def assign_blocks(table: DataFrame) -> DataFrame:
            return self._placed(
                _with_row_hash(table).withColumn("blocks", F.lit(num_blocks))
            )

        def write(subdir: str, table: DataFrame) -> None:
            writer = table.hint("rebalance", "bucket").write.option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy("blocks", "bucket").mode("overwrite").parquet(
                f"{self.path}/{subdir}/version={version}"
            )

        write("rows", assign_blocks(df).drop("_hash", "block"))
        # Each block's rows are now in one file, so partial aggregation combines them before the shuffle.
        stored = self._read("rows", self.schema, self._buckets([version])).select(
            df.columns
        )
        write(
            "filters",
            assign_blocks(stored).groupBy("blocks", "bucket", "block").agg(*word_aggs),
        )

    def superseded(self, latest_version: int) -> list[str]:
        """List directories a retention job may delete: neither later versions nor a replay of the latest need them."""
        obsolete = sorted(set(range(latest_version)) - set(segments(latest_version)))
        return [
            f"{self.path}/{subdir}/version={version}"
            for version in obsolete
            for subdir in ("rows", "filters")
        ]

    def _placed(self, hashes: DataFrame) -> DataFrame:
        with_block = hashes.withColumn("block", F.expr(_BLOOM_BLOCK_EXPR))
        return with_block.withColumn(
            "bucket", F.expr(f"block DIV {self.blocks_per_bucket}")
        )

    def _buckets(self, versions: Iterable[int]) -> set[tuple[int, ...]]:
        """Return the version, block count and bucket of every partition in the given segments."""
        segment_paths = [f"{self.path}/rows/version={version}" for version in versions]
        if missing := [path for path in segment_paths if not exists(self.spark, path)]:
            raise FileNotFoundError(
                f"Repeated rows cannot be told without {missing[0]}"
            )
        listings = (
            glob(self.spark, f"{path}/blocks=*/bucket=*") for path in segment_paths
        )
        return {
            tuple(map(int, _PARTITION_PATH_PATTERN.search(path).groups()))
            for listing in listings
            for path in listing
        }

    def _touched(
        self, probes: DataFrame, buckets: set[tuple[int, ...]]
    ) -> set[tuple[int, ...]]:
        return buckets & set(
            map(
                tuple, probes.select("version", "blocks", "bucket").distinct().collect()
            )
        )

    def _read(
        self, subdir: str, schema: str, buckets: set[tuple[int, ...]]
    ) -> DataFrame:
        root = f"{self.path}/{subdir}"
        schema = f"{schema}, version bigint, blocks bigint, bucket bigint"
        paths = [
            f"{root}/version={version}/blocks={blocks}/bucket={bucket}"
            for version, blocks, bucket in buckets
        ]
        reader = self.spark.read.schema(schema).option("basePath", root)
        return (
            reader.parquet(*paths)
            if paths
            else create_local_table(self.spark, [], schema)
        )


def segments(before: int) -> list[int]:
    """Return the versions whose segments together cover all versions earlier than ``before``."""
    versions, span = [], 1
    while before:
        if before % (span * _FAN_IN):
            versions.append(before - 1)
            before -= span
        else:
            span *= _FAN_IN
    return versions


def _with_row_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("_hash", F.xxhash64(*df.columns))
