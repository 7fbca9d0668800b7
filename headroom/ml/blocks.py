"""Cache a DataFrame on the executors as NumPy blocks, for iterative training algorithms.

The blocks are stored in an RDD: each pass is a fold over arrays with no query plan to optimise, and it uses tree
reduction, which the DataFrame API does not provide.
"""

from __future__ import annotations

import gc
import math
import pickle
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from operator import itemgetter, or_
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from headroom.sources.storage import enable_checkpoints

Block = dict[str, np.ndarray]

_BLOCK_NUMBERS = 3_200_000
_MAX_BLOCKS_PER_PARTITION = 40
_MIN_PARTITION_ROWS = 4_000
_REDUCE_FAN_IN = 32
_UPDATES_PER_CHECKPOINT = 20


class Blocks:
    """Cached blocks that each map column names to arrays. A column of equal-length arrays becomes a matrix.

    Use as a context manager to unpersist the blocks on exit. The input should be materialized: it is counted first, and
    lost blocks are recomputed from it or from the last checkpoint. If ``block_key`` is set, there is one block per key
    value, and the caller must ensure that no group is too large. Otherwise blocks are sized assuming ``width`` values
    per row. If ``order`` is set, rows are repartitioned by its first column and sorted within partitions, so blocks are
    independent of the input partitioning. ``shrink`` is applied to each block before it is first serialized or cached.
    """

    def __init__(
        self,
        df: DataFrame,
        block_key: str | None = None,
        order: Sequence[str] = (),
        width: int = 64,
        shrink: Callable[[Block], Block] = dict,
    ):
        self.rows = df.count()
        self._spark = df.sparkSession
        cores = self._spark.sparkContext.defaultParallelism
        parallelism = (
            cores if block_key else min(cores, self.rows // _MIN_PARTITION_ROWS)
        )
        rows_per_block = math.ceil(_BLOCK_NUMBERS / width)
        num_partitions = max(
            1,
            parallelism,
            math.ceil(self.rows / rows_per_block / _MAX_BLOCKS_PER_PARTITION),
        )
        if block_key:
            grouped = df.repartition(num_partitions, block_key).groupBy(block_key)
            blocks_df = grouped.applyInArrow(
                lambda group: pa.table(_serialize_block(group.to_batches(), shrink)),
                "block binary",
            )
        else:
            partitioned_df = df.repartition(num_partitions, *order[:1])
            sorted_df = (
                partitioned_df.sortWithinPartitions(*order) if order else partitioned_df
            )
            blocks_df = sorted_df.mapInArrow(
                lambda batches: _pack_blocks(batches, rows_per_block, shrink),
                "block binary",
            )
        blocks_rdd = blocks_df.rdd.map(lambda row: pickle.loads(row.block))
        self._cached: list[RDD] = [blocks_rdd.persist(StorageLevel.MEMORY_AND_DISK)]
        self._reduce_depth = max(1, math.ceil(math.log(num_partitions, _REDUCE_FAN_IN)))
        self._has_many_blocks = (
            self.rows > num_partitions * rows_per_block
            or num_partitions > _REDUCE_FAN_IN
        )
        self._updates = 0

    def __enter__(self) -> Blocks:
        return self

    def __exit__(self, *_: object) -> None:
        self._release(keep=0)

    def reduce(
        self, measure: Callable[[Block], Any], combine: Callable[[Any, Any], Any]
    ) -> Any:
        """Map ``measure`` over the blocks and tree-reduce with ``combine`` in one pass. The input must not be empty."""
        result = (
            self._cached[-1]
            .map(partial(_apply_to_block, measure))
            .treeReduce(combine, self._reduce_depth)
        )
        self._release(keep=1)
        return result

    def conclude(
        self,
        measure: Callable[[Block], Any],
        combine: Callable[[Any, Any], Any],
        finalize: Callable[[Any], Any],
        keys: Sequence = (),
    ) -> Any:
        """Compute ``finalize(self.reduce(measure, combine))`` for aggregates that grow with the number of blocks.

        Combining and finalizing run on the executors, and the driver collects only the final result, which must consist
        of plain values and arrays. This adds a stage, so inputs with about one block per core use ``reduce`` instead.
        If the results are dicts whose entries can be combined and finalized independently, pass their ``keys`` to
        process each entry in separate tasks.
        """
        if not self._has_many_blocks:
            return finalize(self.reduce(measure, combine))

        # A partial result's index modulo num_keys identifies its key, as does the index of each partition it is sent to.
        num_keys = len(keys) or 1

        def aggregate_partition(
            index: int, results: Iterator[Any]
        ) -> Iterator[tuple[int, Any]]:
            for first in results:
                total = reduce(combine, results, first)
                yield from enumerate(
                    [{key: total[key]} for key in keys] or [total], index * num_keys
                )

        def merge_partials(
            index: int, partials: Iterator[tuple[int, Any]]
        ) -> Iterator[tuple[int, Any]]:
            if sorted_partials := sorted(partials, key=itemgetter(0)):
                yield index, reduce(combine, map(itemgetter(1), sorted_partials))

        partials_rdd = (
            self._cached[-1]
            .map(partial(_apply_to_block, measure))
            .mapPartitionsWithIndex(aggregate_partition)
        )
        partitions_per_key = partials_rdd.getNumPartitions()
        while partitions_per_key > 1:
            partitions_per_key = math.ceil(partitions_per_key / _REDUCE_FAN_IN)
            partials_rdd = partials_rdd.partitionBy(
                partitions_per_key * num_keys, int
            ).mapPartitionsWithIndex(merge_partials)
        payloads = partials_rdd.map(
            lambda pair: zlib.compress(pickle.dumps(finalize(pair[1])), 1)
        ).collect()
        self._release(keep=1)
        final_results = [pickle.loads(zlib.decompress(payload)) for payload in payloads]
        return reduce(or_, final_results) if keys else final_results[0]

    def sum(self, measure: Callable[[Block], list[np.ndarray]]) -> list[np.ndarray]:
        """Sum lists of arrays as doubles in one pass. Counts are downcast to the smallest dtype that fits for transfer."""
        totals = self.reduce(
            lambda block: [_downcast(array) for array in measure(block)],
            lambda left, right: [
                np.add(a, b, dtype=float) for a, b in zip(left, right)
            ],
        )
        return [total.astype(float, copy=False) for total in totals]

    def update(self, transform: Callable[[Block], Block]) -> None:
        """Lazily apply ``transform`` to every block. It is evaluated during the next pass."""
        updated_rdd = (
            self._cached[-1].map(transform).persist(StorageLevel.MEMORY_AND_DISK)
        )
        self._cached.append(updated_rdd)
        self._updates += 1
        if self._updates % _UPDATES_PER_CHECKPOINT == 0:
            enable_checkpoints(self._spark)
            updated_rdd.checkpoint()

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()


def to_numpy(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array to a vector, or to a matrix if it holds equal-length lists. Numeric nulls become NaN."""
    if pa.types.is_list(values.type):
        return to_numpy(values.flatten()).reshape(len(values), -1)
    return values.to_numpy(zero_copy_only=False)


def _apply_to_block(measure: Callable[[Block], Any], block: Block) -> Any:
    # Freeze existing objects: workers run GC after every task, and scanning pandas' objects takes longer than a small pass.
    if not gc.get_freeze_count():
        gc.freeze()
    return measure(block)


def _downcast(array: np.ndarray) -> np.ndarray:
    is_count = array.dtype.kind == "i" and array.min() >= 0
    return array.astype(np.min_scalar_type(array.max())) if is_count else array


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], rows_per_block: int, shrink: Callable
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(len(pending_batch) for pending_batch in pending) >= rows_per_block:
            yield _serialize_block(pending, shrink)
            pending = []
    if pending:
        yield _serialize_block(pending, shrink)


def _serialize_block(batches: list[pa.RecordBatch], shrink: Callable) -> pa.RecordBatch:
    combined = pa.concat_batches(batches)
    block = {name: to_numpy(combined[name]) for name in combined.schema.names}
    return pa.RecordBatch.from_pydict({"block": [pickle.dumps(shrink(block))]})
