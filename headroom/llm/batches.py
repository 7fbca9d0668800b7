"""Helpers for processing Arrow batches in Python with a working set that is independent of the batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from headroom.llm.text import null_to_empty

_DEFAULT_SLICE_LENGTH = 1 << 22
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one slice of text, unless the session already configures a limit.

    Spark's default is 16 times larger, and it keeps several copies of each batch in off-heap executor memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _DEFAULT_SLICE_LENGTH)


def sanitize_utf8(text: Column | str) -> Column:
    """Make text safe for Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text))


def map_slices(
    column: Column,
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    slice_length: int = _DEFAULT_SLICE_LENGTH,
) -> Column:
    """Transform a string or list column in slices of about ``slice_length`` bytes or elements.

    ``make_transform`` runs once per task and returns the function to apply to each slice.
    """

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for batch in batches:
            yield from map(transform, _iter_slices(batch, slice_length))
        # Python workers are reused, so release this task's memory for other tasks.
        del transform
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each filter or field using its result.
    return F.arrow_udf(transform_batches, return_type).asNondeterministic()(column)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_bytes(
    data: np.ndarray | pa.Buffer,
    offsets: np.ndarray,
    data_type: pa.DataType = pa.binary(),
) -> pa.Array:
    """Split a buffer at the given byte offsets into an Arrow array, without copying the data."""
    arrow_offsets = pa.array(offsets, pa.int32())
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, arrow_offsets.buffers()[1], pa.py_buffer(data)],
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an array without nulls. This is the inverse of ``split_bytes``."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _iter_slices(batch: pa.Array, slice_length: int) -> Iterator[pa.Array]:
    lengths = (
        pc.list_value_length(batch)
        if pa.types.is_nested(batch.type)
        else pc.binary_length(batch)
    )
    slice_ids = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // slice_length
    for start, stop in pairwise(
        [*np.unique(slice_ids, return_index=True)[1], len(batch)]
    ):
        yield batch[start:stop]
