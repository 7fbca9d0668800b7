"""Split a lookup table that grows with the corpus into a head that is safe to broadcast and a tail to shuffle join."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS_PER_DOUBLING = 8


def split_by_frequency(
    lookup_df: DataFrame, frequency: Column, size: Column, budget: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows with the highest ``frequency / size`` that fit in ``budget``, and the rest (None if all fit).

    ``frequency`` and ``size`` must be positive. The head serves most lookups without a shuffle and leaves no hot keys
    in the tail. Only a histogram of a few hundred buckets is collected to the driver.
    """
    bucket = F.floor(F.log2(frequency / size) * _BUCKETS_PER_DOUBLING)
    histogram = sorted(
        lookup_df.groupBy(bucket).agg(F.sum(size)).collect(), reverse=True
    )
    for (cutoff, _), cumulative_size in zip(
        histogram, accumulate(bucket_size for _, bucket_size in histogram)
    ):
        if cumulative_size > budget:
            return lookup_df.filter(bucket > cutoff), lookup_df.filter(bucket <= cutoff)
    return lookup_df, None
