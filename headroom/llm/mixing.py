"""Mix sources to target weights by upsampling rare sources and downsampling abundant ones.

The source table stays in a DataFrame throughout, so it scales to one source per website.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom.llm.frames import skew_aware_join, unique_column_name
from headroom.llm.ranges import with_row_index
from headroom.operators.ranking import uniform
from headroom.sources.storage import materialize


def compute_source_sizes(
    docs: DataFrame, size: Column, source_column: str = "source"
) -> DataFrame:
    """Sum ``size`` (e.g. a token count) per ``source`` as ``source_size``. Null is treated as its own source."""
    total_size = F.coalesce(F.sum(size), F.lit(0))
    return materialize(
        docs.groupBy(F.col(source_column).alias("source")).agg(
            total_size.alias("source_size")
        )
    )


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight`` by assigning ``weights`` round-robin to the sources in code point order, nulls last."""
    indexed_df = with_row_index(
        sources, F.struct(F.isnull("source").alias("unnamed"), "source"), "weight"
    )
    weights_array = F.lit([float(weight) for weight in weights])
    return indexed_df.withColumn(
        "weight", weights_array[(F.col("weight") % len(weights)).cast("int")]
    )


def compute_repetition_rates(
    sources: DataFrame, total_share: float, max_rate: float
) -> DataFrame:
    """Compute the ``target`` size and repetition ``rate`` of each ``source`` from its ``source_size`` and ``weight``.

    A budget of ``total_share`` times the combined size is allocated by weight. Each target is capped at ``max_rate``
    times its source's size. Any excess is redistributed among the other sources, or left unallocated if all are capped.
    A source of size 0, or with a null, zero or negative weight, gets a target and rate of 0.
    """
    if total_share < 0 or max_rate < 0:
        raise ValueError("total_share and max_rate must not be negative")
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    sources = materialize(
        sources.select("source", "source_size", weight.alias("weight"))
    )
    max_target = F.col("source_size") * float(max_rate)

    # The target per unit of weight only increases as sources are capped, so stop once an iteration caps no new ones.
    target_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = max_target <= F.col("weight") * target_per_weight
        total_size, capped_size, uncapped_weight, num_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size"))) * max_rate,
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(is_capped),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        target_per_weight = max(
            target_per_weight,
            (total_size * total_share - (capped_size or 0)) / uncapped_weight,
        )
        prev_num_capped = num_capped

    target = F.least(max_target, F.col("weight") * target_per_weight)
    rate = F.least(
        F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0)),
        F.lit(float(max_rate)),
    )
    return sources.withColumns({"target": target, "rate": rate})


def with_copy_counts(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add each row's number of ``copies``, along with its source's ``source_size``, ``target`` and ``rate``.

    The rate is stochastically rounded: its floor, plus one with probability equal to its fractional part. Rounding uses
    a hash of the id and seed, so it is consistent across reruns, task retries and rows with equal or null ids. Sources
    missing from ``rates`` get no copies; a null source is treated like any other. The text is ignored, so empty texts
    are copied as often as long ones. Empty input stays empty, and the four new columns overwrite any existing ones.
    """
    key_column = unique_column_name(docs, "source")
    plan_column = unique_column_name(docs, "plan")
    fields = ("source_size", "target", "rate")
    lookup_df = rates.select(
        F.struct("source").alias(key_column), F.struct(*fields).alias(plan_column)
    )
    joined_df = skew_aware_join(
        docs.withColumn(key_column, F.struct(F.col(source_column).alias("source"))),
        lookup_df,
        key_column,
        id_column,
    )
    rate = F.coalesce(F.col(plan_column)["rate"], F.lit(0.0))
    copies = F.floor(rate) + (uniform(seed, id_column) < rate - F.floor(rate)).cast(
        "int"
    )
    return joined_df.withColumns(
        {**{name: F.col(plan_column)[name] for name in fields}, "copies": copies}
    ).drop(key_column, plan_column)


def explode_copies(df: DataFrame) -> DataFrame:
    """Build the mixed dataset by replicating each row ``copies`` times, without a shuffle.

    Adds a zero-based ``copy`` index, overwriting any existing column of that name.
    """
    return df.filter("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
