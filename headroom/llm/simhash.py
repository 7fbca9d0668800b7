"""Near-duplicate detection with SimHash: texts sharing most shingles get fingerprints close in Hamming distance."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from headroom.llm.batches import map_slices
from headroom.llm.components import find_connected_components
from headroom.llm.frames import document_key, filter_documents_by_key, skew_aware_join
from headroom.llm.gray_index import find_near_duplicate_edges
from headroom.llm.text import null_to_empty
from headroom.sources.storage import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a signed 64-bit fingerprint. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Every occurrence of a shingle counts. A text with
    fewer than ``shingle_words`` words forms a single shingle; a null text, or one without words, has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return map_slices(
        null_to_empty(text).cast("binary"), lambda: compute_fingerprints, "bigint"
    )


def near_duplicate_components(
    docs: DataFrame,
    max_distance: int = 3,
    shingle_words: int = 3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint``, ``component_id``, ``component_size`` and ``kept`` flag.

    Fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives. Each connected
    component is labeled with its smallest id, with nulls sorted last. Texts without words share fingerprint 0 and are
    matched like any others. Exactly one row per component is ``kept``, even if that row has duplicates.
    Texts are never truncated. Empty input returns no rows, and other columns are ignored.
    """
    components_df = _assign_components(
        docs, max_distance, shingle_words, id_column, text_column
    )
    return components_df.select(
        F.col("document.id").alias(id_column),
        "fingerprint",
        "component_id",
        "component_size",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    max_distance: int = 3,
    shingle_words: int = 3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``near_duplicate_components`` marks as ``kept``, with all their original columns."""
    components_df = _assign_components(
        docs, max_distance, shingle_words, id_column, text_column
    )
    return filter_documents_by_key(
        docs,
        components_df.filter("kept").select("document"),
        document_key(id_column, text_column),
    )


def _assign_components(
    docs: DataFrame,
    max_distance: int,
    shingle_words: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    if not 0 <= max_distance <= 64:
        raise ValueError("max_distance must be between 0 and 64")
    fingerprints_df = materialize(
        docs.select(
            document_key(id_column, text_column).alias("document"),
            simhash(text_column, shingle_words).alias("fingerprint"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    roots_df = find_connected_components(
        find_near_duplicate_edges(fingerprints_df.select("fingerprint"), max_distance)
    ).toDF("fingerprint", "root")
    labeled_df = materialize(
        skew_aware_join(fingerprints_df, roots_df, "fingerprint", "row").withColumn(
            "root", F.nvl("root", "fingerprint")
        )
    )

    sort_key = F.struct(
        F.isnull("document.id").alias("unnamed"),
        "document.id",
        "document.text_hash",
        "row",
    )
    components_df = labeled_df.groupBy("root").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("members")
    )
    representative = F.coalesce("first", sort_key)
    return skew_aware_join(
        labeled_df, materialize(components_df.filter("members > 1")), "root", "row"
    ).select(
        "document",
        "fingerprint",
        representative["id"].alias("component_id"),
        F.coalesce("members", F.lit(1)).alias("component_size"),
        (representative["row"] == F.col("row")).alias("kept"),
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])
