"""Token alignment between two tokenizers, for transferring embeddings, labels or logits across vocabularies.

Both tokenizers split the same bytes. Their shared token boundaries divide a text into groups, and each A token is
linked to every B token in its group. Many groups are exact matches (the ``twins`` column): one A token and one B token
with identical bytes. These are identified with a lookup array and counted in vectors sized to A's vocabulary, so only
the remaining pairs are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headroom.llm.batches import (
    limit_arrow_batch_size,
    map_slices,
    lengths_to_offsets,
    sanitize_utf8,
)
from headroom.llm.frames import disable_broadcast, unique_column_name
from headroom.llm.popular import split_by_frequency
from headroom.llm.token_groups import (
    ALIGNED_SCHEMA,
    NO_EXACT_MATCH,
    TokenGrouper,
    build_exact_match_map,
)
from headroom.llm.vocabularies import ByteLevelVocabulary, SentencePieceVocabulary
from headroom.session import cache_per_worker
from headroom.sources.storage import materialize

_SCORED_SCHEMA = "n_best bigint, count_sum bigint, unrated array<struct<pair: bigint, links: bigint>>"


class TokenAligner:
    """Aligns tokenizer A (byte-level BPE from a JSON file) with B (a SentencePiece model that prepends a space).

    All input rows and columns are preserved, including duplicate rows; added columns overwrite those of the same name.
    No id column is required, and empty input produces empty output.
    """

    def __init__(self, a_path: str, b_path: str):
        self.a = ByteLevelVocabulary.load(a_path)
        self.b = SentencePieceVocabulary.load(b_path)
        self.twin_of = build_exact_match_map(self.a, self.b)

    def align(self, docs_df: DataFrame, text_column: str = "text") -> DataFrame:
        """Add each full text's ``groups``, formatted as ``a1,a2|b1;a3|b2,b3``, and its links, without a shuffle.

        ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and links. ``twins`` lists the A ids linked
        to their exact match, and ``pairs`` encodes all other linked ids as ``a * len(b.tokens) + b``. ``twin_links``
        and ``pair_links`` hold the corresponding link counts.

        Both tokenizers encode the text with a leading space. Special tokens are treated as plain text and invalid UTF-8
        is replaced with U+FFFD. Text that is null, empty or fails to round-trip through either tokenizer has no tokens.
        """
        get_grouper = cache_per_worker(
            docs_df.sparkSession, partial(TokenGrouper, self.a, self.b, self.twin_of)
        )
        prefixed_text = sanitize_utf8(
            F.concat(F.lit(" "), F.nullif(F.col(text_column), F.lit("")))
        )
        result_col = unique_column_name(docs_df, "result")
        field_names = StructType.fromDDL(ALIGNED_SCHEMA).names
        aligned_df = docs_df.withColumn(
            result_col,
            map_slices(
                prefixed_text,
                lambda: get_grouper().align,
                ALIGNED_SCHEMA,
                slice_length=1 << 20,
            ),
        )
        return aligned_df.withColumns(
            {name: F.col(result_col)[name] for name in field_names}
        ).drop(result_col)

    def count_pairs(self, aligned_df: DataFrame) -> DataFrame:
        """Count the ``documents`` in which each ``a_id`` and ``b_id`` are linked. Materialize ``aligned_df`` first.

        ``is_best`` flags the pairs with the highest count per A id, including ties. These map A's ids to B's.
        """
        a_vocab_size = len(self.a.tokens)
        b_vocab_size = len(self.b.tokens)
        exact_match_bc = aligned_df.sparkSession.sparkContext.broadcast(self.twin_of)

        def count_exact_matches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            doc_counts = np.zeros(a_vocab_size, np.int64)
            for batch in batches:
                doc_counts += np.bincount(
                    batch["twins"].flatten().to_numpy(), minlength=a_vocab_size
                )
            seen_ids = np.flatnonzero(doc_counts)
            yield pa.record_batch(
                {
                    "pair": seen_ids * b_vocab_size + exact_match_bc.value[seen_ids],
                    "documents": doc_counts[seen_ids],
                }
            )

        limit_arrow_batch_size(aligned_df.sparkSession)
        exact_pairs_df = aligned_df.select("twins").mapInArrow(
            count_exact_matches, "pair bigint, documents bigint"
        )
        other_pairs_df = aligned_df.select(
            F.explode("pairs").alias("pair"), F.lit(1).alias("documents")
        )
        counts_df = (
            exact_pairs_df.union(other_pairs_df)
            .groupBy("pair")
            .agg(F.sum("documents").alias("documents"))
        )
        decoded_df = counts_df.selectExpr(
            f"int(pair DIV {b_vocab_size}) AS a_id",
            f"int(pair % {b_vocab_size}) AS b_id",
            "documents",
        )
        # Each window partition is bounded by B's vocabulary size.
        return decoded_df.withColumn(
            "is_best",
            F.col("documents") == F.max("documents").over(Window.partitionBy("a_id")),
        )

    def rate(
        self, aligned_df: DataFrame, counts_df: DataFrame, common_pairs: int = 1 << 21
    ) -> DataFrame:
        """Add each document's ``n_best`` (links whose pair ``is_best``) and ``count_sum`` (sum of its links' counts).

        ``counts_df`` is a materialized result of ``count_pairs``; missing pairs count as 0. Exact matches are looked up
        in vectors, at most ``common_pairs`` other pairs are broadcast, and the rest use a shuffle join.
        """
        spark = aligned_df.sparkSession
        b_vocab_size = len(self.b.tokens)
        pair_stats_df = counts_df.selectExpr(
            f"a_id * {b_vocab_size}L + b_id AS pair",
            "a_id",
            "documents",
            "int(is_best) AS best",
        )
        exact_a_ids = np.flatnonzero(self.twin_of != NO_EXACT_MATCH)
        exact_pairs_df = F.broadcast(
            spark.createDataFrame(
                pa.table(
                    {"pair": exact_a_ids * b_vocab_size + self.twin_of[exact_a_ids]}
                )
            )
        )
        exact_table = pair_stats_df.join(exact_pairs_df, "pair", "left_semi").toArrow()
        exact_stats = np.zeros((2, len(self.a.tokens)), np.int64)
        exact_stats[:, exact_table["a_id"].to_numpy()] = _counts_to_matrix(exact_table)
        common_df, rare_df = split_by_frequency(
            pair_stats_df, F.col("documents"), F.lit(1), common_pairs
        )
        common_table = (
            common_df.select("pair", "best", "documents").toArrow().sort_by("pair")
        )
        lookups_bc = spark.sparkContext.broadcast(
            (
                exact_stats,
                common_table["pair"].to_numpy(),
                _counts_to_matrix(common_table),
            )
        )

        def score_links(
            exact_ids: pa.Array,
            exact_links: pa.Array,
            pairs: pa.Array,
            pair_links: pa.Array,
        ) -> pa.Array:
            return _score_documents(
                *lookups_bc.value, exact_ids, exact_links, pairs, pair_links
            )

        limit_arrow_batch_size(spark)
        score_col, row_id_col, rare_totals_col = (
            unique_column_name(aligned_df, hint) for hint in ("rating", "row", "rest")
        )
        score_udf = F.arrow_udf(score_links, _SCORED_SCHEMA).asNondeterministic()
        scored_df = aligned_df.withColumn(
            score_col, score_udf("twins", "twin_links", "pairs", "pair_links")
        )
        totals = {name: F.col(score_col)[name] for name in ("n_best", "count_sum")}
        if rare_df is not None:
            scored_df = materialize(
                scored_df.withColumn(row_id_col, F.monotonically_increasing_id())
            )
            rare_links_df = scored_df.select(
                row_id_col, F.inline(f"{score_col}.unrated")
            ).join(disable_broadcast(rare_df), "pair")
            rare_totals = F.expr(
                "struct(sum(links * best) AS n_best, sum(links * documents) AS count_sum)"
            )
            scored_df = scored_df.join(
                disable_broadcast(
                    rare_links_df.groupBy(row_id_col).agg(
                        rare_totals.alias(rare_totals_col)
                    )
                ),
                row_id_col,
                "left",
            )
            totals = {
                name: subtotal + F.coalesce(F.col(rare_totals_col)[name], F.lit(0))
                for name, subtotal in totals.items()
            }
        return scored_df.withColumns(totals).drop(
            score_col, row_id_col, rare_totals_col
        )


def _counts_to_matrix(counts: pa.Table) -> np.ndarray:
    return np.array(
        [counts["best"].to_numpy(), counts["documents"].to_numpy()], np.int64
    )


def _score_documents(
    exact_stats: np.ndarray,
    common_keys: np.ndarray,
    common_stats: np.ndarray,
    exact_ids: pa.ListArray,
    exact_links: pa.ListArray,
    pairs: pa.ListArray,
    pair_links: pa.ListArray,
) -> pa.StructArray:
    """Return each document's ``n_best`` and ``count_sum`` over exact and common pairs, plus its unscored pairs."""

    def sum_by_document(
        stats: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        return np.array(
            [np.diff(lengths_to_offsets(stat * weights)[offsets]) for stat in stats]
        )

    exact_offsets, pair_offsets = (
        lengths_to_offsets(pc.list_value_length(list_array).to_numpy())
        for list_array in (exact_ids, pairs)
    )
    pair_keys = pairs.flatten().to_numpy()
    link_counts = pair_links.flatten().to_numpy()
    indices = np.searchsorted(common_keys, pair_keys)
    is_common = (
        common_keys.take(indices, mode="clip") == pair_keys
        if len(common_keys)
        else np.zeros(len(pair_keys), bool)
    )
    common_offsets = lengths_to_offsets(is_common)[pair_offsets]
    totals = sum_by_document(
        exact_stats[:, exact_ids.flatten().to_numpy()],
        exact_links.flatten().to_numpy(),
        exact_offsets,
    )
    totals += sum_by_document(
        common_stats[:, indices[is_common]], link_counts[is_common], common_offsets
    )
    unscored_pairs = pa.StructArray.from_arrays(
        [pair_keys[~is_common], link_counts[~is_common]], ["pair", "links"]
    )
    unscored_by_doc = pa.ListArray.from_arrays(
        pair_offsets - common_offsets, unscored_pairs
    )
    return pa.StructArray.from_arrays(
        [*totals, unscored_by_doc], ["n_best", "count_sum", "unrated"]
    )
