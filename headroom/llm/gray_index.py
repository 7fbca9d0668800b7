"""A hierarchical index for Hamming distance search over 64-bit fingerprints.

Neighbours in Gray-code order share many bits. Each index node covers a contiguous range of that order and stores the
bits common to the range, excluding those stored by its ancestors. A search accumulates the Hamming distance to these
masked patterns as it descends, and prunes a subtree as soon as the distance exceeds the radius.

See Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce", EDBT 2015.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.llm.components import EDGE_SCHEMA, UnionFind
from headroom.llm.ranges import with_row_index
from headroom.sources.storage import materialize

MAX_PAGE_SIZE = 1 << 20
# The upper levels take about 20 bytes per page, and are broadcast.
_MAX_PAGES = 1 << 21
# Even a small index is split into _MIN_PAGES pages, and each page is searched by up to _LANES tasks.
_MIN_PAGES = 16
_LANES = 8
_FANOUT = 4
_MAX_FRONTIER_SIZE = 1 << 14
_ALL_BITS = np.uint64(2**64 - 1)


class GrayTree:
    """A tree index over leaves in Gray-code order. Each leaf is a bit pattern with a mask marking its known bits."""

    def __init__(self, patterns: np.ndarray, masks: np.ndarray | None = None) -> None:
        masks = np.full(len(patterns), _ALL_BITS) if masks is None else masks
        self.levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        while len(patterns) > 1:
            num_nodes = len(patterns)
            patterns, masks = (
                np.pad(x, (0, -num_nodes % _FANOUT), "edge").reshape(-1, _FANOUT)
                for x in (patterns, masks)
            )
            common_masks = np.bitwise_and.reduce(
                masks & ~(patterns ^ patterns[:, :1]), axis=1
            )
            self.levels.insert(0, (patterns, masks & ~common_masks[:, None], num_nodes))
            patterns, masks = patterns[:, 0] & common_masks, common_masks
        self.levels.insert(
            0, (np.tile(patterns, (1, _FANOUT)), np.tile(masks, (1, _FANOUT)), 1)
        )

    def search(
        self, queries: np.ndarray, radius: int, query_mask: np.uint64 = _ALL_BITS
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of query and leaf indices for pairs within ``radius`` on the ``query_mask`` bits."""
        num_queries = len(queries)
        stack = [
            (
                0,
                np.arange(num_queries),
                np.zeros(num_queries, np.intp),
                np.zeros(num_queries, np.uint8),
            )
        ]
        while stack:
            depth, query_idx, parent_idx, distances = stack.pop()
            if len(query_idx) > _MAX_FRONTIER_SIZE:
                stack.append(
                    (
                        depth,
                        query_idx[_MAX_FRONTIER_SIZE:],
                        parent_idx[_MAX_FRONTIER_SIZE:],
                        distances[_MAX_FRONTIER_SIZE:],
                    )
                )
                query_idx = query_idx[:_MAX_FRONTIER_SIZE]
                parent_idx = parent_idx[:_MAX_FRONTIER_SIZE]
                distances = distances[:_MAX_FRONTIER_SIZE]
            patterns, level_masks, num_nodes = self.levels[depth]
            diff_bits = (
                (patterns.take(parent_idx, axis=0) ^ queries[query_idx, None])
                & level_masks.take(parent_idx, axis=0)
                & query_mask
            )
            child_distances = (np.bitwise_count(diff_bits) + distances[:, None]).ravel()
            matches = np.flatnonzero(child_distances <= radius)
            row_idx = matches // _FANOUT
            child_idx = (parent_idx[row_idx] - row_idx) * _FANOUT + matches
            in_bounds = child_idx < num_nodes
            if depth + 1 == len(self.levels):
                yield query_idx[row_idx[in_bounds]], child_idx[in_bounds]
            elif in_bounds.any():
                stack.append(
                    (
                        depth + 1,
                        query_idx[row_idx[in_bounds]],
                        child_idx[in_bounds],
                        child_distances[matches[in_bounds]],
                    )
                )


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, max_page_size: int = MAX_PAGE_SIZE
) -> DataFrame:
    """Return ``EDGE_SCHEMA`` edges whose connected components are the transitive matches within ``radius`` bits.

    Distinct fingerprints are sorted by Gray rank and split into equal-sized pages, so a dense cluster cannot overload
    a task. The index levels above the pages identify candidate page pairs. Only those pairs are joined, and one page
    is then used to query an index built on the other. The cost per fingerprint grows as ``log(n) ** radius`` for
    ``n`` fingerprints.
    """
    ranked_df = materialize(
        _with_gray_rank(fingerprints.toDF("fingerprint").distinct())
    )
    num_fingerprints = ranked_df.count()
    page_size = max(1, min(math.ceil(num_fingerprints / _MIN_PAGES), max_page_size))
    if num_fingerprints > page_size * _MAX_PAGES:
        raise ValueError(
            f"{num_fingerprints} fingerprints need a larger max_page_size than {max_page_size}"
        )
    pages = materialize(_build_pages(ranked_df, page_size))

    def search_page_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, members in zip(*batch.columns):
                yield _find_edges_between_pages(
                    queries.values.to_numpy(), members.values.to_numpy(), radius
                )

    query_pages = _with_candidate_pages(pages, radius).select(
        F.explode("partners").alias("page"),
        (F.col("page") % _LANES).alias("lane"),
        F.col("members").alias("queries"),
    )
    replicated_pages = pages.selectExpr(
        "page", f"explode(sequence(0L, {_LANES - 1})) AS lane", "members"
    )
    return (
        query_pages.join(replicated_pages.hint("merge"), ["page", "lane"])
        .select("queries", "members")
        .mapInArrow(search_page_pairs, EDGE_SCHEMA)
    )


def _with_gray_rank(fingerprints: DataFrame) -> DataFrame:
    """Add ``rank``: the fingerprint's position in the reflected Gray code, offset to sort as a signed integer."""
    ranked_df = fingerprints.withColumn("rank", F.col("fingerprint"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked_df = ranked_df.withColumn(
            "rank", F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        )
    return ranked_df.withColumn("rank", F.col("rank").bitwiseXOR(-(2**63)))


def _build_pages(ranked_df: DataFrame, page_size: int) -> DataFrame:
    """Group fingerprints into pages by Gray rank, each with its members and the mask and pattern of its common bits."""
    indexed_df = with_row_index(ranked_df, F.struct("rank"), "position")
    return indexed_df.groupBy(F.expr(f"position DIV {page_size} AS page")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "fingerprint")))[
            "fingerprint"
        ].alias("members"),
        F.expr("~(bit_and(fingerprint) ^ bit_or(fingerprint)) AS mask"),
        F.bit_and("fingerprint").alias("pattern"),
    )


def _with_candidate_pages(pages: DataFrame, radius: int) -> DataFrame:
    """Add ``partners``: the pages at or after the current one that the upper index levels cannot prune."""
    summary = pages.select("page", "pattern", "mask").toArrow().sort_by("page")
    leaves = [
        summary[column].to_numpy().view(np.uint64) for column in ("pattern", "mask")
    ]
    broadcast_leaves = pages.sparkSession.sparkContext.broadcast(leaves)

    def find_candidates(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        patterns, masks = broadcast_leaves.value
        for batch in batches:
            page_tree, candidate_lists = GrayTree(patterns, masks), []
            for page in batch.to_pylist():
                candidates = np.concatenate(
                    [
                        matches
                        for _, matches in page_tree.search(
                            patterns[[page]], radius, masks[page]
                        )
                    ]
                )
                candidate_lists.append(candidates[candidates >= page])
            yield pa.array(candidate_lists, pa.list_(pa.int64()))

    return pages.withColumn(
        "partners",
        F.arrow_udf(find_candidates, "array<bigint>").asNondeterministic()("page"),
    )


def _find_edges_between_pages(
    queries: np.ndarray, members: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Return a spanning forest of the matching pairs between two pages, which may be far smaller than all pairs."""
    nodes, node_indices = np.unique(
        np.concatenate([queries, members]), return_inverse=True
    )
    forest = UnionFind(nodes)
    for query_idx, member_idx in GrayTree(members.view(np.uint64)).search(
        queries.view(np.uint64), radius
    ):
        forest.connect(node_indices[query_idx], node_indices[len(queries) + member_idx])
    return forest.links()
