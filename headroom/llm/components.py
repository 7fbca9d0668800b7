"""Distributed connected components for graphs too large for a single task or machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.llm.frames import skew_aware_join
from headroom.sources.storage import materialize

# Each edge points from a node to a parent with a smaller id.
EDGE_SCHEMA = "node bigint, parent bigint"
_LINKS_AT_ONCE = 1 << 20


class UnionFind:
    """Vectorized union-find over an ascending array of nodes. The smallest node in each tree is its root."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes = nodes
        self._up = np.arange(len(nodes))

    def connect(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the trees containing each pair of node indices."""
        endpoints = np.stack([left, right])
        while endpoints.size:
            endpoints = self._roots(endpoints)
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            np.minimum.at(self._up, endpoints.max(axis=0), endpoints.min(axis=0))

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root."""
        roots = self._nodes[self._roots(np.arange(len(self._nodes)))]
        has_parent = roots != self._nodes
        return pa.record_batch(
            {"node": self._nodes[has_parent], "parent": roots[has_parent]}
        )

    def _roots(self, indices: np.ndarray) -> np.ndarray:
        while not np.array_equal(
            parents := self._up[indices], grandparents := self._up[parents]
        ):
            self._up[indices] = grandparents
        return parents


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return ``EDGE_SCHEMA`` rows mapping each connected node to its component's smallest node, which has no row.

    Two steps alternate until every component is a star, following Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014. First, edges are partitioned by node and each task points connected endpoints at the smallest
    one. Then pointer jumping replaces each parent with the grandparent. Path lengths halve on each iteration, and a
    root's many incoming edges never need to share a partition.
    """
    while True:
        links = materialize(
            links.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        endpoints_df = links.union(links.select("parent", F.lit(None)))
        nodes_df = endpoints_df.groupBy("node").agg(
            F.min("parent").alias("grandparent"), F.count("*").alias("links")
        )
        unconverged_df = nodes_df.filter("grandparent IS NOT NULL AND links > 1")
        grandparents_df = materialize(
            unconverged_df.select(F.col("node").alias("parent"), "grandparent")
        )
        if grandparents_df.isEmpty():
            return links
        links = skew_aware_join(links, grandparents_df, "parent", "node").selectExpr(
            "node", "nvl(grandparent, parent) AS parent"
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges into star graphs with the same connectivity. The input must be sorted by node."""
    buffered_batches: list[pa.RecordBatch] = []
    for batch in batches:
        buffered_batches.append(batch)
        if sum(map(len, buffered_batches)) >= _LINKS_AT_ONCE:
            star_edges = _build_star_edges(buffered_batches)
            # The last node may have more edges in the next batch, so keep its edge buffered.
            yield star_edges[:-1]
            buffered_batches = [star_edges[-1:]]
    if buffered_batches:
        yield _build_star_edges(buffered_batches)


def _build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [batch[column].to_numpy() for column in ("node", "parent") for batch in batches]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    union_find = UnionFind(nodes)
    union_find.connect(*node_indices.reshape(2, -1))
    return union_find.links()
