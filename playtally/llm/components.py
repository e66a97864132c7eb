"""Distributed connected components for near-duplicate graphs, without collecting a component onto one machine."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.batches import Batches, map_batches, rebatch_by_key
from playtally.llm.frames import checkpoint_to_storage, salted_join

EDGE_SCHEMA = "node long, parent long"


class UnionFind:
    """Disjoint sets over the IDs in one task. Stores one parent pointer per ID, regardless of the number of edges."""

    def __init__(self, ids: np.ndarray):
        self._ids, self._place = np.unique(ids, return_inverse=True)
        self._roots = np.arange(len(self._ids))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of the IDs at positions `left` with those at positions `right`."""
        left = self._place[left]
        right = self._place[right]
        while (unmerged := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[unmerged]]
            right = self._roots[right[unmerged]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-root IDs and their roots. The root of a set is its smallest ID."""
        is_child = self._roots != np.arange(len(self._ids))
        return self._ids[is_child], self._ids[self._roots[is_child]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (`node`, `parent`) edges, return each non-root `node` with its `root`, the smallest ID in its component.

    Two steps alternate until the graph is a star forest, which takes about log(n) iterations for a chain of n nodes:
    each node's larger neighbours are reattached to its smallest neighbour, then each task contracts its edges locally.
    """
    edges = _contract_edges(
        edges.selectExpr(
            "greatest(node, parent) AS node", "least(node, parent) AS parent"
        )
    )
    while not _is_star_forest(edges):
        min_parents = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "above")
        with_grandparents = salted_join(edges, min_parents, "parent", spread_by="node")
        edges = _contract_edges(
            with_grandparents.selectExpr("node", "coalesce(above, parent) AS parent")
        )
    return edges.toDF("node", "root")


def _contract_edges(edges: DataFrame) -> DataFrame:
    by_node = edges.repartition("node").sortWithinPartitions("node")
    return checkpoint_to_storage(
        map_batches(by_node, _contract_partition, EDGE_SCHEMA), "links"
    )


def _contract_partition(batches: Batches) -> Iterator[tuple]:
    for table in rebatch_by_key(batches, "node"):
        union_find = UnionFind(np.concatenate([table["node"], table["parent"]]))
        union_find.link(*np.arange(2 * len(table)).reshape(2, -1))
        yield union_find.links()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (node, is_child)")
    role_counts = endpoints.groupBy("node").agg(
        F.expr("sum(is_child) + max(1 - is_child) AS roles")
    )
    return role_counts.filter("roles > 1").count() == 0
