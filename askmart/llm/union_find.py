"""Connected components of a document graph using partition-local union-find."""

import math
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, explode

from askmart.llm.batches import Batches
from askmart.operators.graph import connected_components
from askmart.operators.joins import join_dimension
from askmart.sources.files import Store


class UnionFind:
    """Disjoint sets of integers, each rooted at its smallest member."""

    def __init__(self):
        self.parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        """Return the root of a node's set, applying path halving."""
        parents = self.parents
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    def union(self, a: int, b: int) -> bool:
        """Merge the sets of two nodes and return whether they were previously disjoint."""
        min_root, max_root = sorted((self.find(a), self.find(b)))
        self.parents[max_root] = min_root
        return min_root != max_root


def find_connected_components(
    edges: DataFrame, store: Store, links_at_once: int = 250_000
) -> DataFrame:
    """Label each ``doc_id`` with its ``component``, the smallest id it is connected to.

    ``edges`` ``(a, b)`` should already be materialised. Union-find first runs on chunks of about
    ``links_at_once`` edges without a shuffle. A document with different roots in different chunks
    yields edges between those roots, and this smaller graph is then contracted.
    """
    num_partitions = max(math.ceil(edges.count() / links_at_once), 1)
    find_roots = partial(_find_batch_roots, links_at_once=links_at_once)
    local_roots = edges.coalesce(num_partitions).mapInArrow(
        find_roots, "doc_id long, root long"
    )
    root_aggs = [F.min("root").alias("root"), collect_set("root").alias("roots")]
    doc_roots = store(local_roots.groupBy("doc_id").agg(*root_aggs))
    root_edges = doc_roots.select(
        col("root").alias("a"), explode("roots").alias("b")
    ).filter("a != b")
    if root_edges.isEmpty():
        return doc_roots.select("doc_id", col("root").alias("component"))

    components = store(
        connected_components(root_edges.distinct()).toDF("root", "merged")
    )
    min_roots = store(components.groupBy("merged").agg(F.min("root").alias("smallest")))
    labelled = join_dimension(
        doc_roots,
        store(join_dimension(components, min_roots, "merged", "root")),
        "root",
        "doc_id",
    )
    return store(
        labelled.select("doc_id", coalesce("smallest", "root").alias("component"))
    )


def _find_batch_roots(batches: Batches, links_at_once: int) -> Batches:
    edges = (edge for batch in batches for edge in zip(*batch.to_pydict().values()))
    while chunk := list(islice(edges, links_at_once)):
        union_find = UnionFind()
        for a, b in chunk:
            union_find.union(a, b)
        nodes = list(union_find.parents)
        yield pa.record_batch(
            {"doc_id": nodes, "root": [union_find.find(node) for node in nodes]}
        )
