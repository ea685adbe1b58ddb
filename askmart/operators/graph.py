"""Iterative graph algorithms on edge tables.

Each iteration is written to shared storage, so query plans stay short and a lost executor costs at
most one iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from askmart.operators.joins import join_dimension
from askmart.operators.skew import Salting
from askmart.sources.files import iterate, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of undirected edges ``(a, b)`` with its ``component``, a member's id.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the
    neighbour with the lowest hash, until no edge is left. The graph shrinks by a constant factor
    per step on average, so even one long chain takes only a logarithmic number of steps.
    """
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_find_min_neighbours(edges, seed=len(mappings))))
        edges = materialize(_contract_edges(edges, mappings[-1]))

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "final")
        joined = join_dimension(mapping, final_labels, "component", "node")
        components = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("name"))
        for endpoint in "ab"
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("lower")
    )
    return candidates.groupBy("node").agg(F.min("lower")["name"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = join_dimension(edges, mapping.toDF("a", "new_a"), "a", "b")
    relabelled = join_dimension(
        relabelled, mapping.toDF("b", "new_b"), "b", "a", probe=edges
    )
    endpoints = [
        least("new_a", "new_b").alias("a"),
        greatest("new_a", "new_b").alias("b"),
    ]
    return relabelled.filter(col("new_a") != col("new_b")).select(*endpoints).distinct()


def page_rank(edges: DataFrame, damping: float, iterations: int) -> DataFrame:
    """Run PageRank on edges ``(source, target, weight)``, starting from equal ranks that sum to 1.

    Returns ``node``, ``out_weight``, ``in_weight`` and ``rank``. A dangling node distributes its
    rank across all nodes. Every rank is therefore a common base plus the inflow from incoming
    edges, and only the inflow needs a table: an iteration is one join and one aggregation.
    Sort-merge joins are used because a broadcast would collect all ranks in every iteration.
    """
    edges = materialize(edges)
    nodes = materialize(_sum_node_weights(edges))
    node_count = nodes.count()
    if node_count == 0:
        return nodes.withColumn("rank", lit(0.0))

    salting = Salting.measure(edges, "source")
    out_weights = salting.replicate(
        nodes.select(col("node").alias("source"), "out_weight")
    )
    # Persist the edges partitioned and sorted by the join key to avoid shuffling them again.
    transitions = (
        salting.scatter(edges, "target")
        .join(out_weights.hint("merge"), salting.join_keys)
        .select(
            *salting.join_keys, "target", expr("weight / out_weight").alias("share")
        )
        .repartition(*salting.join_keys)
        .sortWithinPartitions(*salting.join_keys)
        .persist()
    )
    damped_inflow = damping * zeroifnull("inflow")

    def compute_rank(inflow: DataFrame) -> Column:
        return (
            inflow.agg((1 - zeroifnull(F.sum(damped_inflow))) / node_count).scalar()
            + damped_inflow
        )

    def propagate_ranks(inflow: DataFrame) -> DataFrame:
        source_inflow = salting.replicate(inflow.withColumnRenamed("node", "source"))
        target = col("target").alias("node")
        by_target = transitions.join(
            source_inflow.hint("merge"), salting.join_keys, "left"
        ).groupBy(target)
        return by_target.agg(F.sum(col("share") * compute_rank(inflow)).alias("inflow"))

    try:
        empty_inflow = nodes.select("node", lit(0.0).alias("inflow")).limit(0)
        inflow = iterate(empty_inflow, propagate_ranks, iterations)
    finally:
        transitions.unpersist()
    ranked = nodes.join(inflow.hint("merge"), "node", "left")
    return ranked.withColumn("rank", compute_rank(inflow)).drop("inflow")


def _sum_node_weights(edges: DataFrame) -> DataFrame:
    endpoints = edges.unpivot("weight", ["source", "target"], "end", "node")
    is_outgoing = col("end") == "source"
    return endpoints.groupBy("node").agg(
        F.sum(when(is_outgoing, col("weight")).otherwise(0)).alias("out_weight"),
        F.sum(when(is_outgoing, 0).otherwise(col("weight"))).alias("in_weight"),
    )
