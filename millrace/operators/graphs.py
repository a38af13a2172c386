"""Hierarchy traversal and connected components, with an iteration count logarithmic in graph depth.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation
after executor loss to one iteration.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from millrace.operators.joins import salted_join
from millrace.session import materialize


def find_roots(nodes: DataFrame, summed: Sequence[str] = ()) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``node`` by following ``parent`` pointers.

    A node with a null or unknown parent is a root. Each ``summed`` column is returned as
    ``own_<name>`` (the node's value) and ``tree_<name>`` (the sum over the node and all its
    descendants). Nodes in or below a cycle have only their own values.

    Uses pointer jumping: after k iterations, a node points to its ancestor 2**k levels up and has
    summed its descendants fewer than 2**k levels down. If an iteration resolves no new nodes, all
    remaining nodes are in or below a cycle.
    """
    nodes = materialize(nodes)
    parent_lookup = nodes.select(col("node").alias("parent"), col("node").alias("up"))
    is_resolved = col("up").isNull()
    initial_state = salted_join(
        nodes, parent_lookup, ["parent"], "left", spread_by=["node"]
    ).select(
        "node",
        "up",
        when(is_resolved, col("node")).alias("root"),
        (~is_resolved).cast("bigint").alias("depth"),
        *summed,
    )
    # Each iteration contains only the nodes left unresolved by the previous one.
    iterations = [materialize(initial_state)]
    state, previous_remaining = iterations[0], None
    while (remaining := iterations[-1].where(~is_resolved).count()) not in (
        0,
        previous_remaining,
    ):
        iterations.append(
            materialize(
                _jump_pointers(iterations[-1].where(~is_resolved), state, summed)
            )
        )
        state = reduce(
            DataFrame.unionByName,
            [df.where(is_resolved) for df in iterations[:-1]],
            iterations[-1],
        )
        previous_remaining = remaining

    has_root = col("root").isNotNull()
    node_roots = state.select(
        "node", "root", when(has_root, col("depth")).cast("int").alias("depth")
    )
    if not summed:
        return node_roots
    partial_sums = [
        df.where(~is_resolved).select(col("up").alias("node"), *summed)
        for df in iterations
    ]
    own_values = nodes.drop("parent").withColumn("_own", lit(True))
    contributions = reduce(DataFrame.union, partial_sums).unionByName(
        own_values, allowMissingColumns=True
    )
    sums = contributions.groupBy("node").agg(
        *(F.max(when(col("_own"), col(name))).alias(f"own_{name}") for name in summed),
        *(F.sum(name).alias(f"tree_{name}") for name in summed),
    )
    acyclic_totals = {
        f"tree_{name}": when(has_root, col(f"tree_{name}")) for name in summed
    }
    return node_roots.join(sums, "node").withColumns(acyclic_totals)


def _jump_pointers(
    unresolved_df: DataFrame, state: DataFrame, summed: Sequence[str]
) -> DataFrame:
    """Run one pointer-jumping iteration, replacing each unresolved node's pointer with its target's pointer."""
    ancestors = state.select(
        col("node").alias("up"), struct("up", "root", "depth").alias("above")
    )
    advanced_df = salted_join(
        unresolved_df, ancestors, ["up"], "inner", spread_by=["node"]
    ).select(
        "node",
        "above.up",
        "above.root",
        (col("depth") + col("above.depth")).alias("depth"),
        *summed,
    )
    if not summed:
        return advanced_df
    sums = struct(*(F.sum(name).alias(name) for name in summed))
    descendant_sums = unresolved_df.groupBy(col("up").alias("node")).agg(
        sums.alias("below")
    )
    updated_sums = {name: col(name) + zeroifnull(f"below.{name}") for name in summed}
    return (
        advanced_df.join(descendant_sums, "node", "left")
        .withColumns(updated_sums)
        .drop("below")
    )


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``a``-``b`` with its component's minimum node as ``leader``.

    Leaders are omitted from the result. Implements the alternating algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which never increases the edge count.
    """
    directed_edges = input_edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("peer")
    )
    edges = materialize(directed_edges.where(col("node") != col("peer")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.withColumnRenamed("peer", "leader")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("peer", "node"))


def _with_min_neighbor(edges: DataFrame, neighbor_edges: DataFrame) -> DataFrame:
    min_neighbors = neighbor_edges.groupBy("node").agg(F.min("peer").alias("least"))
    return salted_join(edges, min_neighbors, ["node"], "left", spread_by=["peer"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    reversed_edges = edges.select(col("peer").alias("node"), col("node").alias("peer"))
    return _with_min_neighbor(reversed_edges, edges).select(
        col("peer").alias("node"), coalesce("least", "node").alias("peer")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    source_node = when(col("peer") == col("least"), col("node")).otherwise(col("peer"))
    joined_df = _with_min_neighbor(edges, edges)
    return joined_df.select(
        source_node.alias("node"), col("least").alias("peer")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbor has exactly one neighbor."""
    is_violation = (count("*") > 1) & bool_or(col("peer") < col("node"))
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_violation.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )
