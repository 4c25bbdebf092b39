"""Connected components: distributed graph contraction and in-memory union-find within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenfold.llm.scratch import ScratchSpace

# Edges between duplicates mostly form stars around their smallest node, which these rounds collapse.
ORDERED_ROUNDS = 3
DIGEST_TYPE = "struct<low: long, high: long>"


def hash128(*columns: str) -> Column:
    """Return a 128-bit hash, wide enough to identify values when merging duplicates into one node."""
    return F.struct(
        F.xxhash64(*columns).alias("low"), F.xxhash64(F.lit(1), *columns).alias("high")
    )


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``(node, component)`` for each node connected to another by ``edges (a, b)``.

    Each round maps every node to the minimum of itself and its neighbours, and keeps the edges
    between the contracted nodes. After ``ORDERED_ROUNDS`` rounds, nodes are compared by a new hash
    each round, so that even a long chain shrinks by a constant factor per round. To handle skew, a
    high-degree node's neighbours are pre-aggregated and its edges are split by adaptive query
    execution. Only built-in functions are used.

    Each component is identified by one of its nodes. Self-loops and edges with a null endpoint are
    ignored.
    """
    edges = scratch.table(_to_undirected_edges(edges))
    mappings = []
    while not edges.isEmpty():
        adjacency = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        is_ordered = len(mappings) < ORDERED_ROUNDS
        priority = (
            F.col("other") if is_ordered else F.xxhash64(F.lit(len(mappings)), "other")
        )
        representative = F.min_by("other", priority).alias("component")
        mapping = scratch.table(adjacency.groupBy("node").agg(representative))
        edges = scratch.table(
            _to_undirected_edges(relabel(relabel(edges, "a", mapping), "b", mapping))
        )
        mappings.append(mapping)
    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = scratch.table(relabel(mapping, "component", labels))
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their components, leaving unlabelled nodes unchanged."""
    joined_df = df.join(
        labels.toDF("_node", "_label"), F.col(column) == F.col("_node"), "left"
    )
    return joined_df.withColumn(column, F.coalesce("_label", column)).drop(
        "_node", "_label"
    )


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def with_component_ids(
    nodes: DataFrame, labels: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add ``component_id``, the smallest id in each component, to ``nodes (node, first_id, ...)``."""
    labelled_df = nodes.select("node", "first_id").join(labels, "node")
    min_ids = scratch.table(
        labelled_df.groupBy("component").agg(F.min("first_id").alias("smallest"))
    )
    joined_df = nodes.join(
        labels.join(min_ids, "component").drop("component"), "node", "left"
    )
    return joined_df.withColumn(
        "component_id", F.coalesce("smallest", "first_id")
    ).drop("smallest")


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each pair ``(a[i], b[i])`` and return the smallest member of each element's set."""
    roots = roots.copy()
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
