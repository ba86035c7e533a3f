"""Record linkage using connected components over shared attribute values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starwright.operators.joins import lookup
from starwright.session import checkpoint


def build_edges_by_value(
    df: DataFrame, node_col: str, value_col: str, max_holders: int | None = None
) -> DataFrame:
    """Build ``node, other`` edges between nodes that share a non-null value in ``value_col``.

    Each node is linked only to the minimum node with that value, which connects them all without
    generating every pair. Values shared by more than ``max_holders`` nodes are ignored as placeholders.
    """
    node_values = df.select(col(node_col).alias("node"), value_col).filter(
        col(value_col).isNotNull()
    )
    value_stats = node_values.groupBy(value_col).agg(
        F.min("node").alias("other"), count("*").alias("holders")
    )
    value_stats = value_stats.filter("holders > 1")
    if max_holders is not None:
        value_stats = value_stats.filter(col("holders") <= max_holders)
    return (
        lookup(node_values, value_stats, [value_col])
        .filter("node <> other")
        .select("node", "other")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node, where the root is its component's minimum node.

    This is the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows, no task holds an entire component, and a path
    of n nodes converges in about log n iterations.
    """
    directed_edges = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = checkpoint(directed_edges.filter("node <> other").distinct())
    while not _has_converged(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges.withColumnRenamed("other", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(edges, _min_neighbours(edges), {"other": "node"})
    return joined.selectExpr("node", "coalesce(lowest, other) AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = lookup(edges, _min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with a single edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, other, 0) AS (node, leads_down)")
    degrees = endpoints.groupBy("node").agg(
        F.max("leads_down").alias("leads_down"), count("*").alias("n")
    )
    return degrees.filter("leads_down = 1 AND n > 1").count() == 0
