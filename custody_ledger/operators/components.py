"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm needs
few iterations even for long chains, never increases the edge count, and computes minima with partial
aggregation, so high-degree nodes do not cause task skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from custody_ledger.functions.sql import named_exprs
from custody_ledger.operators.skew import salted_join
from custody_ledger.sources.scratch import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` that has an edge to another node, with its ``component`` ID (the minimum node)."""
    parent_edges = edges.filter(f"{src_col} <> {dst_col}").selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS parent",
    )
    parent_edges = materialize(parent_edges.distinct())
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(_small_star(materialize(_large_star(parent_edges))))
    return parent_edges.selectExpr(
        "explode(array(node, parent)) AS node", "parent AS component"
    ).distinct()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*named_exprs(lowest="min(parent)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_parents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = salted_join(edges, min_parents, ["parent"], "left")
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(edges, _get_min_parents(edges), ["node"])
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edge."""
    endpoints = edges.selectExpr("posexplode(array(parent, node)) AS (is_child, node)")
    degrees = endpoints.groupBy("node").agg(
        *named_exprs(edges="count(*)", parents="sum(is_child)")
    )
    return degrees.filter("parents > 0 AND edges > 1").isEmpty()
