"""Connected components of an edge table, computed by union-find with iterative joins.

Each iteration attaches every root to its lowest neighbour (union), compresses paths by pointer jumping (find)
and keeps only the edges between different trees. A component's tree count at least halves every two iterations.
Minima use partial aggregation, and every join reads materialized tables so that Spark can split skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from custody_ledger.llm.staging import Workspace


def find_roots(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Given edges (``a``, ``b``), map each non-root ``node`` to its ``root``, the lowest node in its component."""
    edges_df = workspace.table(_normalize_edges(edges_df))
    forest_df = edges_df.limit(0).toDF("node", "root")
    while not edges_df.isEmpty():
        parents_df = _compress_paths(
            workspace.table(edges_df.groupBy("a").agg(F.min("b")).toDF("node", "root")),
            workspace,
        )
        edges_df = workspace.table(
            _normalize_edges(
                _replace_with_parent(
                    _replace_with_parent(edges_df, "a", parents_df), "b", parents_df
                )
            )
        )
        forest_df = (
            parents_df
            if forest_df.isEmpty()
            else workspace.table(
                _replace_with_parent(forest_df, "root", parents_df).unionByName(
                    parents_df
                )
            )
        )
    return forest_df


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a <> b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _replace_with_parent(
    df: DataFrame, node_col: str, forest_df: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its parent in ``forest_df``, if it has one."""
    joined_df = df.join(forest_df.toDF(node_col, "above"), node_col, "left")
    return joined_df.withColumn(node_col, coalesce("above", node_col)).select(
        *df.columns
    )


def _compress_paths(forest_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Point every node at the root of its tree, halving the depth in each pass."""
    while True:
        joined_df = forest_df.join(forest_df.toDF("root", "above"), "root", "left")
        updated_df = workspace.table(
            joined_df.selectExpr(
                "node", "coalesce(above, root) AS root", "isnotnull(above) AS moved"
            )
        )
        forest_df = updated_df.drop("moved")
        if updated_df.filter("moved").isEmpty():
            return forest_df
