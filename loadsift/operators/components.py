"""Find the connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loadsift.functions.sql import exprs
from loadsift.scratch import Workspace, materialize


def find_component_roots(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots themselves get no row.

    There is one graph per value of `keys`, and each edge points from a `node` to a smaller `parent`. Each iteration
    links a node's parents to the smallest of them, then applies pointer jumping, which halves the depth of each tree.
    """
    with Workspace(edges.sparkSession) as workspace:
        edges = workspace.save(edges.distinct())
        while not _is_star_forest(edges, keys):
            # Materialize this, since Spark splits a giant component's skewed key only when both join sides are plain shuffles.
            min_parents = workspace.save(
                edges.groupBy(*keys, "node").agg(*exprs("min(parent) AS least"))
            )
            relinked = edges.join(min_parents, [*keys, "node"]).selectExpr(
                *keys, "IF(parent = least, node, parent) AS node", "least AS parent"
            )
            grandparents = min_parents.selectExpr(
                *keys, "node AS parent", "least AS grandparent"
            )
            with_grandparent = relinked.join(grandparents, [*keys, "parent"], "left")
            edges = workspace.save(
                with_grandparent.selectExpr(
                    *keys, "node", "coalesce(grandparent, parent) AS parent"
                ).distinct()
            )
        return materialize(edges.withColumnRenamed("parent", "root"))


def _is_star_forest(edges: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        *keys, "stack(2, node, true, parent, false) AS (member, is_child)"
    )
    degrees = endpoints.groupBy(*keys, "member").agg(
        *exprs("count(*) AS edges", "bool_or(is_child) AS is_child")
    )
    return degrees.filter("is_child AND edges > 1").isEmpty()
