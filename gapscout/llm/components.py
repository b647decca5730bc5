"""Distributed connected components for graphs that do not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.operators.skew import LookupTable
from gapscout.sources.scratch import drop_scratch_table, materialize


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node id in its connected component.

    ``input_edges`` has two columns of numeric node ids; self-loops are ignored. In each iteration, a node
    takes its smallest neighbour as its parent, the edge to that parent is redirected to the grandparent,
    and its other edges are redirected to the parents of their endpoints (Liu and Tarjan, 2019). This
    halves path lengths without increasing the edge count. Each iteration is materialized, and joins on
    skewed parent keys are salted.
    """
    edges = materialize(_orient_edges(input_edges.toDF("one", "other")).distinct())
    while True:
        parents = LookupTable(
            edges.groupBy("node").agg(F.min("lower").alias("parent")), ["node"]
        )
        with_upper_parent = parents.attach_to(edges).selectExpr(
            "node AS upper", "parent AS upper_parent", "lower AS node"
        )
        redirected_edges = parents.attach_to(with_upper_parent).selectExpr(
            "if(node = upper_parent, upper, upper_parent) AS one",
            "coalesce(parent, node) AS other",
            "node != upper_parent OR parent IS NOT NULL AS changed",
        )
        next_edges = materialize(_orient_edges(redirected_edges))
        drop_scratch_table(edges)
        if next_edges.filter("changed").isEmpty():
            drop_scratch_table(next_edges)
            components = parents.table.toDF("node", "root")
            return components.union(
                components.selectExpr("root AS node", "root").distinct()
            )
        drop_scratch_table(parents.table)
        edges = next_edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoint_exprs = ["greatest(one, other) AS node", "least(one, other) AS lower"]
    return edges.filter("one != other").selectExpr(*endpoint_exprs, *edges.columns[2:])
