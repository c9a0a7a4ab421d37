"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, lit

from lakemirror.llm.tables import Store
from lakemirror.operators.skew import join_skewed


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its connected component.

    ``edges`` has two integer columns. Self-loops are ignored. Every edge is directed from the
    larger node to the smaller, its parent. Each iteration links a node's other parents to its
    smallest parent, then repoints the node to that parent's smallest parent (pointer jumping). The
    edge count never grows, and path lengths halve until every component is a star.
    """
    directed_edges = edges.toDF("a", "b").where("a != b")
    directed_edges = directed_edges.selectExpr(
        "greatest(a, b) as node", "least(a, b) as parent"
    )
    current = store(directed_edges.distinct().withColumn("moved", lit(True)))
    while not current.where("moved").isEmpty():
        current = store(_contract_edges(current, store))
    roots = current.selectExpr("parent as node", "parent as root").distinct()
    return current.selectExpr("node", "parent as root").unionByName(roots)


def _contract_edges(edges: DataFrame, store: Store) -> DataFrame:
    aggregates = (F.min("parent").alias("lowest"), count("*").alias("parents"))
    nodes = store(edges.groupBy("node").agg(*aggregates))
    parent_edges = (
        join_skewed(
            edges, nodes.where("parents > 1"), "node", "parent", counted_in="parents"
        )
        .where("parent != lowest")
        .selectExpr("parent as node", "lowest as parent", "true as moved")
    )
    grandparents = nodes.selectExpr("node as lowest", "lowest as lower")
    shortcut_edges = join_skewed(
        nodes, grandparents, "lowest", "node", "left"
    ).selectExpr(
        "node", "coalesce(lower, lowest) as parent", "lower is not null as moved"
    )
    grouped_edges = parent_edges.unionByName(shortcut_edges).groupBy("node", "parent")
    return grouped_edges.agg(bool_or("moved").alias("moved"))
