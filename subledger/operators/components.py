"""Connected components for graphs of any size and topology."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, greatest, least

from subledger.operators.joins import lookup
from subledger.storage.scratch import (
    materialize,
    materialize_counting,
    materialize_result,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute ``(node, root)`` from a two-column edge list, where ``root`` is the component's minimum node.

    Root nodes have no row of their own. Edges are undirected and may be duplicated; self-loops and edges with a
    null endpoint are ignored.

    Each node takes its minimum neighbor as its parent. Each iteration then reconnects edges to their endpoints'
    parents and shortcuts parent edges to the grandparent, until only edges to roots remain (based on Liu and
    Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components"). The edge count never grows, the
    number of iterations is polylogarithmic even on a chain, and no task collects a node's adjacency list.
    """
    normalized_edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    return materialize_result(
        edges.sparkSession,
        lambda: _contract_edges(materialize(normalized_edges.distinct())),
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    changed = True
    while changed:
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        with_parents = lookup(edges, parents, "node", spread="root")
        relinked = lookup(
            with_parents, parents.toDF("root", "above"), "root", spread="node"
        ).selectExpr(
            "IF(root = parent, node, parent) AS a",
            "coalesce(above, root) AS b",
            "root != parent OR above IS NOT NULL AS moved",
        )
        edges, changed = materialize_counting(
            relinked.filter("a != b")
            .groupBy(greatest("a", "b").alias("node"), least("a", "b").alias("root"))
            .agg(bool_or("moved").alias("moved")),
            "moved",
        )
    return edges.select("node", "root")
