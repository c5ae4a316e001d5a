"""Strongly connected components of a directed graph, computed without building the transitive closure.

Each iteration first prunes edges that cannot be on a cycle. It then gives every node two labels: the minimum node
it can reach (forward) and the minimum node that can reach it (backward). If the labels match, the node belongs to
that label's component. Members of any other component share both labels, so edges between differently labeled nodes
are dropped, and the next iteration processes all remaining subgraphs in parallel (based on Fleischer, Hendrickson
and Pinar, "On Identifying Strongly Connected Components in Parallel"). No intermediate table exceeds
2 * (nodes + edges) rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from subledger.functions.columns import alias_columns
from subledger.operators.chains import find_chain_roots
from subledger.operators.joins import lookup
from subledger.operators.merging import union_by_name
from subledger.storage.scratch import (
    materialize,
    materialize_counting,
    materialize_result,
)

# Repeat pruning while a pass retains less than this fraction of the edges.
REPRUNE_THRESHOLD = 0.75


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each node that shares a cycle with another node.

    ``edges`` has two bigint columns: source and target. ``root`` is the minimum node id in the component. Duplicate
    edges are allowed; self-loops and edges with a null endpoint are ignored. Paths and simple cycles of any length
    take a logarithmic number of passes.
    """

    def compute_components() -> DataFrame:
        pairs = (
            edges.toDF("a", "b")
            .filter("a != b")
            .selectExpr("bigint(a)", "bigint(b)")
            .distinct()
        )
        # xxhash64 is collision-free on bigints. It distributes the minima evenly, regardless of id order along a path.
        hashed_edges = materialize(
            pairs.selectExpr(
                "a",
                "xxhash64(a) AS source",
                "xxhash64(b) AS target",
                "a < b AS rises",
                "0L AS part",
            )
        )
        active_edges = hashed_edges.drop("a")
        resolved = [
            hashed_edges.limit(0).selectExpr("source AS node", "target AS ahead")
        ]
        while (active_edges := _prune_acyclic_edges(active_edges)) is not None:
            labels = _propagate_min_labels(active_edges)
            resolved.append(labels.filter("ahead = behind"))
            subgraphs = labels.filter("ahead != behind").selectExpr(
                "node", "xxhash64(ahead, behind) AS part"
            )
            out_edges = lookup(
                active_edges.drop("part"),
                subgraphs.toDF("source", "part"),
                "source",
                spread="target",
                how="inner",
            )
            active_edges = lookup(
                out_edges,
                subgraphs.toDF("target", "part"),
                ["target", "part"],
                spread="source",
                how="semi",
            )
        members = (
            hashed_edges.selectExpr("a", "source AS node")
            .distinct()
            .join(union_by_name(resolved), "node")
        )
        roots = (
            members.groupBy("ahead")
            .agg(*alias_columns(root=F.min("a"), size=count("*")))
            .filter("size > 1")
        )
        return lookup(members, roots, "ahead", spread="a", how="inner").selectExpr(
            "a AS node", "root"
        )

    return materialize_result(edges.sparkSession, compute_components)


def _prune_acyclic_edges(edges: DataFrame) -> DataFrame | None:
    """Prune edges that are not on a cycle, returning None if no edges remain. Some acyclic edges may be retained.

    A cycle has both ascending and descending edges by id, so a subgraph with only one kind is dropped entirely.
    """
    mixed_subgraphs = (
        edges.groupBy("part")
        .agg(expr("any(rises) AND any(NOT rises) AS is_mixed"))
        .filter("is_mixed")
    )
    edges, edge_count = materialize_counting(
        lookup(edges, mixed_subgraphs, "part", spread="source", how="semi")
    )
    while edge_count:
        previous_count = edge_count
        for source_col, target_col in (("source", "target"), ("target", "source")):
            edges, edge_count = materialize_counting(
                _prune_dead_ends(edges, source_col, target_col)
            )
            if not edge_count:
                return None
        if edge_count >= REPRUNE_THRESHOLD * previous_count:
            return edges
    return None


def _prune_dead_ends(edges: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Drop edges into sinks and into non-branching paths of any length that end at a sink."""
    out_degrees = (
        edges.selectExpr(
            f"stack(2, {source_col}, {target_col}, {target_col}, NULL) AS (id, next_id)"
        )
        .groupBy("id")
        .agg(*alias_columns(parent_id=F.max("next_id"), ways=count("next_id")))
    )
    dead_ends = find_chain_roots(out_degrees.filter("ways <= 1")).selectExpr(
        f"id AS {target_col}"
    )
    return lookup(edges, dead_ends, target_col, spread=source_col, how="anti")


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its minimum descendant (``ahead``) and ancestor (``behind``), including itself.

    Each pass takes the minimum over the neighbors' labels and the label of the node's current label (pointer
    jumping). The jump skips the distance already covered, so the propagation distance grows geometrically.
    """
    neighbors = edges.selectExpr(
        "stack(2, true, source, target, false, target, source) AS (forward, node, via)"
    )
    labels = materialize(
        neighbors.selectExpr(
            "forward", "stack(2, node, least(node, via), via, via) AS (node, label)"
        )
        .groupBy("forward", "node")
        .agg(F.min("label").alias("label"))
    )
    changed = True
    while changed:
        pointers = union_by_name(
            [
                neighbors,
                labels.selectExpr("forward", "node", "label AS via", "label AS old"),
            ]
        )
        candidates = lookup(
            pointers,
            labels.selectExpr("forward", "node AS via", "label"),
            ["forward", "via"],
            spread="node",
        )
        new_labels = candidates.groupBy("forward", "node").agg(
            *alias_columns(label=F.min("label"), old=F.min("old"))
        )
        labels, changed = materialize_counting(new_labels, "label < old")
    label_aggs = alias_columns(
        ahead=expr("min(IF(forward, label, NULL))"),
        behind=expr("min(IF(forward, NULL, label))"),
    )
    return materialize(labels.groupBy("node").agg(*label_aggs))
