"""Traverse graphs in which each node has at most one outgoing edge, using pointer jumping (path doubling)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from subledger.operators.joins import filter_by_keys, broadcast_if_small, lookup
from subledger.operators.merging import union_by_name
from subledger.storage.scratch import materialize, materialize_counting


def find_ancestor_paths(edges: DataFrame, max_steps: int) -> DataFrame:
    """Compute ``(id, path, reaches_root)`` from ``(id, parent_id)`` edges with one row per ID.

    ``path`` lists up to ``max_steps`` ancestors, nearest first; nodes in a cycle repeat. Edges to missing nodes
    are ignored. ``reaches_root`` is true if the path ends at a node without a parent.

    Each iteration doubles a path by appending the path of its last node, so 50 steps take 6 joins. Completed paths
    drop out, most of them early. An incomplete path always ends where some path ended in the previous iteration, so
    only those nodes' completed paths are carried forward, and no iteration rereads older results.
    """
    nodes = edges.selectExpr("id AS parent_id", "true AS found")
    initial_paths = lookup(edges, nodes, "parent_id", spread="id").selectExpr(
        "id",
        "IF(found, array(parent_id), array()) AS path",
        "found IS NULL AS reaches_root",
        "false AS is_carried",
    )
    paths, incomplete_count = materialize_counting(initial_paths, "NOT reaches_root")
    completed = []
    while incomplete_count and len(completed) < max_steps.bit_length():
        incomplete = paths.filter("NOT reaches_root").selectExpr(
            "id", "path", "try_element_at(path, -1) AS tip"
        )
        suffixes = filter_by_keys(
            paths.selectExpr("id AS tip", "path AS rest", "reaches_root"),
            incomplete,
            "tip",
        )
        completed.append(paths.filter("reaches_root"))
        extended = lookup(
            incomplete, suffixes, "tip", spread="id", how="inner"
        ).selectExpr(
            "id", "concat(path, rest) AS path", "reaches_root", "false AS is_carried"
        )
        carried_forward = suffixes.filter("reaches_root").withColumn(
            "is_carried", lit(True)
        )
        paths, incomplete_count = materialize_counting(
            extended.union(carried_forward), "NOT reaches_root"
        )
    return (
        union_by_name([*completed, paths])
        .filter("NOT is_carried")
        .select(
            "id",
            F.slice("path", 1, max_steps).alias("path"),
            (col("reaches_root") & (size("path") <= max_steps)).alias("reaches_root"),
        )
    )


def find_chain_roots(edges: DataFrame) -> DataFrame:
    """Resolve ``(id, parent_id)`` edges to ``(id, end_id)``, where ``end_id`` is the node's root at any depth.

    Nodes whose path leads to a cycle or a missing node are omitted. While resolvable paths remain, every iteration
    completes at least one, so the first iteration that completes none leaves only cycles.
    """
    pointers = edges.selectExpr(
        "id", "coalesce(parent_id, id) AS end_id", "parent_id IS NULL AS ended"
    )
    completed = []
    while True:
        pointers, completed_count = materialize_counting(pointers, "ended")
        next_hops = union_by_name([*completed, pointers]).selectExpr(
            "id AS tip", "end_id", "ended"
        )
        completed.append(pointers.filter("ended"))
        if not completed_count:
            return union_by_name(completed).drop("ended")
        incomplete = pointers.filter("NOT ended").selectExpr("id", "end_id AS tip")
        pointers = lookup(incomplete, next_hops, "tip", spread="id", how="inner").drop(
            "tip"
        )


def find_chain_members(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``id`` reachable from ``starts`` along ``(id, next_id)`` edges. Chains must not cycle or merge."""
    visited = [materialize(starts)]
    pointers = materialize(edges.filter("next_id IS NOT NULL"))
    while True:
        new_nodes, new_count = materialize_counting(
            union_by_name(visited).join(pointers, "id").selectExpr("next_id AS id")
        )
        if not new_count:
            return union_by_name(visited)
        visited.append(new_nodes)
        first_hops = pointers.selectExpr("id", "next_id AS via")
        next_hops = pointers.selectExpr("id AS via", "next_id")
        pointers = materialize(
            lookup(first_hops, next_hops, "via", spread="id", how="inner").drop("via")
        )


def traverse_from(starts: DataFrame, edges: DataFrame, max_steps: int) -> DataFrame:
    """Find ancestors and descendants within ``max_steps`` of each ``id`` in ``starts``, along ``(id, parent_id)``.

    Returns ``start_id``, ``id``, ``distance`` and ``is_above``, which is null for the start node. A node in a cycle
    is both an ancestor and a descendant. Only the breadth-first frontier is joined, so the rows shuffled or written
    are proportional to the result size, and a traversal stops as soon as it finds no new nodes.
    """
    frontier = filter_by_keys(edges, starts, "id").selectExpr(
        "id AS start_id",
        "id",
        "parent_id",
        "0 AS distance",
        "boolean(NULL) AS is_above",
        "array(id) AS climbed",
    )
    levels = []
    while True:
        frontier, frontier_size = materialize_counting(frontier)
        levels.append(frontier)
        if not frontier_size or len(levels) > max_steps:
            return union_by_name(levels).select(
                "start_id", "id", "distance", "is_above"
            )
        upward = frontier.filter(
            "is_above IS NOT false AND NOT array_contains(climbed, parent_id)"
        ).selectExpr(
            "start_id",
            "parent_id AS id",
            "true AS is_above",
            "array_append(climbed, parent_id) AS climbed",
        )
        downward = frontier.filter("is_above IS NOT true").selectExpr(
            "start_id", "id AS parent_id", "false is_above"
        )
        parents = lookup(
            upward,
            filter_by_keys(edges, upward, "id"),
            "id",
            spread="start_id",
            how="inner",
        )
        # Each node has one parent, so a downward traversal can only enter a cycle at its start node.
        children = lookup(
            edges, broadcast_if_small(downward), "parent_id", spread="id", how="inner"
        )
        frontier = union_by_name(
            [parents, children.filter("id != start_id")]
        ).withColumn("distance", lit(len(levels)))
