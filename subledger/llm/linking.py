"""Link similar members within groups of any size, without enumerating pairs or collecting a group in one task.

Each group is partitioned into tiles of bounded weight, and its most central member, the pivot, is replicated to
every tile. A task compares the members of a tile and emits a spanning forest, which has fewer edges than members.
Members connected to the pivot are thereby connected across all tiles, so a large group of near duplicates takes
linear time. Only stragglers (members not connected to the pivot) are then compared with the group's other tiles,
so that no link is missed.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from subledger.functions.columns import alias_columns
from subledger.llm.tasks import prepare_workers, slice_batch
from subledger.operators.joins import broadcast_if_small, lookup
from subledger.storage.scratch import materialize, materialize_counting

TILE_WEIGHT = 1024
OUTPUT_BATCH_ROWS = 10_000

# (left payloads, right payloads) -> boolean matrix of pairwise similarity
SimilarityPredicate = Callable[[list[bytes], list[bytes]], np.ndarray]

_EDGE_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "node": pa.int64(),
        "root": pa.int64(),
        "straggles": pa.bool_(),
    }
)


def find_spanning_edges(
    members: DataFrame, is_similar: SimilarityPredicate
) -> DataFrame:
    """Return ``(node, root)`` edges with the same connected components as the similar pairs within each group.

    ``members`` has the bigint columns ``group`` and ``node``, a binary ``payload``, a size-based ``weight`` of at
    least 1, and ``centrality``, an estimate of the number of similar members. The estimate only affects performance.
    """
    groups = members.groupBy("group").agg(
        _tile_count("tiles"), max_by("node", "centrality").alias("pivot")
    )
    annotated = lookup(
        members,
        broadcast_if_small(materialize(groups.filter("tiles > 1"))),
        "group",
        spread="node",
    )
    is_pivot = col("node").eqNullSafe(col("pivot"))
    tile_index = explode(
        when(is_pivot, _all_tile_indices("tiles")).otherwise(
            array(_hash_tile_index("tiles"))
        )
    )
    tiled = annotated.select(
        "*", *alias_columns(tile=tile_index, is_pivot=is_pivot, visits=True, hosts=True)
    )
    edges, straggler_count = materialize_counting(
        _link_within_tiles(tiled, is_similar), "straggles"
    )
    if straggler_count:
        stragglers = edges.filter("straggles").select("group", "node")
        edges = edges.unionByName(
            _link_within_tiles(
                _build_straggler_tiles(annotated.filter("tiles > 1"), stragglers),
                is_similar,
            )
        )
    return edges.select("node", "root")


def _tile_count(name: str) -> Column:
    return least(ceil(F.sum("weight") / TILE_WEIGHT), F.count("*")).alias(name)


def _all_tile_indices(count: str) -> Column:
    return sequence(lit(0), col(count) - 1)


def _hash_tile_index(count: str) -> Column:
    return pmod(xxhash64("node"), coalesce(count, lit(1)))


def _build_straggler_tiles(members: DataFrame, stragglers: DataFrame) -> DataFrame:
    """Split each group's stragglers into batches of bounded weight and build one tile per (batch, original tile)."""
    straggler_members = materialize(members.join(stragglers, ["group", "node"], "semi"))
    batch_counts = broadcast_if_small(
        materialize(straggler_members.groupBy("group").agg(_tile_count("parties")))
    )
    probe_df, target_df = (
        lookup(df, batch_counts, "group", spread="node", how="inner")
        for df in (straggler_members, members)
    )
    probe_df = probe_df.select(
        "*",
        *alias_columns(
            home=explode(_all_tile_indices("tiles")),
            party=_hash_tile_index("parties"),
            visits=True,
        ),
    )
    target_df = target_df.select(
        "*",
        *alias_columns(
            home=_hash_tile_index("tiles"),
            party=explode(_all_tile_indices("parties")),
            visits=False,
        ),
    )
    return probe_df.unionByName(target_df).withColumns(
        {
            "tile": expr("home * parties + party"),
            "is_pivot": lit(False),
            "hosts": ~col("visits"),
        }
    )


def _link_within_tiles(df: DataFrame, is_similar: SimilarityPredicate) -> DataFrame:
    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for chunk in slice_batch(batch, "payload"):
                yield from zip(*(column.to_pylist() for column in chunk.columns))

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = []
        for (group, _), tile in groupby(iter_rows(batches), itemgetter(0, 1)):
            _, _, nodes, payloads, is_pivot, is_probe, is_target = zip(*tile)
            left, right = np.flatnonzero(is_probe), np.flatnonzero(is_target)
            sources, targets = np.nonzero(
                is_similar([payloads[i] for i in left], [payloads[i] for i in right])
            )
            roots = _find_component_roots(
                len(nodes), left[sources], right[targets]
            ).tolist()
            pivot_root = roots[is_pivot.index(True)] if any(is_pivot) else None
            for node, root in zip(nodes, roots):
                is_straggler = pivot_root not in (None, root)
                if is_straggler or node != nodes[root]:
                    edges.append(
                        {
                            "group": group,
                            "node": node,
                            "root": nodes[root],
                            "straggles": is_straggler,
                        }
                    )
            if len(edges) >= OUTPUT_BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(edges, _EDGE_SCHEMA)
                edges = []
        yield pa.RecordBatch.from_pylist(edges, _EDGE_SCHEMA)

    prepare_workers(df.sparkSession)
    return (
        df.select("group", "tile", "node", "payload", "is_pivot", "visits", "hosts")
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile", "node")
        .mapInArrow(
            generate_edges, "group long, node long, root long, straggles boolean"
        )
    )


def _find_component_roots(
    count: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the smallest vertex in the connected component of each of the ``count`` vertices."""
    roots = np.arange(count)
    while (is_unmerged := sources != targets).any():
        sources = sources[is_unmerged]
        targets = targets[is_unmerged]
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        sources, targets = roots[sources], roots[targets]
    return roots
