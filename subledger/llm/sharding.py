"""Partition a corpus into shards of similar byte size with a k-d tree over its metadata, using only Spark expressions.

Every shard is a bounding box in metadata space, so a reader filtering on language or a length range can prune most
shards. Only the tree, whose size is proportional to the number of shards, is held on the driver. Building it never
shuffles the texts. Each document's shard is computed from its own columns and the ranks of its string values.

Along each dimension a document has a composite key: its coordinate, a hash of its text and a hash of its id.
The hashes break ties, so a split can fall within a heavily skewed value.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    call_function,
    coalesce,
    col,
    get,
    inline,
    lit,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import StringType

from subledger.functions.columns import (
    with_columns_evaluated_once,
    alias_columns,
    or_else,
)
from subledger.llm.columns import let, with_struct_fields
from subledger.operators.joins import lookup
from subledger.operators.ordering import with_row_number
from subledger.storage.scratch import materialize, scratch_scope

ROW_OVERHEAD_BYTES = 8
COORDINATE_BITS, TEXT_BITS, ID_BITS = 20, 22, 20
# Number of key bits resolved by each pass of the median search.
HISTOGRAM_BITS = 12


def _lookup_by_node(values: Mapping[int, int], node: Column) -> Column:
    """Return a node's value, or null. Values are passed as one string literal that is constant-folded into an array."""
    values_csv = ",".join(
        str(values.get(index, "")) for index in range(max(values, default=0) + 1)
    )
    return get(F.split(lit(values_csv), ",").try_cast("array<bigint>"), node)


@dataclass
class _KdTree:
    """A k-d tree rooted at node 1. Node ``n`` routes keys up to its split value to ``2n``, and the rest to ``2n + 1``."""

    shards: dict[int, range]
    axes: dict[int, int] = field(default_factory=dict)
    cuts: dict[int, int] = field(default_factory=dict)

    def open_nodes(self) -> list[int]:
        return [node for node, shard_ids in self.shards.items() if len(shard_ids) > 1]

    def split(self, node: int, axis: int, split_value: int) -> None:
        shard_ids = self.shards.pop(node)
        self.axes[node], self.cuts[node] = axis, split_value
        self.shards |= {
            2 * node: shard_ids[: len(shard_ids) // 2],
            2 * node + 1: shard_ids[len(shard_ids) // 2 :],
        }

    def leaf_of(self, keys: Column) -> Column:
        def descend(node: Column, _: Column) -> Column:
            goes_right = get(
                keys, _lookup_by_node(self.axes, node).cast("int")
            ) > _lookup_by_node(self.cuts, node)
            return coalesce(2 * node + goes_right.cast("int"), node)

        return aggregate(
            array_repeat(lit(0), max(self.shards).bit_length() - 1), lit(1), descend
        )


class _MedianSearch(NamedTuple):
    """A key range containing a weighted median. Of its ``weight`` bytes, ``wanted`` should go to the left child."""

    axis: int
    low: int
    high: int
    weight: int
    wanted: int

    @property
    def within_one_text(self) -> bool:
        return self.low >> ID_BITS == self.high >> ID_BITS

    @property
    def shift(self) -> int:
        """The right shift that maps a key to its bucket. Duplicates share a bucket until only one text is in range."""
        return max(
            (self.high - self.low).bit_length() - HISTOGRAM_BITS,
            0 if self.within_one_text else ID_BITS,
        )

    @property
    def cut(self) -> int:
        return self.high if 2 * self.wanted >= self.weight else self.low - 1


def assign_shards(
    docs_df: DataFrame,
    dimensions: Sequence[str] = ("lang", "n_chars"),
    *,
    target_bytes: int = 2**30,
    shards: int | None = None,
) -> DataFrame:
    """Add or replace ``size`` (UTF-8 bytes of the text plus 8) and the zero-based ``shard``.

    Nodes are split at the weighted median of their widest dimension, relative to the whole corpus, until the leaves
    hold ``target_bytes``. If ``shards`` is given, the target is the total size divided by that count.

    Duplicate texts with the same metadata share a shard if together they fit in one; rows that also have the same
    ``doc_id`` always do. No shard's size differs from the mean by much more than the largest document or unsplit
    group, so with few documents some shards may be empty.

    Dimensions are numbers, timestamps or strings; strings are ranked by their full value. Nulls sort first, ties are
    broken by a hash of the text, and a null text is treated as empty. Empty input returns no rows.
    """
    row = col("row")
    size = (octet_length(or_else(row["text"], "")) + ROW_OVERHEAD_BYTES).cast("bigint")
    tiebreaker = shiftleft(_hash_bits(row["text"], TEXT_BITS), ID_BITS) + _hash_bits(
        row["doc_id"], ID_BITS
    )
    positioned_df = _with_position(docs_df, dimensions)
    with scratch_scope():
        points_df = materialize(
            positioned_df.select("position", *alias_columns(size=size, tie=tiebreaker))
        )
        corpus_stats = points_df.agg(
            *_bounding_box_aggregates("position", len(dimensions))
        ).first()
        shards = shards or math.ceil((corpus_stats.weight or 1) / target_bytes)
        tree = _KdTree({1: range(shards)})
        keys = _build_split_keys(col("position"), col("tie"), corpus_stats)
        keyed_df = materialize(points_df.select("size", keys.alias("keys")))
        _grow_tree(
            tree, keyed_df, len(dimensions), (corpus_stats.weight or 0) // shards
        )
    leaf = let(
        let(
            tiebreaker,
            lambda bits: _build_split_keys(col("position"), bits, corpus_stats),
        ),
        tree.leaf_of,
    )
    shard = _lookup_by_node(
        {node: shard_ids[0] for node, shard_ids in tree.shards.items()}, leaf
    ).cast("int")
    output_row = row.withField("size", col("size")).withField("shard", col("shard"))
    return (
        with_columns_evaluated_once(positioned_df, size=size, shard=shard)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _hash_bits(value: Column, num_bits: int) -> Column:
    return shiftrightunsigned(xxhash64(value), 64 - num_bits)


def _with_position(docs_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Pack each document into the struct ``row`` and add ``position``, one numeric coordinate per dimension."""
    rows_df = docs_df.select(struct("*").alias("row"))
    for axis, name in enumerate(dimensions):
        if isinstance(docs_df.schema[name].dataType, StringType):
            values_df = materialize(
                docs_df.select(col(name).alias("value")).dropna().distinct()
            )
            ranks_df = materialize(
                with_row_number(values_df, [], ["value"], f"axis{axis}")
            )
            rows_df = lookup(
                rows_df.withColumn("value", col("row")[name]),
                ranks_df,
                "value",
                spread="row.doc_id",
            )
        else:
            rows_df = rows_df.withColumn(f"axis{axis}", col("row")[name])
    position = array(
        *(col(f"axis{axis}").cast("double") for axis in range(len(dimensions)))
    )
    return rows_df.select("row", position.alias("position"))


def _bounding_box_aggregates(array_column: str, num_axes: int) -> list[Column]:
    return alias_columns(
        weight=F.sum("size"),
        lows=array(*(F.min(col(array_column)[axis]) for axis in range(num_axes))),
        highs=array(*(F.max(col(array_column)[axis]) for axis in range(num_axes))),
    )


def _build_split_keys(
    position: Column, tiebreaker: Column, corpus_stats: Row
) -> Column:
    def quantize_coordinate(axis: int) -> Column:
        low = lit(corpus_stats.lows[axis]).cast("double")
        high = lit(corpus_stats.highs[axis]).cast("double")
        normalized = try_divide(position[axis] - low, high - low)
        return or_else(
            (1 + normalized * (2**COORDINATE_BITS - 2)).try_cast("bigint"), 0
        )

    return array(
        *(
            shiftleft(quantize_coordinate(axis), TEXT_BITS + ID_BITS) + tiebreaker
            for axis in range(len(corpus_stats.lows))
        )
    )


def _grow_tree(
    tree: _KdTree, points_df: DataFrame, num_axes: int, shard_bytes: int
) -> None:
    """Split all the nodes of a level at once, narrowing their median ranges with one histogram per node per pass."""
    while nodes := tree.open_nodes():
        assigned_df = with_struct_fields(
            points_df, struct(tree.leaf_of(col("keys")).alias("node"))
        )
        boxes = {
            box.node: box
            for box in assigned_df.groupBy("node")
            .agg(*_bounding_box_aggregates("keys", num_axes))
            .collect()
        }
        searches = {
            node: _init_median_search(boxes.get(node), len(tree.shards[node]))
            for node in nodes
        }
        while pending_searches := {
            node: search
            for node, search in searches.items()
            if search.low < search.high
            and not (search.within_one_text and search.weight <= shard_bytes)
        }:
            searches.update(_narrow_median_searches(assigned_df, pending_searches))
        for node, search in searches.items():
            tree.split(node, search.axis, search.cut)


def _init_median_search(box: Row | None, shards: int) -> _MedianSearch:
    if box is None:
        return _MedianSearch(axis=0, low=0, high=0, weight=0, wanted=0)
    widths = [
        (high >> TEXT_BITS + ID_BITS) - (low >> TEXT_BITS + ID_BITS)
        for low, high in zip(box.lows, box.highs)
    ]
    axis = widths.index(max(widths))
    return _MedianSearch(
        axis,
        box.lows[axis],
        box.highs[axis],
        box.weight,
        box.weight * (shards // 2) // shards,
    )


def _narrow_median_searches(
    assigned_df: DataFrame, searches: Mapping[int, _MedianSearch]
) -> Iterable[tuple[int, _MedianSearch]]:
    def get_search_field(name: str) -> Column:
        return _lookup_by_node(
            {node: getattr(search, name) for node, search in searches.items()},
            col("node"),
        )

    buckets_df = (
        assigned_df.withColumn("key", get("keys", get_search_field("axis").cast("int")))
        .filter(col("key").between(get_search_field("low"), get_search_field("high")))
        .groupBy(
            "node",
            call_function(
                "shiftright", "key", get_search_field("shift").cast("int")
            ).alias("bucket"),
        )
        .agg(*alias_columns(low=F.min("key"), high=F.max("key"), weight=F.sum("size")))
    )
    preceding_weight = F.sum("weight").over(
        Window.partitionBy("node").orderBy("bucket")
    ) - col("weight")
    medians_df = buckets_df.withColumn(
        "wanted", get_search_field("wanted") - preceding_weight
    ).filter("wanted >= 0 AND wanted < weight")
    for median in medians_df.collect():
        yield median.node, _MedianSearch(
            searches[median.node].axis,
            median.low,
            median.high,
            median.weight,
            median.wanted,
        )


def with_slots(
    sharded_df: DataFrame, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``slot``, each row's zero-based index within its shard. Rows that tie on ``order_by`` get adjacent slots."""
    packed_df = sharded_df.select(
        "shard", struct(*order_by).alias("order"), struct("*").alias("row")
    )
    numbered_df = with_row_number(packed_df, ["shard"], ["order"], "place")
    return numbered_df.select(
        inline(array(col("row").withField("slot", col("place") - 1)))
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard`` and sorted by ``doc_id`` within each shard.

    Null ids sort first, and rows with duplicate ids are all written. An empty shard has no partition directory.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "doc_id").sortWithinPartitions(
        "shard", "doc_id"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
