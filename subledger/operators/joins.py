"""Joins and aggregations with size-aware broadcasting and skew handling for hot keys."""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from subledger.storage.scratch import materialize

# Size estimates are based on compressed files; the in-memory hash table can be ten times larger.
BROADCAST_LIMIT_BYTES = 10 * 2**20
# Salts per partition that a hot key would fill. More than one is needed because salts hash unevenly.
SALTS_PER_PARTITION = 16
# This many counters per partition keeps the sketch error below a fifth of a partition's rows.
COUNTERS_PER_PARTITION = 20
# The largest arguments that approx_top_k accepts. They are enough for 50,000 shuffle partitions.
SKETCH_MOST_KEYS = 100_000
SKETCH_MOST_COUNTERS = 1_000_000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which tends to be high: it ignores filters and multiplies join sizes."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _auto_broadcast_threshold(rows: DataFrame) -> int:
    setting = (
        rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
        .strip()
        .lower()
    )
    number, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t"].index(unit)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's estimated size is within ``BROADCAST_LIMIT_BYTES``."""
    return (
        broadcast(table)
        if estimate_size_bytes(table) <= BROADCAST_LIMIT_BYTES
        else table
    )


def materialize_for_size_stats(table: DataFrame) -> DataFrame:
    """Materialize a table estimated above the broadcast threshold, so that join planning uses its actual size.

    Intended for tables that are usually much smaller than their estimate.
    """
    return (
        table
        if estimate_size_bytes(table) <= _auto_broadcast_threshold(table)
        else materialize(table)
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map the ``xxhash64`` of each hot key to the number of shuffle partitions its rows would fill.

    A key is hot if it fills at least half a partition. The number of hot keys is therefore at most twice the
    partition count, and the top-k sketch is sized accordingly.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_keys = min(2 * num_partitions, SKETCH_MOST_KEYS)
    num_counters = min(COUNTERS_PER_PARTITION * num_partitions, SKETCH_MOST_COUNTERS)
    top_keys, total_rows = (
        rows.select(xxhash64(*keys).alias("key_hash"))
        .agg(expr(f"approx_top_k(key_hash, {max_keys}, {num_counters})"), count("*"))
        .first()
    )
    return {
        key_hash: partitions_filled
        for key_hash, row_count in top_keys
        if (partitions_filled := row_count * num_partitions / total_rows) >= 0.5
    }


def _key_hash_in(key_hashes: Iterable[int]) -> Column:
    return expr(
        f"_key_hash IN ({', '.join(f'{key_hash}L' for key_hash in key_hashes)})"
    )


def _salt_count(hot_keys: dict[int, float]) -> Column:
    hashes_by_salt_count = defaultdict(list)
    for key_hash, partitions_filled in hot_keys.items():
        hashes_by_salt_count[
            2 ** math.ceil(math.log2(SALTS_PER_PARTITION * partitions_filled))
        ].append(key_hash)
    return coalesce(
        *(
            when(_key_hash_in(key_hashes), num_salts)
            for num_salts, key_hashes in hashes_by_salt_count.items()
        ),
        lit(1),
    )


def _is_skew_join_enabled(rows: DataFrame) -> bool:
    settings = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(
        rows.sparkSession.conf.get(setting).lower() == "true" for setting in settings
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    *,
    spread: str | Column,
    how: str = "left",
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` that has only a few rows per join key.

    A table within the session's broadcast threshold needs no shuffle. Otherwise adaptive query execution (AQE)
    splits skewed partitions by their measured size. A plain join often does not qualify: both sides must come
    directly from a shuffle, whereas ``table`` is usually an aggregate, and no downstream step may rely on the
    partitioning. Adding a key hash to the join keys guarantees both, since nothing else is partitioned by it.

    If AQE skew joins are disabled, hot keys are detected with a sketch and salted with a hash of ``spread``, a
    column that varies within a key. The matching lookup rows are replicated once per salt.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``; the result always matches a plain join.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    if estimate_size_bytes(table) <= _auto_broadcast_threshold(table):
        return rows.join(table, keys, how)

    key_hash = xxhash64(
        *(col(key).try_cast(rows.schema.toNullable()[key].dataType) for key in keys)
    )
    rows, table = rows.withColumn("_key_hash", key_hash), table.withColumn(
        "_key_hash", key_hash
    )
    if _is_skew_join_enabled(rows):
        return rows.join(table, [*keys, "_key_hash"], how).drop("_key_hash")

    num_salts = _salt_count(find_hot_keys(rows, keys))
    salted = rows.withColumn("_salt", pmod(F.hash(spread), num_salts))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_key_hash", "_salt"], how).drop(
        "_key_hash", "_salt"
    )


def filter_by_keys(
    table: DataFrame, rows: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Semi-join a large table to the keys in ``rows``. A small key set is broadcast to filter at scan time."""
    keys = [on] if isinstance(on, str) else list(on)
    distinct_keys = broadcast_if_small(rows.select(keys).distinct())
    return lookup(
        table, distinct_keys, keys, spread=struct(*table.columns), how="semi"
    ).select(table.columns)


def aggregate_per_key(
    rows: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a chain of aggregations whose grouping columns all include ``key``, using a single shuffle.

    Hot keys skip the repartition by ``key`` to avoid skew. Their rows are shuffled by each aggregation's full
    grouping key as usual, and reduced before the next aggregation.
    """
    if not (hot_keys := find_hot_keys(rows, [key])):
        return aggregate(rows.repartition(key))
    hashed = rows.withColumn("_key_hash", xxhash64(key))
    is_hot = _key_hash_in(hot_keys)
    regular_rows, hot_rows = (
        hashed.filter(condition).drop("_key_hash") for condition in (~is_hot, is_hot)
    )
    return aggregate(regular_rows.repartition(key)).unionByName(aggregate(hot_rows))


def select_flagged_keys(
    rows: DataFrame, flag_col: str, *keys: str | Column
) -> DataFrame:
    """Return the distinct keys with ``flag_col`` set to true, for the right side of a left-join existence check."""
    return rows.select(*keys).distinct().withColumn(flag_col, lit(True))
