"""Matching rows between two datasets without enumerating all candidate pairs."""

from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from subledger.functions.numbers import floor_div
from subledger.operators.components import connected_components
from subledger.operators.joins import lookup
from subledger.operators.merging import union_by_name
from subledger.operators.ordering import first_per_key, running_min, top_per_key
from subledger.storage.scratch import materialize, materialize_counting

# Maximum number of requests processed sequentially per connected component in one pass.
SERVED_IN_ORDER = 1000


def first_come_matching(
    requests: DataFrame, left: str, right: str, turn: str
) -> DataFrame:
    """Compute a greedy bipartite matching: in ``turn`` order, accept each request whose endpoints are both unmatched.

    ``turn`` must be unique. Two strategies alternate until no requests are pending, and requests that conflict with
    new matches are dropped after each pass. The first accepts every request that is the earliest at both endpoints,
    which resolves a high-degree node at once. It would only shorten a chain of conflicts by one link per pass, so
    the second processes the earliest requests of each connected component sequentially.
    """
    pending = materialize(requests.groupBy(left, right).agg(F.min(turn).alias(turn)))
    matches = []
    for match_fn in cycle([_match_mutually_earliest, _match_by_component]):
        matches.append(materialize(match_fn(pending, left, right, turn)))
        for endpoint in (left, right):
            pending = lookup(
                pending, matches[-1].select(endpoint), endpoint, spread=turn, how="anti"
            )
        pending, pending_count = materialize_counting(pending)
        if not pending_count:
            return union_by_name(matches)


def _match_mutually_earliest(
    requests: DataFrame, left: str, right: str, turn: str
) -> DataFrame:
    earliest_per_right = requests.groupBy(right).agg(F.min(turn).alias(turn))
    return first_per_key(requests, [left], [turn]).join(
        earliest_per_right, [right, turn], "semi"
    )


def _match_by_component(
    requests: DataFrame, left: str, right: str, turn: str
) -> DataFrame:
    def accept_if_unmatched(matches: Column, request: Column) -> Column:
        has_conflict = array_contains(matches[left], request[left]) | array_contains(
            matches[right], request[right]
        )
        return when(has_conflict, matches).otherwise(concat(matches, array(request)))

    # A hash collision between endpoints merges their components, which does not change the result.
    edges = requests.withColumns(
        {"node": xxhash64(lit(0), left), "other": xxhash64(lit(1), right)}
    )
    with_roots = lookup(
        edges, connected_components(edges.select("node", "other")), "node", spread=turn
    )
    earliest = top_per_key(
        with_roots.withColumn("root", coalesce("root", "node")),
        ["root"],
        [turn],
        SERVED_IN_ORDER,
    )
    queues = earliest.groupBy("root").agg(
        sort_array(collect_list(struct(turn, left, right))).alias("queue")
    )
    return queues.select(
        inline(aggregate("queue", F.slice("queue", 1, 0), accept_if_unmatched))
    )


def min_within_distance(probes: DataFrame, points: DataFrame, reach: int) -> DataFrame:
    """For each probe ``(probe_id, key, at)``, return the minimum ``value`` of matching points ``(key, at, value)``.

    A point matches if it has the same key and its integer ``at`` differs by at most ``reach``. The result has
    ``probe_id`` and ``value``, which is null if no point matches.

    The ``at`` axis is split into buckets as wide as a probe's range, so every range is a suffix of one bucket
    plus a prefix of the next. A running minimum in each direction then resolves all probes in a bucket.
    """
    boundary = col("at") + col("direction") * col("offset")
    bucketed = (
        union_by_name(
            [
                points.withColumn("offset", lit(0)),
                probes.withColumn("offset", lit(reach)),
            ]
        )
        .withColumn("direction", explode(lit([1, -1])))
        .withColumns(
            {
                "bucket": floor_div(boundary, max(2 * reach, 1)),
                "at": col("direction") * boundary,
            }
        )
    )
    running_minima = running_min(
        bucketed,
        ["key", "bucket", "direction"],
        ["at", asc_nulls_first("probe_id")],
        "value",
    )
    return (
        running_minima.filter("probe_id IS NOT NULL")
        .groupBy("probe_id")
        .agg(F.min("value").alias("value"))
    )
