"""Split oversized LSH buckets without losing similar pairs, using size and prefix filtering.

Documents built from the same template share many buckets without being similar. With every set sorted by ascending
shingle frequency, the first shingle that two similar sets share must be followed by enough shingles in both to reach
the required overlap (see Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection"). Template
shingles sort too late to qualify, so such documents are only grouped when they share a rare shingle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    row_number,
    size,
    sort_array,
    xxhash64,
)

from subledger.functions.columns import alias_columns
from subledger.operators.joins import lookup
from subledger.storage.scratch import materialize


def split_by_prefixes(
    shingle_sets: DataFrame, min_percent: int, max_group_size: int
) -> tuple[DataFrame, DataFrame]:
    """Group ``(node, shingles)`` rows by shared prefix shingles.

    Returns ``(group, node)`` rows for groups of up to ``max_group_size`` members, and the ``node`` of each unsplit
    set. Two sets with Jaccard similarity of at least ``min_percent`` either share a group or are both unsplit.
    """
    node_shingles = materialize(shingle_sets).select(
        "node", *alias_columns(size=size("shingles"), shingle=explode("shingles"))
    )
    shared_shingles = materialize(
        node_shingles.groupBy("shingle").count().filter("count > 1")
    )
    remaining = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "shingle")
    )
    prefixes = materialize(
        lookup(node_shingles, shared_shingles, "shingle", spread="node", how="inner")
        .withColumn("remaining", remaining)
        .filter(f"100L * remaining >= {min_percent}L * size")
        .selectExpr(
            "node",
            "shingle",
            "size",
            f"{100 + min_percent}L * remaining div {min_percent} - size AS reach",
        )
    )
    # ``reach`` is the size of the largest set that can still be similar if this is the rarest shingle the two share.
    bounds = prefixes.groupBy("shingle").agg(
        *alias_columns(least_size=F.min("size"), most_reach=F.max("reach"))
    )
    within_bounds = lookup(prefixes, bounds, "shingle", spread="node").filter(
        "size <= most_reach AND reach >= least_size"
    )
    candidates = materialize(within_bounds.select("shingle", "node"))
    counts = materialize(candidates.groupBy("shingle").count().filter("count > 1"))
    with_counts = lookup(candidates, counts, "shingle", spread="node", how="inner")
    is_small = col("count") <= max_group_size
    groups = (
        with_counts.filter(is_small)
        .groupBy("shingle")
        .agg(sort_array(collect_list("node")).alias("nodes"))
    )
    return (
        groups.select("nodes")
        .distinct()
        .select(*alias_columns(group=xxhash64("nodes"), node=explode("nodes"))),
        with_counts.filter(~is_small).select("node").distinct(),
    )
