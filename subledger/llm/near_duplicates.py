"""Group near-duplicate documents using b-bit MinHash.

1. The first scan sketches every text. Texts with identical words are deduplicated into a single node.
2. Nodes that share a band hash are LSH candidates. Oversized buckets, caused by templated text, are first split by
   ``prefixes``. Candidates with sufficiently similar packed signatures are connected into neighbourhoods.
3. A second scan fetches the texts of only those nodes, once each, and links are verified by exact comparison within
   each neighbourhood. The connected components of the verified links are the duplicate groups.

Buckets and neighbourhoods may be of any size; see ``linking`` for how they are processed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    min_by,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from subledger.functions.columns import alias_columns
from subledger.llm.columns import document_key, key_by_document
from subledger.llm.linking import find_spanning_edges
from subledger.llm.minhash import SKETCH_SCHEMA, MinHash
from subledger.llm.prefixes import split_by_prefixes
from subledger.llm.tasks import sliced_udf
from subledger.operators.components import connected_components
from subledger.operators.joins import broadcast_if_small, lookup
from subledger.operators.merging import union_by_name
from subledger.storage.scratch import (
    materialize,
    materialize_counting,
    materialize_result,
)

# Text bytes per unit of tile weight. A signature has a weight of 1.
BYTES_PER_WEIGHT = 2048
# Split buckets with more members than this. Affects performance only, not the result.
CROWDED_MEMBERS = 256


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, the ``document`` key, ``n_shingles`` and the duplicate group of each ``(doc_id, text)`` row.

    A group is a connected component under whole-text similarity. ``component_id`` is its minimum ``doc_id``,
    ``keeper`` is the key of a document with that id, and ``group_size`` is its row count. Null texts and texts without
    words are never linked. Rows with a null or duplicate ``doc_id`` are each compared by their own text; a
    group's id is null only if all its ids are null. Other columns are ignored, and empty input returns no rows.
    """

    def compute_groups() -> DataFrame:
        sketch = sliced_udf(docs.sparkSession, minhash.sketches, SKETCH_SCHEMA)("text")
        sketches = materialize(
            docs.select(
                document_key().alias("document"), inline(array(sketch))
            ).withColumn("node", monotonically_increasing_id())
        )
        non_empty = sketches.filter("n_shingles > 0")
        exact_duplicates = _find_exact_duplicates(non_empty)
        candidates = _find_lsh_candidates(
            non_empty.join(exact_duplicates, "node", "anti")
        )
        comparison_groups = _build_comparison_groups(docs, candidates, minhash)
        neighbourhoods = connected_components(
            find_spanning_edges(comparison_groups, minhash.may_be_similar)
        )
        texts = _get_neighbourhood_texts(docs, candidates, neighbourhoods)
        return _assign_duplicate_groups(
            sketches,
            exact_duplicates,
            connected_components(find_spanning_edges(texts, minhash.are_similar)),
        )

    return materialize_result(docs.sparkSession, compute_groups)


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one unchanged row with the minimum ``doc_id`` from each ``find_near_duplicates`` group.

    Identical rows are also deduplicated, but rows without words are always kept.
    """
    grouped = find_near_duplicates(docs, minhash).filter("group_size > 1")
    document_counts = grouped.groupBy(
        "document", expr("document = keeper").alias("stays")
    ).count()
    affected = broadcast_if_small(
        materialize(document_counts.filter("count > 1 OR NOT stays"))
    )
    unaffected = lookup(
        key_by_document(docs), affected, "document", spread="document", how="anti"
    )
    repeated_canonical = lookup(
        key_by_document(docs),
        affected.filter("stays"),
        "document",
        spread="document",
        how="semi",
    )
    return unaffected.unionByName(
        repeated_canonical.dropDuplicates(["document"])
    ).select("row.*")


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return ``(node, original)`` for each node with the same fingerprint as an earlier node."""
    nodes = sketches.select("node", "fingerprint")
    originals = nodes.groupBy("fingerprint").agg(
        F.min("node").alias("original"), count("*").alias("copies")
    )
    paired = lookup(
        nodes, originals.filter("copies > 1"), "fingerprint", spread="node", how="inner"
    )
    return materialize(paired.filter("node != original").select("node", "original"))


def _find_lsh_candidates(sketches: DataFrame) -> DataFrame:
    """Return the nodes that share an LSH bucket with another node.

    Shared buckets are listed in ``buckets``, or in ``crowded`` if oversized, and ``centrality`` is their total size.
    Most buckets have one member, so they are counted by hash alone before any signatures are shuffled.
    """
    memberships = sketches.select("node", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        memberships.groupBy("bucket").count().filter("count > 1")
    )
    buckets_by_node = materialize(
        lookup(memberships, shared_buckets, "bucket", spread="node", how="inner")
        .groupBy("node")
        .agg(
            *alias_columns(
                buckets=collect_list(
                    when(col("count") <= CROWDED_MEMBERS, col("bucket"))
                ),
                crowded=collect_list(
                    when(col("count") > CROWDED_MEMBERS, col("bucket"))
                ),
                centrality=F.sum("count"),
            )
        )
    )
    return materialize(
        sketches.select("node", "document", "signature").join(buckets_by_node, "node")
    )


def _with_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    texts = docs.select(document_key().alias("document"), "text")
    return lookup(
        texts, broadcast_if_small(nodes), "document", spread="document", how="inner"
    ).dropDuplicates(["node"])


def _build_comparison_groups(
    docs: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Build the groups for signature comparison. Similar nodes that share a bucket always share a group."""
    groups = [candidates.withColumn("group", explode("buckets"))]
    crowded_nodes, crowded_count = materialize_counting(
        candidates.filter("size(crowded) > 0").select("document", "node")
    )
    if crowded_count:
        hash_shingles = sliced_udf(
            docs.sparkSession, minhash.shingle_hashes, "array<bigint>"
        )
        shingle_sets = _with_texts(docs, crowded_nodes).select(
            "node", hash_shingles("text").alias("shingles")
        )
        prefix_groups, unsplit_nodes = map(
            materialize,
            split_by_prefixes(shingle_sets, minhash.min_percent, CROWDED_MEMBERS),
        )
        groups.append(lookup(prefix_groups, candidates, "node", spread="group"))
        groups.append(
            candidates.join(unsplit_nodes, "node", "semi").withColumn(
                "group", explode("crowded")
            )
        )
    return union_by_name(groups).select(
        "group", "node", "centrality", *alias_columns(payload="signature", weight=1)
    )


def _get_neighbourhood_texts(
    docs: DataFrame, candidates: DataFrame, neighbourhoods: DataFrame
) -> DataFrame:
    """Return the neighbourhood members, including roots, with their texts as ``payload``."""
    groups = neighbourhoods.selectExpr(
        "explode(array(node, root)) AS node", "root AS group"
    ).distinct()
    members = materialize(
        candidates.join(groups, "node").select(
            "document", "group", "node", "centrality"
        )
    )
    payload_columns = alias_columns(
        payload=col("text").cast("binary"),
        weight=ceil(octet_length("text") / BYTES_PER_WEIGHT),
    )
    return materialize(
        _with_texts(docs, members).select(
            "group", "node", "centrality", *payload_columns
        )
    )


def _assign_duplicate_groups(
    sketches: DataFrame, exact_duplicates: DataFrame, components: DataFrame
) -> DataFrame:
    originals = sketches.join(exact_duplicates, "node", "left").selectExpr(
        "document", "n_shingles", "coalesce(original, node) AS node"
    )
    members = materialize(
        lookup(originals, components, "node", spread="document").selectExpr(
            "document", "n_shingles", "coalesce(root, node) AS root"
        )
    )
    canonical_document = min_by(
        "document", struct(col("document.doc_id").isNull(), "document")
    )
    groups = members.groupBy("root").agg(
        *alias_columns(keeper=canonical_document, group_size=count("*"))
    )
    return lookup(members, groups, "root", spread="document").selectExpr(
        "document.doc_id",
        "document",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "keeper",
        "group_size",
    )
