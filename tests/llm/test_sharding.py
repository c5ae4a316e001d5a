import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

from pyspark.sql.functions import lit

from subledger.llm.queries import shard_assignments
from subledger.llm.sharding import assign_shards, with_slots, write_shards
from subledger.llm.tables import SCHEMAS
from tests.llm.corpus import EDGE_CASE_TEXTS, uses_python_udf, read_stored_rows
from tests.tables import row_multiset


def test_sample_shards_are_balanced_with_contiguous_slots(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_stored_rows(sample_dir, "documents")
    }
    rows = shard_assignments(spark, sample_dir).collect()
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in rows) == [
        (doc_id, len(text) + 8, zlib.crc32(text))
        for doc_id, text in sorted(texts.items())
    ]
    mean_shard_size = sum(row.size for row in rows) / 24
    max_doc_size = max(row.size for row in rows)
    for shard in range(24):
        shard_rows = [row for row in rows if row.shard == shard]
        assert (
            abs(sum(row.size for row in shard_rows) - mean_shard_size) <= max_doc_size
        )
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))


def test_splits_at_exact_weighted_median_of_widest_dimension(spark):
    grid = [
        (4 * x + y, "t" * (22 if x == 0 else 2), x, 1000 * y)
        for x in range(4)
        for y in range(4)
    ]
    docs_df = spark.createDataFrame(
        grid, "doc_id bigint, text string, x int, y int"
    ).coalesce(1)
    sharded_df = assign_shards(docs_df, ["x", "y"], target_bytes=60)
    assert {(row.x, row.y, row.shard) for row in sharded_df.collect()} == {
        (x, y, 2 * (x > 0) + (y > 1000)) for _, _, x, y in grid
    }
    assert not uses_python_udf(sharded_df)


def test_shards_match_reference_kd_tree_on_random_points(spark):
    rng = random.Random(1)
    points = [
        (n, "t" * rng.randrange(200), rng.random(), rng.gauss(0, 1), rng.expovariate(1))
        for n in range(300)
    ]

    def compute_range(subset, axis):
        return max(point[axis] for point in subset) - min(
            point[axis] for point in subset
        )

    def partition_points(subset, shards):
        if len(shards) == 1:
            return {(point[0], shards[0]) for point in subset}
        axis = max(
            (2, 3, 4),
            key=lambda axis: compute_range(subset, axis) / compute_range(points, axis),
        )
        subset, half = sorted(subset, key=lambda point: point[axis]), len(shards) // 2
        prefix_sums = list(
            accumulate((len(point[1]) + 8 for point in subset), initial=0)
        )
        split_idx = min(
            range(len(prefix_sums)),
            key=lambda i: (
                abs(prefix_sums[i] - prefix_sums[-1] * half // len(shards)),
                -i,
            ),
        )
        return partition_points(subset[:split_idx], shards[:half]) | partition_points(
            subset[split_idx:], shards[half:]
        )

    docs_df = spark.createDataFrame(
        points, "doc_id bigint, text string, x double, y double, z double"
    ).coalesce(2)
    assert set(
        row_multiset(
            assign_shards(docs_df, ["x", "y", "z"], shards=7), "doc_id", "shard"
        )
    ) == partition_points(points, range(7))


def test_compares_full_strings_and_colocates_duplicates_that_fit_in_one_shard(spark):
    rows = [
        (n, f"{n:04}" if n % 100 < 60 else "copy", "en", f"crawl-202{n // 100}", 4)
        for n in range(400)
    ]
    sharded_df = assign_shards(
        spark.createDataFrame(rows, SCHEMAS["documents"]).coalesce(2),
        ["source"],
        shards=8,
    )
    assert row_multiset(sharded_df, "source", "shard div 2") == {
        (f"crawl-202{n}", n): 100 for n in range(4)
    }
    assert (
        list(row_multiset(sharded_df.filter("text = 'copy'"), "shard").values())
        == [40] * 4
    )


def test_splits_only_oversized_duplicate_groups(spark):
    rng = random.Random(1)
    texts = (
        ["the same"] * 3000
        + [f"{n} " * rng.randint(1, 9) for n in range(300)] * 3
        + ["long" * 40]
    )
    rows = [(n, text, "en", "web", len(text)) for n, text in enumerate(texts)]
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in assign_shards(
        spark.createDataFrame(rows, SCHEMAS["documents"]).coalesce(2), shards=5
    ).collect():
        shard_sizes[row.shard] += row.size
        shards_by_text[row.text].add(row.shard)
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 5) <= 168 for shard in range(5)
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "the same"
    ]


def test_writes_all_rows_with_nulls_duplicates_and_column_collisions(spark, out):
    rows = [
        (n, text, None if n % 2 else "é", None, n or None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None,) * 5] * 2
    docs_df = spark.createDataFrame(rows, SCHEMAS["documents"]).coalesce(1)
    docs_df = docs_df.withColumns(
        {name: lit("old") for name in ("size", "shard", "slot", "keys", "row", "a.b")}
    )
    write_shards(
        with_slots(assign_shards(docs_df, ["lang", "source", "n_chars"], shards=3)), out
    )
    written_df = spark.read.parquet(out)
    assert row_multiset(
        written_df, "doc_id", "text", "size", "keys", "`a.b`"
    ) == Counter(
        (doc_id, text, len((text or "").encode()) + 8, "old", "old")
        for doc_id, text, *_ in rows
    )
    assert len(
        row_multiset(written_df.filter("shard BETWEEN 0 AND 2"), "shard", "slot")
    ) == len(rows)


def test_empty_input_returns_no_rows(spark):
    assert with_slots(
        assign_shards(spark.createDataFrame([], SCHEMAS["documents"]), shards=3)
    ).isEmpty()
