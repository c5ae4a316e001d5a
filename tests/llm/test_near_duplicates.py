import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import collect_list, lit

from subledger.jobs import get_equivalent_sql
from subledger.llm import linking, near_duplicates
from subledger.llm.linking import find_spanning_edges
from subledger.llm.minhash import MinHash
from subledger.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from subledger.llm.prefixes import split_by_prefixes
from subledger.llm.queries import near_duplicate_groups
from subledger.llm.tables import SCHEMAS
from subledger.llm.words import Words
from subledger.operators.components import connected_components
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.tables import row_multiset, collect_by_key, run_sql

# Two words constructed to produce a 64-bit hash collision.
COLLIDING_WORDS = [";\ucab0!\u0625", "&p\x601h^nb"]


def numbered_words(start, end):
    return " ".join(f"w{n}" for n in range(start, end))


def reference_duplicate_groups(texts, width):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in tokenized
    ]
    groups = list(range(len(shingle_sets)))
    for left_idx, left in enumerate(shingle_sets):
        for right_idx, right in enumerate(shingle_sets[:left_idx]):
            if left and 100 * len(left & right) >= 80 * len(left | right):
                target_group, source_group = sorted(
                    (groups[right_idx], groups[left_idx])
                )
                groups = [
                    target_group if group == source_group else group for group in groups
                ]
    return {
        n: (len(shingles), group)
        for n, (shingles, group) in enumerate(zip(shingle_sets, groups))
    }


def test_sample_groups_match_equivalent_sql(spark, sample_dir):
    columns, expected = run_sql(
        get_equivalent_sql(near_duplicate_groups), sample_dir, SCHEMAS
    )
    assert row_multiset(near_duplicate_groups(spark, sample_dir), *columns) == expected


def test_groups_spanning_many_tiles_match_all_pairs_reference(spark, monkeypatch):
    monkeypatch.setattr(linking, "TILE_WEIGHT", 16)
    monkeypatch.setattr(near_duplicates, "CROWDED_MEMBERS", 8)
    rng = random.Random(1)

    def perturb_text(text):
        words = text.split()
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = rng.choice(["", "new", "two more"])
        return " ".join(words)

    perturbed_texts = [perturb_text(generate_text(120)) for _ in range(150)]
    chain = [numbered_words(9 * step, 9 * step + 100) for step in range(25)]
    boilerplate = [
        f"{generate_text(80, 1)} {generate_text(15, seed)}" for seed in range(2, 60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two\twords",
        "two words",
        "two words more",
        *perturbed_texts,
        *chain,
        *boilerplate,
    ]
    texts += [f"{text} and more" for text in boilerplate[:9]]
    texts += [*COLLIDING_WORDS, " a b c ".join(["", *COLLIDING_WORDS])]
    rng.shuffle(texts)
    groups_df = find_near_duplicates(
        documents(spark, enumerate(texts)), MinHash(shingle_words=4)
    )
    assert collect_by_key(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == reference_duplicate_groups(texts, 4)


def test_distinguishes_words_with_colliding_hashes():
    words = Words.split(pa.array(COLLIDING_WORDS), b"")
    assert (len(set(words.shingles(4)[0])), len(set(words.exact_shingles(4)[0]))) == (
        1,
        2,
    )
    texts = [word.encode() for word in COLLIDING_WORDS]
    assert MinHash().are_similar(texts, texts).tolist() == [
        [True, False],
        [False, True],
    ]


def test_prefix_filter_prunes_template_only_pairs_and_keeps_all_similar_pairs(spark):
    rng = random.Random(1)
    templated_sets = [
        {*range(100), *range(1000 * n, 1000 * n + rng.randint(13, 50))}
        for n in range(1, 500)
    ]
    small_sets = [set(rng.sample(range(-16, 0), rng.randint(1, 9))) for _ in range(400)]
    shingle_sets = [*templated_sets, templated_sets[0] | {-99}, *small_sets]
    shingles_df = spark.createDataFrame(
        list(enumerate(map(list, shingle_sets))), "node bigint, shingles array<bigint>"
    ).coalesce(2)
    groups_df, remaining_df = split_by_prefixes(shingles_df, 80, 30)
    members = [
        row.nodes
        for row in groups_df.groupBy("group")
        .agg(collect_list("node").alias("nodes"))
        .collect()
    ]
    candidate_pairs = {
        pair
        for nodes in [*members, [node for (node,) in row_multiset(remaining_df)]]
        for pair in combinations(sorted(nodes), 2)
    }
    assert candidate_pairs >= {
        (i, j)
        for i, j in combinations(range(len(shingle_sets)), 2)
        if 100 * len(shingle_sets[i] & shingle_sets[j])
        >= 80 * len(shingle_sets[i] | shingle_sets[j])
    }
    assert {pair for pair in candidate_pairs if pair[0] < len(templated_sets)} == {
        (0, len(templated_sets))
    }


def test_links_isolated_pairs_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(linking, "TILE_WEIGHT", 4)

    def are_equal(left, right):
        return np.array([[x == y for y in right] for x in left]).reshape(
            len(left), len(right)
        )

    members = spark.range(60).selectExpr(
        "1L AS group",
        "id AS node",
        "binary(string(id % 30)) AS payload",
        "1 AS weight",
        "id AS centrality",
    )
    assert collect_by_key(
        connected_components(find_spanning_edges(members, are_equal)), "node", "root"
    ) == {30 + n: n for n in range(30)}


def test_similarity_uses_exact_threshold_and_full_text(spark):
    long_text = numbered_words(1000, 51_000)
    texts = [
        numbered_words(0, 104),
        numbered_words(0, 84),
        numbered_words(200, 304),
        numbered_words(200, 283),
    ]
    texts += [
        long_text,
        f"{long_text} an ending",
        f"{long_text} {generate_text(20_000)}",
    ]
    groups_df = find_near_duplicates(documents(spark, enumerate(texts)))
    assert collect_by_key(groups_df, "doc_id", "component_id") == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
        4: 4,
        5: 4,
        6: 6,
    }


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("size", [5, 200])
def test_minhash_statistics_at_threshold_match_theoretical_values(bits, size):
    minhash = MinHash(shingle_words=1, bits=bits)
    full_sketches, subset_sketches = (
        minhash.sketches(
            pa.array([numbered_words(size * n, size * n + n_words) for n in range(500)])
        ).to_pylist()
        for n_words in (size, size * 4 // 5)
    )
    left, right = (
        [sketch["signature"] for sketch in sketches]
        for sketches in (full_sketches, subset_sketches)
    )
    estimates = minhash.estimates(left, right)
    assert estimates.diagonal().mean() == pytest.approx(0.8, abs=0.01)
    assert estimates[np.triu_indices(500, 1)].mean() == pytest.approx(0, abs=0.01)
    assert (
        minhash.may_be_similar(left, right).tolist() == np.eye(500, dtype=bool).tolist()
    )
    shared_bands = [
        len(set(full["buckets"]) & set(subset["buckets"]))
        for full, subset in zip(full_sketches, subset_sketches)
    ]
    collision_prob = 0.8**minhash.rows
    assert np.mean(shared_bands) == pytest.approx(
        minhash.bands * collision_prob, rel=0.05
    )
    assert np.var(shared_bands) == pytest.approx(
        minhash.bands * collision_prob * (1 - collision_prob), rel=0.25
    )


def test_word_hash_depends_on_every_byte():
    words = {
        "a" * before + char + "a" * after
        for before in range(20)
        for after in range(20)
        for char in "ab\0"
    }
    assert len(set(Words.split(pa.array([" ".join(words)]), b"").hashes())) == len(
        words
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(100, seed) for seed in range(3))
    rows = [
        (3, text_a),
        (2, f"{text_a} more"),
        (None, text_a),
        (2, text_b),
        (2, text_b),
        (None, text_c),
        (None, f"{text_c} more"),
    ]
    docs = documents(spark, [*rows, (8, None), (9, " ")]).withColumns(
        {"document": lit(7), "node": lit(7)}
    )
    assert row_multiset(
        drop_near_duplicates(docs), "doc_id", "left(text, 50)", "document", "node"
    ) == Counter(
        (doc_id, text and text[:50], 7, 7)
        for doc_id, text in [
            (2, text_a),
            (2, text_b),
            (None, text_c),
            (8, None),
            (9, " "),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
