import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from subledger.jobs import get_equivalent_sql
from subledger.llm import bloom
from subledger.llm.decontamination import drop_contaminated, find_contamination
from subledger.llm.queries import benchmark_overlap
from subledger.llm.tables import SCHEMAS
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.tables import row_multiset, collect_by_key, run_sql

PASSAGE = " ".join(f"q{n}" for n in range(15))


def items(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["benchmark"]).coalesce(1)


def reference_contamination(text, benchmark, ngram_size):
    def tokenize(raw_text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (raw_text or "").encode().lower())

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in benchmark
    ):
        length = min(len(item_words), ngram_size)
        ngrams = [
            item_words[start : start + length]
            for start in range(len(item_words) - length + 1)
            if item_words
        ]
        for start in (
            start
            for start in range(len(words))
            if words[start : start + length] in ngrams
        ):
            hit_positions.update(range(start, start + length))
            matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def test_overlap_matches_equivalent_sql_on_sample_data(spark, sample_dir):
    columns, expected = run_sql(
        get_equivalent_sql(benchmark_overlap), sample_dir, SCHEMAS
    )
    assert row_multiset(benchmark_overlap(spark, sample_dir), *columns) == expected
    assert any(contaminated for *_, contaminated in expected)


@pytest.mark.parametrize("filter_bits", [bloom.MOST_BITS, 64])
def test_matches_brute_force_search_even_with_saturated_bloom_filter(
    as_if_large, monkeypatch, filter_bits
):
    monkeypatch.setattr(bloom, "MOST_BITS", filter_bits)
    rng = random.Random(1)

    def make_random_text(num_words):
        return "".join(
            rng.choice(["a", "A", "b", "é", "É"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(num_words)
        )

    benchmark = [(n % 25, make_random_text(rng.randint(2, 12))) for n in range(30)] + [
        (None, "ha"),
        (40, None),
        (41, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_random_text(rng.randrange(60)) for _ in range(150)),
    ]
    rows = [
        (rng.choice([None, 1, n]), text) for n, text in enumerate(texts + texts[-5:])
    ]
    actual = find_contamination(
        documents(as_if_large, rows), items(as_if_large, benchmark), window_words=6
    )
    assert row_multiset(
        actual, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == Counter(
        (doc_id, *reference_contamination(text, benchmark, 6)) for doc_id, text in rows
    )


def test_contamination_requires_13_gram_match_and_5_percent_overlap(spark):
    twelve_words, thirteen_words = (
        " ".join(PASSAGE.split()[:count]) for count in (12, 13)
    )
    texts = [
        twelve_words,
        "q12 q13",
        f"{generate_text(247)} {thirteen_words}",
        f"{generate_text(248)} {thirteen_words}",
        f"{generate_text(99_985)} {PASSAGE}",
    ]
    actual = find_contamination(
        documents(spark, enumerate(texts)), items(spark, [(5, PASSAGE)])
    )
    assert collect_by_key(actual, "doc_id", "spans", "contaminated") == {
        0: ((), False),
        1: ((), False),
        2: (((247, 260),), True),
        3: (((248, 261),), False),
        4: (((99_985, 99_998), (99_986, 99_999), (99_987, 100_000)), False),
    }


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = documents(
        spark, [(1, PASSAGE), (1, "clean"), (1, "clean"), (None, PASSAGE), (None, None)]
    )
    docs = docs.withColumns(
        {name: lit(7) for name in ("document", "row", "contaminated")}
    )
    benchmark = items(spark, [(5, PASSAGE)]).withColumn("words", lit(7))
    assert row_multiset(drop_contaminated(docs, benchmark)) == {
        (1, "clean", 7, 7, 7): 2,
        (None, None, 7, 7, 7): 1,
    }


def test_handles_empty_benchmark_or_corpus(spark):
    assert row_multiset(
        find_contamination(documents(spark, [(1, PASSAGE)]), items(spark, [])),
        "n_words",
        "n_hit",
    ) == {(15, 0): 1}
    assert find_contamination(
        documents(spark, []), items(spark, [(5, PASSAGE)])
    ).isEmpty()
