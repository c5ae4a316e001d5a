import random
import re
from collections import Counter

from pyspark.sql.functions import lit, raise_error

from subledger.llm.quality import (
    DEFAULT_RULES,
    order_rules_by_efficiency,
    evaluate_quality,
    filter_by_quality,
    plan_cascade,
    restore_cascade,
)
from subledger.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    uses_python_udf,
    read_stored_rows,
)
from tests.tables import row_multiset, collect_by_key

MAIN_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(text.count(symbol) for symbol in "#*$%&|<>")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "b\n"], k=rng.randrange(60)))
        for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "a " * 8,
        "a " * 9,
        f"{generate_text(40_000)} {generate_text(500)}",
    ]
    evaluated_df = evaluate_quality(
        documents(spark, enumerate(texts)), DEFAULT_RULES, MAIN_METRICS
    )
    assert collect_by_key(evaluated_df, "doc_id", *MAIN_METRICS) == {
        n: reference_quality_metrics(text or "") for n, text in enumerate(texts)
    }
    assert not uses_python_udf(evaluated_df)


def test_each_rule_rejects_just_beyond_its_threshold(spark):
    def make_words(count, template="word{}"):
        return "".join(template.format(n) + " " for n in range(count))

    def make_lines(count, template="{}"):
        return "".join(
            template.format(f"this{n} line{n} has{n} words") + "\n"
            for n in range(count)
        )

    boundary_cases = {
        "too_short": (make_words(20), make_words(19)),
        "repeated_passages": (
            make_words(85) + make_words(15),
            make_words(84) + make_words(15),
        ),
        "odd_word_length": (make_words(30, "w{:011}"), make_words(30, "w{:012}")),
        "many_symbols": (make_words(30) + "###", make_words(30) + "####"),
        "few_letters": (
            make_words(65) + make_words(35, "{:04}"),
            make_words(64) + make_words(36, "{:04}"),
        ),
        "stutter": (
            make_words(40) + make_words(30, "so{0} so{0}"),
            make_words(39) + make_words(30, "so{0} so{0}"),
        ),
        "repeated_lines": (
            make_lines(9) + "again\n" * 11,
            make_lines(9) + "again\n" * 12,
        ),
        "bullet_list": (make_lines(1) + make_lines(9, "- {}"), make_lines(10, "- {}")),
        "truncated_lines": (
            make_lines(7) + make_lines(3, "{}..."),
            make_lines(6) + make_lines(4, "{}…"),
        ),
    }
    docs = documents(
        spark, enumerate(text for pair in boundary_cases.values() for text in pair)
    )
    rejection_reasons = collect_by_key(
        evaluate_quality(docs, DEFAULT_RULES), "doc_id", "rejected_by"
    )
    assert rejection_reasons == dict(
        enumerate(reason for name in DEFAULT_RULES for reason in (None, name))
    )


def test_sample_results_match_quality_labels(spark, sample_dir):
    actual = collect_by_key(
        quality_verdicts(spark, sample_dir),
        "doc_id",
        *MAIN_METRICS,
        "base_failed",
        "kept",
    )
    for row in read_stored_rows(sample_dir, "documents"):
        metrics = reference_quality_metrics(row["text"])
        assert actual[row["doc_id"]][:6] == (
            *metrics,
            metrics[0] < 20 or 100 * metrics[4] > 30 * metrics[0],
        )
    assert not any(base_failed and kept for *_, base_failed, kept in actual.values())
    labels = [
        row
        for row in read_stored_rows(sample_dir, "labels")
        if not actual[row["doc_id"]][5]
    ]
    assert sum(
        actual[row["doc_id"]][6] == row["quality"] for row in labels
    ) >= 0.99 * len(labels)


def test_orders_rules_by_marginal_rejections_per_unit_cost():
    rejections = Counter(
        {
            frozenset({"cheap", "redundant"}): 50,
            frozenset({"dear"}): 90,
            frozenset(): 500,
        }
    )
    costs = {"cheap": 1, "redundant": 2, "dear": 10, "idle": 0.5}
    assert order_rules_by_efficiency(costs, rejections) == [
        "cheap",
        "dear",
        "idle",
        "redundant",
    ]


def test_plan_cascade_prioritizes_rule_that_rejects_sampled_rows(spark):
    docs = documents(spark, [(n, generate_text(50, n) + " #" * 20) for n in range(40)])
    rules = {
        name: DEFAULT_RULES[name]
        for name in ("repeated_passages", "too_short", "many_symbols")
    }
    assert next(iter(plan_cascade(docs, rules, sample_rows=20))) == "many_symbols"


def test_restore_cascade_preserves_stored_order_and_appends_new_rules(spark):
    cascade = restore_cascade(["many_symbols", "since_removed", "stutter"])
    assert (
        list(cascade)[:3] == ["many_symbols", "stutter", "too_short"]
        and cascade == DEFAULT_RULES
    )
    evaluated_df = evaluate_quality(
        documents(spark, [(1, "short ###"), (2, "short")]), cascade
    )
    assert collect_by_key(evaluated_df, "doc_id", "rejected_by") == {
        1: "many_symbols",
        2: "too_short",
    }


def test_evaluation_short_circuits_after_first_rejection(spark):
    rules = {
        "too_short": DEFAULT_RULES["too_short"],
        "trap": lambda metric: raise_error(metric("n_lines")).isNull(),
    }
    assert (
        evaluate_quality(documents(spark, [(1, "short")]), rules).first().rejected_by
        == "too_short"
    )


def test_handles_duplicates_column_collisions_and_empty_input(spark):
    docs = documents(spark, [(None, generate_text(30))] * 2 + [(1, None)])
    docs = docs.withColumns({"n_words": lit("old"), "rejected_by": lit(7)})
    assert row_multiset(filter_by_quality(docs, DEFAULT_RULES)) == {
        (None, generate_text(30), "old", 7): 2
    }
    evaluated_df = evaluate_quality(docs, DEFAULT_RULES, ["n_words"])
    assert row_multiset(evaluated_df, "n_words", "rejected_by") == {
        (30, None): 2,
        (0, "too_short"): 1,
    }
    assert filter_by_quality(docs.limit(0), plan_cascade(docs.limit(0))).isEmpty()
