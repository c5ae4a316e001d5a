"""Heuristic quality rules, evaluated as a short-circuit cascade using only native Spark expressions."""

import timeit
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    concat_ws,
    count,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from subledger.functions.columns import first_matching_label, alias_columns, or_else
from subledger.llm.columns import let, with_struct_fields
from subledger.storage.scratch import materialize, scratch_scope

# In Java regexes, whitespace is the space plus the characters from tab to carriage return.
WORD_PATTERN = r"\S+"
REPEAT_WINDOW = 8
# Use the fastest of several runs: the first includes query planning, and system load can only add time.
TIMED_RUNS = 3
# Minimum rule cost as a fraction of the word-splitting time. Anything lower is indistinguishable from noise.
MIN_COST_SHARE = 0.25

# (function that returns a metric by name) -> whether the document is rejected
Rule = Callable[[Callable[[str], Column]], Column]


def _matching_lines(text: Column, pattern: str = r"\S") -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(pattern))


def _count_duplicates(values: Column) -> Column:
    return let(values, lambda items: size(items) - size(array_distinct(items)))


def _values_with_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose ``key`` occurs more than once. Sorting the values must also order them by ``key``."""

    def filter_to_duplicates(sorted_values: Column) -> Column:
        def has_duplicate_key(value: Column, i: Column) -> Column:
            return (key(value) == key(get(sorted_values, i - 1))) | (
                key(value) == key(get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, has_duplicate_key)

    return let(sort_array(values), filter_to_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams of ``REPEAT_WINDOW`` words.

    N-grams are first compared as integers, with a hash in the high 32 bits and the position in the low 32 bits. Only
    those that share a hash are then built and compared as text, so the count is exact.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def unpack_ngram(packed: Column) -> Column:
        return let(
            packed.bitwiseAND(2**32 - 1).cast("int"),
            lambda start: struct(
                *alias_columns(text=concat_ws(" ", *get_ngram(start)), start=start)
            ),
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    packed = transform(
        starts, lambda start: shiftleft(xxhash64(*get_ngram(start)), 32) + start
    )
    candidates = _values_with_duplicate_keys(
        packed, lambda value: shiftright(value, 32)
    )
    duplicates = _values_with_duplicate_keys(
        transform(candidates, unpack_ngram), lambda ngram: ngram["text"]
    )
    return when(
        size(words) > REPEAT_WINDOW,
        let(sort_array(duplicates["start"]), count_covered_words),
    ).otherwise(0)


# Each metric is computed from a text and its array of words. Blank lines are ignored.
METRICS: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(array_join(words, "")),
    "n_symbols": lambda text, words: regexp_count(text, lit("[#*$%&|<>]")),
    "n_letterless_words": lambda text, words: size(
        F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
    ),
    "n_echo_words": lambda text, words: size(
        F.filter(words, lambda word, i: word == get(words, i - 1))
    ),
    "n_lines": lambda text, words: size(_matching_lines(text)),
    "n_dup_lines": lambda text, words: _count_duplicates(_matching_lines(text)),
    "n_bullet_lines": lambda text, words: size(_matching_lines(text, r"^\s*[-*•‣◦]\s")),
    "n_ellipsis_lines": lambda text, words: size(
        _matching_lines(text, r"(\.\.\.|…)\s*+$")
    ),
    "n_repeat_words": lambda text, words: _count_repeated_words(words),
}

# Baseline rules recommended for every corpus.
BASE_RULES: Mapping[str, Rule] = {
    "too_short": lambda metric: metric("n_words") < 20,
    "repeated_passages": lambda metric: 100 * metric("n_repeat_words")
    > 30 * metric("n_words"),
}

# Based on Rae et al., "Scaling Language Models: Methods, Analysis & Insights from Training Gopher", appendix A,
# without the English-specific rules, and with looser thresholds for numbers and repeated lines.
DEFAULT_RULES: Mapping[str, Rule] = {
    **BASE_RULES,
    "odd_word_length": lambda metric: ~metric("word_chars").between(
        3 * metric("n_words"), 12 * metric("n_words")
    ),
    "many_symbols": lambda metric: 100 * metric("n_symbols") > 10 * metric("n_words"),
    "few_letters": lambda metric: 100 * metric("n_letterless_words")
    > 35 * metric("n_words"),
    "stutter": lambda metric: 100 * metric("n_echo_words") > 30 * metric("n_words"),
    "repeated_lines": lambda metric: 100 * metric("n_dup_lines")
    > 50 * metric("n_lines"),
    "bullet_list": lambda metric: 100 * metric("n_bullet_lines")
    > 90 * metric("n_lines"),
    "truncated_lines": lambda metric: 100 * metric("n_ellipsis_lines")
    > 30 * metric("n_lines"),
}


def _verdict(rules: Mapping[str, Rule], report_metrics: Sequence[str] = ()) -> Column:
    """Build a struct of ``report_metrics`` and ``rejected_by``. Other metrics are computed only if a rule needs them."""
    text = or_else("text", "")

    def evaluate(words: Column) -> Column:
        def compute_metric(name: str) -> Column:
            return METRICS[name](text, words).cast("bigint")

        def apply_rules(metric_values: Column) -> Column:
            def get_metric(name: str) -> Column:
                return (
                    metric_values[report_metrics.index(name)]
                    if name in report_metrics
                    else compute_metric(name)
                )

            violations = {name: rule(get_metric) for name, rule in rules.items()}
            rejected_by = (
                first_matching_label(violations)
                if violations
                else lit(None).cast("string")
            )
            return struct(
                *(get_metric(name).alias(name) for name in report_metrics),
                rejected_by.alias("rejected_by"),
            )

        return let(array(*map(compute_metric, report_metrics)), apply_rules)

    return let(regexp_extract_all(text, lit(WORD_PATTERN), 0), evaluate)


def order_rules_by_efficiency(
    costs: Mapping[str, float], rejections: Counter[frozenset[str]]
) -> list[str]:
    """Greedily order rules by rejections per unit cost, given document counts for each combination of failed rules.

    A rule is credited only with documents that pass all earlier rules. Ties go to the cheaper rule.
    """
    order: list[str] = []
    while remaining := sorted(
        costs.keys() - order, key=lambda name: (costs[name], name)
    ):
        marginal_rejections = Counter()
        for failed_rules, doc_count in rejections.items():
            if failed_rules.isdisjoint(order):
                marginal_rejections.update(dict.fromkeys(failed_rules, doc_count))
        order.append(
            max(remaining, key=lambda name: marginal_rejections[name] / costs[name])
        )
    return order


def plan_cascade(
    docs: DataFrame, rules: Mapping[str, Rule] = DEFAULT_RULES, sample_rows: int = 2000
) -> dict[str, Rule]:
    """Order the rules to minimize evaluation cost, based on a random sample of about ``sample_rows`` rows.

    A rule's cost is its fastest of ``TIMED_RUNS`` runs on the sample, minus the word-splitting time. The order affects
    performance and which failed rule is reported, but never whether a document is kept. Rules of similar efficiency
    can swap between runs, so for reproducible rejection reasons, save the keys and pass them to ``restore_cascade``.
    """

    def check_rule(name: str, rule: Rule) -> Column:
        return _verdict({name: rule})["rejected_by"]

    def time_rule(rule: Rule) -> float:
        query = sample.select(count(check_rule("timed", rule)))
        return min(timeit.repeat(query.collect, repeat=TIMED_RUNS, number=1))

    with scratch_scope():
        fraction = sample_rows / max(docs.count(), sample_rows)
        sample = materialize(
            docs.select("text").sample(fraction, seed=0).repartition(1)
        ).coalesce(1)
        failed_rules = array_compact(
            array(*(check_rule(name, rule) for name, rule in rules.items()))
        )
        combinations = sample.groupBy(failed_rules).count().collect()
        split_seconds = time_rule(lambda metric: metric("n_words") < 0)
        costs = {
            name: max(time_rule(rule) - split_seconds, MIN_COST_SHARE * split_seconds)
            for name, rule in rules.items()
        }
    rejections = Counter(
        {frozenset(names): doc_count for names, doc_count in combinations}
    )
    return {name: rules[name] for name in order_rules_by_efficiency(costs, rejections)}


def restore_cascade(
    order: Sequence[str], rules: Mapping[str, Rule] = DEFAULT_RULES
) -> dict[str, Rule]:
    """Return the rules in a previously planned ``order``, without sampling or timing. New rules come last."""
    return {name: rules[name] for name in [*order, *rules] if name in rules}


def evaluate_quality(
    docs: DataFrame, cascade: Mapping[str, Rule], report_metrics: Sequence[str] = ()
) -> DataFrame:
    """Add ``rejected_by``, the first rule in ``cascade`` that a text fails, and the metrics in ``report_metrics``.

    ``rejected_by`` is null if a document passes every rule. Evaluation stops at the first failure. Each row is
    evaluated independently on its full text, with null treated as empty. Existing columns with the output names are
    replaced, and empty input returns no rows.
    """
    return with_struct_fields(docs, _verdict(cascade, report_metrics))


def filter_by_quality(docs: DataFrame, cascade: Mapping[str, Rule]) -> DataFrame:
    """Return the rows that ``evaluate_quality`` does not reject, unchanged."""
    return docs.filter(_verdict(cascade)["rejected_by"].isNull())
