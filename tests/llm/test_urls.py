"""Tests for URL filtering. All URLs in this file are fictitious."""

import random
import re
from collections import Counter
from itertools import combinations
from string import ascii_lowercase
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import lit

from subledger.llm.queries import URL_LIST, url_verdicts
from subledger.llm.urls import MINED_RULES_SCHEMA, classify_urls, mine_url_rules
from tests.llm.corpus import generate_text, read_stored_rows, write_corpus
from tests.tables import row_multiset, collect_by_key


@pytest.fixture(scope="module")
def listed(spark):
    return spark.createDataFrame(
        URL_LIST, "host string, path string, verdict string"
    ).coalesce(1)


def urls(spark, addresses):
    return spark.createDataFrame(
        [(address,) for address in addresses], "url string"
    ).coalesce(1)


def make_labelled_urls_df(spark, rows):
    return spark.createDataFrame(rows, "url string, is_bad boolean").coalesce(2)


def test_longest_matching_entry_takes_precedence(spark, listed):
    expected = {
        "http://a.com/x": ("a.com", "/x", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://a.com?to=/en/": ("a.com", "", None, "allow"),
        "https://M.Example.COM/en/1#top": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "https://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
        "https://badexample.com/en/1": ("badexample.com", "/en/1", "com/", "allow"),
        "https://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "ftp://net/fr/?u=http://a.com/": ("net", "/fr/", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        urls(spark, expected), listed, spark.createDataFrame([], MINED_RULES_SCHEMA)
    )
    assert (
        collect_by_key(classified_df, "url", "host", "path", "rule", "verdict")
        == expected
    )


def test_list_ties_prefer_longer_host_then_block_and_rule_ties_prefer_higher_support(
    spark,
):
    entries = [
        ("a.org", "/", "allow"),
        ("org", "/ab", "block"),
        ("b.org", "/", "allow"),
        ("b.org", "/", "block"),
    ]
    rules = [(["host:c"], 10, 0.9), (["host:net"], 10, 0.9), (["host:a"], 11, 0.9)]
    classified_df = classify_urls(
        urls(
            spark,
            ["http://a.org/ab", "http://b.org/", "http://c.net/", "http://a.net/"],
        ),
        spark.createDataFrame(
            entries, "host string, path string, verdict string"
        ).coalesce(1),
        spark.createDataFrame(rules, MINED_RULES_SCHEMA).coalesce(1),
    )
    assert collect_by_key(classified_df, "host", "verdict", "mined_rule[0]") == {
        "a.org": ("allow", "host:a"),
        "b.org": ("block", None),
        "c.net": ("block", "host:net"),
        "a.net": ("block", "host:a"),
    }


def test_mines_only_minimal_rules_meeting_support_and_confidence_thresholds(spark):
    rows = (
        [("http://free.org/bets", True)] * 12
        + [("http://free.org/bets", False)] * 3
        + [
            ("http://free.org/books", False),
            ("http://news.org/bets", False),
            ("http://news.org/books", False),
        ]
        * 30
        + [("http://casino.org/books", True), ("http://casino.org/bets", True)] * 5
        + [("http://rare.org/", True)] * 9
        + [("http://news.org/", None), (None, True)] * 20
    )
    assert collect_by_key(
        mine_url_rules(make_labelled_urls_df(spark, rows)),
        "antecedent",
        "support",
        "confidence",
    ) == {
        ("host:casino",): (10, 1.0),
        ("host:free", "path:bets"): (12, 0.8),
    }


def test_frequent_long_url_does_not_cause_combinatorial_explosion(spark):
    rows = [
        (f"http://spam.org/{generate_text(300).replace(' ', '/')}", True),
        ("http://fine.org/", False),
    ] * 20
    tokens = {
        "host:spam",
        *(
            f"path:{word}"
            for word in re.findall(r"[^\W\d_]+", generate_text(300).lower())
        ),
    }
    assert row_multiset(
        mine_url_rules(make_labelled_urls_df(spark, rows)),
        "array_join(antecedent, ' ')",
        "support",
        "confidence",
    ) == {(token, 20, 1.0): 1 for token in tokens}


def test_long_url_with_mixed_labels_is_blocked_by_combination_of_benign_tokens(
    spark, listed
):
    shared_path = "/".join(ascii_lowercase)
    bad_url = f"http://free.org/{shared_path}/wins"
    good_urls = [
        f"http://free.org/{shared_path}",
        f"http://news.org/{shared_path}/wins",
        "http://free.org/",
        "http://news.org/wins",
    ]
    rules_df = mine_url_rules(
        make_labelled_urls_df(
            spark,
            [(bad_url, True)] * 16
            + [(url, False) for url in [bad_url, *good_urls * 5]] * 4,
        )
    )
    assert collect_by_key(rules_df, "antecedent", "support", "confidence") == {
        ("host:free", "path:wins"): (16, 0.8)
    }
    assert row_multiset(
        classify_urls(urls(spark, [bad_url, *good_urls]), listed, rules_df).filter(
            "verdict = 'block'"
        ),
        "url",
    ) == {(bad_url,): 1}


def brute_force_rules(rows):
    def get_subsets(tokens):
        return [
            subset
            for size in range(1, len(tokens) + 1)
            for subset in combinations(sorted(tokens), size)
        ]

    label_counts = Counter(
        (subset, is_bad) for tokens, is_bad in rows for subset in get_subsets(tokens)
    )
    frequent_itemsets = {
        subset: count
        for (subset, is_bad), count in label_counts.items()
        if is_bad and count >= 10
    }
    confidences = {
        subset: count / (count + label_counts[subset, False])
        for subset, count in frequent_itemsets.items()
    }
    return sorted(
        (list(subset), frequent_itemsets[subset], confidence)
        for subset, confidence in confidences.items()
        if confidence >= 0.7
        and all(
            confidences[proper_subset] < confidence
            for proper_subset in get_subsets(subset)[:-1]
        )
    )


def test_mined_rules_match_brute_force_for_long_and_short_urls(spark):
    rng = random.Random(1)
    paths = [
        sorted(rng.sample(ascii_lowercase[:13], rng.choice([4, 7, 10, 11, 12])))
        for _ in range(120)
    ]
    rows = [
        (path, rng.random() < (0.9 if set("abcd") <= set(path) else 0.2))
        for path in paths + paths[:30]
    ]
    rows = [(path + ["twin"] * ("a" in path), is_bad) for path, is_bad in rows]
    expected = brute_force_rules(
        [([f"path:{word}" for word in path], is_bad) for path, is_bad in rows]
    )
    labelled_df = make_labelled_urls_df(
        spark, [(f"http://192.0.2.1/{'/'.join(path)}", is_bad) for path, is_bad in rows]
    )
    rules_df = mine_url_rules(
        labelled_df.withColumns({name: lit(7) for name in ("tokens", "row", "bad")})
    )
    assert max(len(tokens) for tokens, _, _ in expected) > 3
    assert sorted(map(tuple, rules_df.collect())) == expected


def test_mines_token_pairs_from_frequent_long_url_with_individually_benign_tokens(
    spark,
):
    rows = [(f"http://192.0.2.1/{'/'.join(ascii_lowercase)}", True)] * 10
    rows += [(f"http://192.0.2.1/{word}", False) for word in ascii_lowercase] * 5
    rules_df = mine_url_rules(make_labelled_urls_df(spark, rows))
    assert set(row_multiset(rules_df)) == {
        (pair, 10, 1)
        for pair in combinations([f"path:{word}" for word in ascii_lowercase], 2)
    }


def test_url_verdicts_match_reference_and_apply_mined_rules(spark, data_root):
    labels = {
        row["doc_id"]: not row["quality"] or row["toxic"]
        for row in read_stored_rows(data_root / "sf0.1", "labels")
    }
    pages, examples = {}, []
    for page in read_stored_rows(data_root / "sf0.1", "pages"):
        _, host, path, query, _ = urlsplit(page["url"])
        parts = {"host": host, "path": path, "query": query}
        tokens = {
            f"{name}:{word}"
            for name, text in parts.items()
            for word in re.findall(r"[^\W\d_]+", text.lower())
        }
        list_matches = [
            (domain + prefix, verdict)
            for domain, prefix, verdict in URL_LIST
            if f".{host.lower()}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        rule, verdict = max(
            list_matches, key=lambda match: len(match[0]), default=(None, None)
        )
        pages[page["page_id"]] = tokens, rule, verdict
        examples.append(
            (
                tokens,
                (
                    verdict == "block"
                    if rule
                    else labels.get(int(re.findall(r"\d+", path)[-1]))
                ),
            )
        )
    rules, expected = brute_force_rules(examples), {}
    for page_id, (tokens, rule, verdict) in pages.items():
        rule_matches = [
            (confidence, support, " ".join(words))
            for words, support, confidence in rules
            if set(words) <= tokens
        ]
        expected[page_id] = (
            rule,
            verdict or ("block" if rule_matches else "allow"),
            max(rule_matches)[2] if rule_matches else None,
        )
    assert (
        collect_by_key(
            url_verdicts(spark, str(data_root / "sf0.1")),
            "page_id",
            "rule",
            "verdict",
            "mined_rule",
        )
        == expected
    )
    assert {verdict for rule, verdict, _ in expected.values() if rule is None} == {
        "allow",
        "block",
    }


def test_mined_rules_set_verdict_only_when_no_list_entry_matches(spark, tmp_path):
    hosts = ["casino.org"] * 12 + ["news.org"] * 30
    pages = [
        (100 + n, f"http://{host}/2024/{n}.html", None) for n, host in enumerate(hosts)
    ]
    pages += [
        (1, "http://m.casino.info/", None),
        (2, "http://casino.com/", None),
        (3, "http://a.org/casino", None),
    ]
    labels = [
        (n, None if n % 2 else 1, int(host == "casino.org"))
        for n, host in enumerate(hosts)
    ]
    verdicts_df = url_verdicts(
        spark, write_corpus(spark, tmp_path, pages=pages, labels=labels)
    ).filter("page_id < 100")
    assert collect_by_key(verdicts_df, "page_id", "rule", "verdict", "mined_rule") == {
        1: (None, "block", "host:casino"),
        2: ("com/", "allow", "host:casino"),
        3: (None, "allow", None),
    }


def test_handles_duplicates_long_urls_column_collisions_and_empty_input(spark, listed):
    empty_rules_df = mine_url_rules(make_labelled_urls_df(spark, []))
    pages_df = urls(spark, [f"http://{'a.' * 20_000}net/es/{'b' * 50_000}"] * 2)
    pages_df = pages_df.withColumns(
        {name: lit(7) for name in ("verdict", "host", "tokens", "row")}
    )
    assert row_multiset(
        classify_urls(pages_df, listed, empty_rules_df),
        "rule",
        "verdict",
        "tokens",
        "row",
    ) == {("net/es/", "block", 7, 7): 2}
    assert classify_urls(pages_df.limit(0), listed.limit(0), empty_rules_df).isEmpty()
