"""Tests for secret scanning. All credentials in this file are fake."""

import base64
import hashlib
import random
import re
import uuid
from collections import Counter
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from subledger.llm.queries import BYTE_RANKS, secret_spans
from subledger.llm.secret_scan import SecretScanner, find_secrets
from subledger.llm.word_cache import read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    read_stored_rows,
    write_corpus,
)
from tests.tables import row_multiset, collect_by_key

FAKE_SECRET = "q7Xv2LmZ9pR4tYw8KcB1nHs6"


@pytest.fixture(scope="module")
def scan():
    scanner = SecretScanner(read_tokenizer(BYTE_RANKS), 20, 1.9)
    return lambda *texts: [
        [tuple(span.values()) for span in spans]
        for spans in scanner.scan(pa.array(texts, pa.binary())).to_pylist()
    ]


def reference_known_spans(text):
    pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(pattern, text, re.A | re.I)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_sample_spans_match_reference_without_false_positives(spark, sample_dir):
    actual = collect_by_key(
        secret_spans(spark, sample_dir),
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    )
    rows = read_stored_rows(sample_dir, "documents")
    assert len(actual) == len(rows) and any(counts[0] for counts in actual.values())
    for row in rows:
        spans = reference_known_spans(row["text"])
        kinds = Counter(kind for kind, _, _ in spans)
        spans_str = ",".join(":".join(map(str, span)) for span in spans)
        digest = hashlib.sha256(spans_str.encode()).hexdigest()
        assert actual[row["doc_id"]] == (
            kinds["assign"],
            kinds["access"],
            kinds["hex"],
            digest,
            spans_str,
        )


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    # These credentials are fake.
    cases = [
        ("password=abcdef", (1, 0, 0), "assign:0:15"),
        ("password = 'abcde'", (0, 0, 0), ""),
        ('😀 {"API_Key" : "abc.def"}', (1, 0, 0), "assign:4:23"),
        (f"secret: AKIA{'A1B2' * 4}", (1, 1, 0), "assign:0:28,access:8:28"),
        (f"{'0' * 23}apikey={'0a' * 12}", (1, 0, 2), "hex:0:24,assign:23:54,hex:30:54"),
        (None, (0, 0, 0), ""),
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=[(n, case[0], None, None, None) for n, case in enumerate(cases)],
    )
    assert collect_by_key(
        secret_spans(spark, data_dir),
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    ) == {
        n: (*counts, hashlib.sha256(spans_str.encode()).hexdigest(), spans_str)
        for n, (_, counts, spans_str) in enumerate(cases)
    }


def test_known_patterns_match_reference_on_random_input(scan):
    rng = random.Random(1)
    parts = [
        "token",
        "API_KEY",
        "apikey",
        "PassWd",
        "ſecret",
        "toKen",
        "AKIA",
        "A1B2C3D4",
        "0123456789ab",
        "😀",
    ]
    texts = [
        "".join(rng.choices([*parts, *" :=\"'\n.x"], k=rng.randrange(25)))
        for _ in range(20_000)
    ]
    for text, spans in zip(texts, scan(*texts)):
        assert [span for span in spans if span[0] != "random"] == reference_known_spans(
            text
        ), text


def test_spans_use_code_point_offsets_and_break_ties_by_kind(scan):
    assert scan(
        f"😀 Token: '{'0a' * 12}' é {FAKE_SECRET}==",
        "token:token:abcdefgh",
        f"secret={FAKE_SECRET}",
    ) == [
        [("assign", 2, 34), ("hex", 10, 34), ("random", 38, 64)],
        [],
        [("assign", 0, 31)],
    ]
    assert scan("0a" * 12 + FAKE_SECRET, "AKIA" + "A1B2" * 4 + FAKE_SECRET) == [
        [("hex", 0, 24), ("random", 0, 48)],
        [("access", 0, 20), ("random", 0, 44)],
    ]


@pytest.mark.parametrize("length", [20, 32, 64])
def test_detects_nearly_all_random_keys_without_keyword(scan, length):
    rng = random.Random(length)
    keys = [
        "".join(rng.choices(ascii_letters + digits + "-_", k=length))
        for _ in range(1000)
    ]
    assert (
        scan(*(f"use {key} here" for key in keys)).count([("random", 4, 4 + length)])
        >= 980
    )


@pytest.mark.parametrize("letters", [ascii_lowercase, ascii_uppercase])
@pytest.mark.parametrize("length, least_found", [(20, 650), (32, 850), (64, 900)])
def test_detects_most_single_case_keys_after_prefix(scan, letters, length, least_found):
    rng = random.Random(length)
    keys = ["".join(rng.choices(letters, k=length)) for _ in range(1000)]
    assert (
        scan(*(f"use my_live_{key}7 here" for key in keys)).count(
            [("random", 12, 13 + length)]
        )
        >= least_found
    )


def test_ignores_long_non_english_words_regardless_of_case(scan):
    words = [
        "donaudampfschifffahrtsgesellschaft",
        "lentokonesuihkuturbiinimoottori",
        "dziewiecdziesieciodziewiecioletni",
        "megszentsegtelenithetetlensegeskedeseitekert",
        "nejneobhospodarovavatelnejsimi",
        "mempertanggungjawabkan",
        "llanfairpwllgwyngyllgogerychwyrndrobwllllantysiliogogogoch",
        "zhonghuarenmingongheguo",
        ascii_lowercase,
    ]
    variants = [
        convert_case(word)
        for word in words
        for convert_case in (str.lower, str.upper, str.title)
    ]
    assert [text for text, spans in zip(variants, scan(*variants)) if spans] == []


def test_ignores_digests_identifiers_and_long_words(scan):
    digest = hashlib.sha384(b"made up")
    non_secrets = [
        hashlib.sha1(b"made up").hexdigest().upper(),
        digest.hexdigest().upper(),
        str(uuid.UUID(int=7**45)),
        f"sha384-{base64.b64encode(digest.digest()).decode()}",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "2024-01-30T23-59-59Z",
        "XX89370400440532013000",
        "x86_64-pc-linux-gnu/v2/lib64",
        "MAX_TX_Q_LEN_V2_RX_BUF",
        "parseXMLHttpRequestV2Body",
        "getUserAccountBalanceById",
        "x1" * 30,
        "-" * 80,
        *(generate_text(12, 3, lang).replace(" ", "") for lang in SYLLABLES),
    ]
    assert [text for text, spans in zip(non_secrets, scan(*non_secrets)) if spans] == []


@pytest.mark.parametrize(
    "before, after",
    [
        ("https://files.test/download/documents/attachments/", "/quarterly/report"),
        ("é production_database_connection_", "_readonly"),
        ("/srv/application/production-environment-database-connection-", ""),
    ],
)
def test_detects_key_embedded_in_path_or_identifier(scan, before, after):
    assert scan(before + FAKE_SECRET + after) == [
        [("random", len(before), len(before + FAKE_SECRET))]
    ]
    assert scan(f"{before}{uuid.UUID(int=7**45)}{after}") == [[]]


def test_flags_entire_path_segment_when_key_makes_up_most_of_it(scan):
    assert scan(
        f"/srv/application/configuration/staging-environment-service-{FAKE_SECRET}"
    ) == [[("random", 31, 83)]]


def test_public_prefix_exempts_only_the_next_string(scan):
    prefixes = [
        "SHA256:",
        "v1.2.0 h1:",
        "Content-MD5: ",
        '"checksum": "',
        "data:image/png;base64,",
        "ssh-ed25519 ",
    ]
    assert scan(*(f"{prefix}{FAKE_SECRET} {FAKE_SECRET}" for prefix in prefixes)) == [
        [("random", len(prefix) + 25, len(prefix) + 49)] for prefix in prefixes
    ]
    assert scan(f"oauth1:{FAKE_SECRET}", f"md5: {'0a' * 16}") == [
        [("random", 7, 31)],
        [("hex", 5, 37)],
    ]


@pytest.mark.parametrize(
    "unit", ["a", "aB", "Abc", "a_", "1-", "token ", "AKIA ", "AbcdefgH"]
)
def test_scans_repetitive_text_in_linear_time(scan, unit):
    assert scan(f"{unit * 100_000}zQ9w8e7r {FAKE_SECRET}")[0][-1][0] == "random"


def test_handles_nulls_duplicates_long_texts_column_collisions_and_empty_input(spark):
    long_text = generate_text(200_000, lang="fr")
    docs_df = documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), *[(None, f"{long_text} {FAKE_SECRET}")] * 2],
    ).withColumn("secrets", lit(7))
    assert row_multiset(find_secrets(docs_df, BYTE_RANKS), "doc_id", "secrets") == {
        **{(n, ()): 1 for n in range(len(EDGE_CASE_TEXTS))},
        (None, (("random", len(long_text) + 1, len(long_text) + 25),)): 2,
    }
    assert find_secrets(docs_df.limit(0), BYTE_RANKS).isEmpty()
