"""Detect credentials in text using known patterns and the tokenizer's compression ratio.

A vocabulary trained on natural language encodes words and names in few tokens, but needs nearly one token per
character for a random string. Digests and identifiers that look just as random but are not secret are excluded first.
"""

import base64
import re
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from subledger.llm.columns import with_struct_fields
from subledger.llm.tasks import sliced_udf
from subledger.llm.word_cache import read_tokenizer

# Secret kind -> (pattern, minimum secret length). The full match is the span, and the capture group is the secret.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM_KIND = "random"
SECRET_KINDS = [*SECRET_PATTERNS, RANDOM_KIND]

# Strings that may tokenize poorly but are not secrets.
NON_SECRET_PATTERNS = {
    "MD5, SHA-1 or SHA-2 digest": r"(?i:(?:0x)?(?:[0-9a-f]{8}){4,5}|(?:0x)?(?:[0-9a-f]{8}){7,8}|(?:[0-9a-f]{32}){3,4})",
    "digest named by its algorithm": r"(?i:md5|sha-?(?:1|224|256|384|512))[-_].+",
    "UUID": r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",
    "ULID": r"[0-7][0-9A-HJKMNP-TV-Z]{25}",
    "number, date or numbered code": r"[A-Z]{0,4}[0-9+/_-]++(?:T[0-9+_-]++Z?)?",
    "camel case": r"[A-Za-z][a-z]*+(?:[A-Z]{1,5}[a-z]{2,}+[0-9]*+)++",
}
MATCH_NON_SECRET = re.compile("|".join(NON_SECRET_PATTERNS.values())).fullmatch

# Matches a word, snake_case name or path. Short segments tokenize poorly, so only long words in it are candidate keys.
MATCH_WORD_SEQUENCE = re.compile(
    r"[+/_-]*+(?:(?:[A-Z]?[a-z]++[0-9]*+|[A-Z]++[0-9]*+|[0-9]++)(?:[+/_-]++|\Z))++"
).fullmatch
WORD_PATTERN = re.compile("([A-Za-z]+)[0-9]*")
# Long words in languages with poor vocabulary coverage score near the threshold, so words must clear it by this margin.
WORD_MARGIN = 0.1

# Prefixes that identify a non-secret string with no recognizable pattern of its own.
NON_SECRET_PREFIXES = {
    "label of a digest": r"""\b(?i:md5|sha-?(?:1|224|256|384|512)|h1|etag|checksum)["']? ?[:=] ?["']?""",
    "file inside a data URL": r";base64,",
    "type of a public SSH key": r"\b(?:ssh-(?:rsa|dss|ed25519)|ecdsa-sha2-nistp[0-9]{3}) ",
}
SEARCH_NON_SECRET_PREFIX = re.compile(
    rf"(?:{'|'.join(NON_SECRET_PREFIXES.values())})\Z"
).search
MAX_PREFIX_LENGTH = 24
# Surrounding words can mask a key, so a candidate is retested by path segment, then by parts delimited by "_" or "-".
SEGMENT_PATTERNS = (re.compile("[^/]+"), re.compile("[^_-]+"))

# Pre-tokenization pattern used by the 50,000-token byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging takes superlinear time, so longer strings are tokenized in chunks of this many characters.
TOKENIZE_BATCH_SIZE = 512
# Padding and placeholders like "x1x1x1" tokenize poorly without being random.
MIN_DISTINCT_CHARACTERS = 8
SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class SecretScanner:
    """Scans text for secrets using a vocabulary in tiktoken format (one base64 token and its rank per line)."""

    def __init__(
        self, vocabulary: bytes, min_length: int, max_chars_per_token: float
    ) -> None:
        self._vocabulary = vocabulary
        self._max_chars_per_token = max_chars_per_token
        self._least_length = min_length
        self._forms = {
            **SECRET_PATTERNS,
            RANDOM_KIND: (rf"([A-Za-z0-9+/_-]{{{min_length},}}={{0,2}})", min_length),
        }

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._vocabulary.splitlines())
        }
        return tiktoken.Encoding(
            "secret scan",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def chars_per_token(self, text: str) -> float:
        chunks = (
            text[start : start + TOKENIZE_BATCH_SIZE]
            for start in range(0, len(text), TOKENIZE_BATCH_SIZE)
        )
        return len(text) / sum(
            len(self._encoding.encode_ordinary(chunk)) for chunk in chunks
        )

    def _is_long_and_varied(self, text: str) -> bool:
        return (
            len(text) >= self._least_length
            and len(set(text)) >= MIN_DISTINCT_CHARACTERS
        )

    def _is_random_word(self, word: str) -> bool:
        """Check whether a word looks random. It is lowercased first, since uppercase text always tokenizes poorly."""
        threshold = self._max_chars_per_token - WORD_MARGIN
        return (
            self._is_long_and_varied(word)
            and self.chars_per_token(word.lower()) <= threshold
        )

    def _random_spans(
        self, match: re.Match, segment_patterns: Sequence[re.Pattern] = SEGMENT_PATTERNS
    ) -> Iterator[tuple[int, int]]:
        """Yield the span of the whole match if it looks random, otherwise the spans of any segments that do."""
        candidate = match[0].rstrip("=")
        if not self._is_long_and_varied(candidate) or MATCH_NON_SECRET(candidate):
            return
        if MATCH_WORD_SEQUENCE(candidate):
            yield from (
                word.span()
                for word in WORD_PATTERN.finditer(match.string, *match.span())
                if self._is_random_word(word[1])
            )
        elif self.chars_per_token(candidate) <= self._max_chars_per_token:
            yield match.span()
        elif segment_patterns:
            for segment in segment_patterns[0].finditer(match.string, *match.span()):
                yield from self._random_spans(segment, segment_patterns[1:])

    def _matches(
        self, texts: pa.Array, kind: str
    ) -> Iterator[tuple[int, list[re.Match]]]:
        """Yield ``(row_index, matches)``, prefiltering in Arrow so only the few matching texts are decoded and searched."""
        pattern, min_length = self._forms[kind]
        for row_index in np.flatnonzero(
            pc.match_substring_regex(texts, pattern)
        ).tolist():
            matches = re.finditer(
                pattern, texts[row_index].as_py().decode(errors="replace"), re.ASCII
            )
            yield row_index, [match for match in matches if len(match[1]) >= min_length]

    def scan(self, texts: pa.Array) -> pa.ListArray:
        spans: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
        for kind in SECRET_PATTERNS:
            for row_index, matches in self._matches(texts, kind):
                spans[row_index] += [(kind, *match.span()) for match in matches]
        for row_index, matches in self._matches(texts, RANDOM_KIND):
            is_covered = np.zeros(matches[-1].end(), bool)
            for _, start, end in spans[row_index]:
                is_covered[start:end] = True
            spans[row_index] += [
                (RANDOM_KIND, start, end)
                for match in matches
                if not SEARCH_NON_SECRET_PREFIX(
                    match.string,
                    max(match.start() - MAX_PREFIX_LENGTH, 0),
                    match.start(),
                )
                for start, end in self._random_spans(match)
                if not is_covered[start:end].all()
            ]
        return pa.array(
            [sorted(row_spans, key=lambda span: span[1]) for row_spans in spans],
            SPANS_TYPE,
        )


def find_secrets(
    docs_df: DataFrame,
    vocabulary_file: str,
    min_length: int = 20,
    max_chars_per_token: float = 1.9,
) -> DataFrame:
    """Add or replace ``secrets``, the ``(kind, start, end)`` span of each secret in the full ``text``.

    Offsets are zero-based code points, and ``end`` is exclusive. Each kind in ``SECRET_PATTERNS`` is matched leftmost
    first and without overlap: an assignment (from the start of a name like ``password`` to the end of its value), an
    access key id, and a long hex string. A ``random`` span is a run of at least ``min_length`` base64 characters that
    matches none of the ``NON_SECRET_PATTERNS``, is not covered by those spans, and has at most ``max_chars_per_token``.
    With a 50,000-token vocabulary, random base64 has about 1.3 characters per token, and words 3 or more. Candidates
    that follow one of the ``NON_SECRET_PREFIXES`` are skipped. A candidate that is too word-like overall, such as a
    path containing a key, is tested segment by segment, and single-case words must be below the threshold by
    ``WORD_MARGIN``. Spans are sorted by start, with ties in ``SECRET_KINDS`` order.

    A null or empty text has no spans. Rows are scanned independently, including duplicates, without a shuffle and in
    time linear in their length. Empty input returns no rows.
    """
    spark = docs_df.sparkSession
    scanner = SecretScanner(
        read_tokenizer(vocabulary_file), min_length, max_chars_per_token
    )
    broadcast_scanner = spark.sparkContext.broadcast(scanner)
    scan_udf = sliced_udf(
        spark,
        lambda texts: broadcast_scanner.value.scan(texts),
        "array<struct<kind string, start int, end int>>",
    )
    return with_struct_fields(docs_df, struct(scan_udf("text").alias("secrets")))
