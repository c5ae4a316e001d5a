"""Detect benchmark contamination in a corpus using a prefix-filtered set join.

Each window of a benchmark item is a set of shingles, all of which appear in any document that contains the window.
With shingles ordered by ascending corpus frequency, only the first is therefore needed as the join prefix.
Join candidates are filtered by length and position, then verified word for word.

Document texts are scanned twice and never shuffled. A Bloom filter drops non-matching shingles during the scan.
"""

from collections.abc import Iterator
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from subledger.functions.columns import with_columns_evaluated_once, alias_columns
from subledger.llm.bloom import BloomFilter
from subledger.llm.columns import ascii_lower, document_key, key_by_document
from subledger.llm.tasks import map_slices, sliced_udf, struct_array
from subledger.llm.words import Words, rolling_hashes
from subledger.operators.joins import broadcast_if_small, lookup
from subledger.operators.ordering import first_per_key
from subledger.storage.scratch import materialize, materialize_result

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEPARATORS = bytes(
    code for code in range(128) if chr(code) not in ascii_letters + digits
)
SHINGLE_WORDS = 4

_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "token": pa.int64(),
            "position": pa.int32(),
            "context_start": pa.int32(),
            "context": pa.binary(),
        }
    )
)


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Match each full ``(doc_id, text)`` document against the benchmark's ``(item_id, text)``, ignoring ASCII case.

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter. Returns one row
    per row of ``docs_df``, with:

    - ``doc_id``, the ``document`` key, and ``n_words``;
    - ``spans``: the zero-based ``start`` and exclusive ``end`` word offsets of each window match;
    - ``n_hit``, the number of words the spans cover, and ``item_ids``, the sorted ids of the matched items;
    - ``contaminated``: whether ``n_hit`` is positive and at least ``min_hit_percent`` percent of ``n_words``.

    A null text has no words. Rows with a null or duplicate ``doc_id`` are each evaluated on their own text.
    Duplicate item ids are listed once; items with a null id count toward ``n_hit`` but are not listed. If the
    benchmark is empty, no document is contaminated. Other columns are ignored.
    """

    def compute_contamination() -> DataFrame:
        prefixes_df = _select_rarest_shingles(
            _build_benchmark_windows(benchmark, window_words), docs_df
        )
        probed_df = _probe_documents(docs_df, prefixes_df)
        matches_df = materialize(_find_window_matches(probed_df, prefixes_df))
        joined_df = lookup(
            probed_df.drop("candidates"), matches_df, "document", spread="n_words"
        ).withColumns(
            {
                "spans": coalesce("spans", array()),
                "item_ids": coalesce("item_ids", array()),
            }
        )
        return joined_df.withColumn(
            "n_hit", _count_covered_words(col("spans"))
        ).selectExpr(
            "document.doc_id",
            "*",
            f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words AS contaminated",
        )

    return materialize_result(docs_df.sparkSession, compute_contamination)


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags with the given options, leaving the rest unchanged."""
    report_df = find_contamination(docs_df, benchmark, **options)
    contaminated_df = broadcast_if_small(
        materialize(report_df.where("contaminated").select("document").distinct())
    )
    return lookup(
        key_by_document(docs_df),
        contaminated_df,
        "document",
        spread="document",
        how="anti",
    ).select("row.*")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct window's text (``window``), word count (``length``) and source ``item_ids``."""
    words = regexp_extract_all(ascii_lower(col("text")), lit(WORD_PATTERN), 0)
    items_df = with_columns_evaluated_once(
        benchmark.select("item_id", "text"), words=words
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    return (
        items_df.where(size("words") > 0)
        .select("item_id", "words", explode(starts).alias("start"))
        .select("item_id", F.slice("words", "start", window_words).alias("words"))
        .groupBy(*alias_columns(window=array_join("words", " "), length=size("words")))
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )


def _window_shingles(windows: pa.Array) -> pa.ListArray:
    words = Words.split(windows, SEPARATORS)
    hashes = words.hashes()
    widths = np.minimum(words.counts, SHINGLE_WORDS).tolist()
    shingles = {
        width: rolling_hashes(hashes, width).view(np.int64) for width in set(widths)
    }
    bounds = zip(words.first, words.first[1:], widths)
    return pa.array(
        [shingles[width][start : end - width + 1] for start, end, width in bounds],
        pa.list_(pa.int64()),
    )


def _max_extra_words_by_width(windows: DataFrame) -> dict[int, int]:
    """Map each shingle width in use to the maximum number of words its windows have beyond that width."""
    lengths = sorted(
        row.length for row in windows.select("length").distinct().collect()
    )
    return {
        min(length, SHINGLE_WORDS): max(length - SHINGLE_WORDS, 0) for length in lengths
    }


def _select_rarest_shingles(windows: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Return each window with the ``token`` and ``offset`` of its least frequent shingle in the corpus.

    Windows with a shingle that appears in no document cannot match and are dropped.
    """
    shingles_udf = sliced_udf(docs_df.sparkSession, _window_shingles, "array<bigint>")
    windows = materialize(windows.withColumn("tokens", shingles_udf("window")))
    shingles_df = windows.select(
        "window", "length", "item_ids", posexplode("tokens").alias("offset", "token")
    )
    bloom_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        BloomFilter.of(shingles_df.select("token").distinct())
    )
    widths = list(_max_extra_words_by_width(windows))

    def count_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.split(batch["text"], SEPARATORS)
        candidate_tokens = [
            tokens
            for _, _, _, tokens in _iter_candidate_shingles(
                words, widths, bloom_broadcast.value
            )
        ]
        tokens, counts = np.unique(
            np.concatenate([np.empty(0, np.int64), *candidate_tokens]),
            return_counts=True,
        )
        return pa.record_batch({"token": tokens, "uses": counts})

    partial_counts_df = map_slices(
        docs_df.select("text"), "text", count_shingles, "token long, uses long"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("token").agg(F.sum("uses").alias("uses"))
    )
    rarest_df = first_per_key(
        lookup(shingles_df, counts_df, "token", spread="window"),
        ["window"],
        ["uses", "token", "offset"],
    )
    return materialize(rarest_df.where("uses IS NOT NULL"))


def _iter_candidate_shingles(
    words: Words, widths: list[int], bloom_filter: BloomFilter
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each width with the text indices, word positions and hashes of shingles that pass the Bloom filter."""
    hashes = words.hashes()
    for width in widths:
        shingles = rolling_hashes(hashes, width)
        starts = bloom_filter.find(shingles)
        text_indices = np.searchsorted(words.first, starts, side="right") - 1
        within_text = starts + width <= words.first[text_indices + 1]
        starts = starts[within_text]
        text_indices = text_indices[within_text]
        yield width, text_indices, starts - words.first[text_indices], shingles[
            starts
        ].view(np.int64)


def _probe_documents(docs_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    """Return each document's ``n_words`` and ``candidates``: prefix tokens with the context a window could span."""
    bloom_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        BloomFilter.of(prefixes_df.select("token"))
    )
    max_extra_words = _max_extra_words_by_width(prefixes_df)

    def find_candidates(texts: pa.Array) -> pa.StructArray:
        words = Words.split(texts, SEPARATORS)
        word_counts = words.counts
        word_offsets = words.first
        candidates = [[] for _ in range(len(texts))]
        for width, *hit_columns in _iter_candidate_shingles(
            words, list(max_extra_words), bloom_broadcast.value
        ):
            for text_index, position, token in zip(
                *(column.tolist() for column in hit_columns)
            ):
                start = max(position - max_extra_words[width], 0)
                end = min(
                    position + width + max_extra_words[width], word_counts[text_index]
                )
                context = words.data[
                    words.starts[word_offsets[text_index] + start] : words.ends[
                        word_offsets[text_index] + end - 1
                    ]
                ]
                candidates[text_index].append(
                    (token, position, start, b" ".join(context.split()))
                )
        return struct_array(
            n_words=word_counts, candidates=pa.array(candidates, _CANDIDATES_TYPE)
        )

    return_schema = (
        f"n_words bigint, candidates {from_arrow_type(_CANDIDATES_TYPE).simpleString()}"
    )
    probe_result = sliced_udf(docs_df.sparkSession, find_candidates, return_schema)(
        "text"
    )
    return materialize(
        docs_df.select(document_key().alias("document"), inline(array(probe_result)))
    )


def _find_window_matches(probed_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    candidates_df = probed_df.select("document", "n_words", inline("candidates"))
    aligned_words = F.slice(
        split(col("context").cast("string"), " "),
        expr("start - context_start + 1"),
        "length",
    )
    in_bounds = expr(
        "length <= n_words AND start BETWEEN context_start AND n_words - length"
    )
    return (
        lookup(candidates_df, prefixes_df, "token", spread="document", how="inner")
        .withColumn("start", col("position") - col("offset"))
        .where(when(in_bounds, array_join(aligned_words, " ") == col("window")))
        .groupBy("document")
        .agg(
            *alias_columns(
                spans=sort_array(
                    collect_set(struct("start", expr("start + length").alias("end")))
                ),
                item_ids=sort_array(array_distinct(flatten(collect_set("item_ids")))),
            )
        )
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by the union of the spans, which must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        return struct(
            *alias_columns(
                words=acc["words"] + end - greatest(acc["end"], span["start"]), end=end
            )
        )

    return aggregate(spans, struct(*alias_columns(words=0, end=0)), merge_span)[
        "words"
    ].cast("bigint")
