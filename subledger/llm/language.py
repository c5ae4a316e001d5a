"""Language identification using prediction by partial matching (PPM).

The predicted language is the one whose model encodes the text in the fewest bits. Each language has a byte context
tree with static counts. A byte is encoded in the longest context in which it was observed, after an escape from each
longer context. Escapes use method C (PPMC) and exclude the bytes observed in the escaped context.
"""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from subledger.functions.columns import is_true, alias_columns
from subledger.llm.columns import with_struct_fields
from subledger.llm.tasks import (
    as_bytes,
    map_slices,
    sizes_to_offsets,
    sliced_udf,
    struct_array,
    segment_sums,
)
from subledger.operators.joins import lookup
from subledger.storage.scratch import materialize, materialize_counting, scratch_scope

UNDETERMINED = "und"
# A context and the byte that follows it must fit in a signed 64-bit integer.
MAX_CONTEXT_BYTES = 6
# Larger slices have a lower proportion of distinct n-grams to score.
SCORING_SLICE_BYTES = 2 * 2**20
# Every worker holds a copy of the model, at about 50 bytes per n-gram.
MOST_MODEL_GRAMS = 10_000_000


def _extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte n-grams of all texts and each text's offset into them.

    An n-gram packs a byte and the ``order`` bytes before it into a big-endian integer. Texts are left-padded with
    spaces.
    """
    values = as_bytes(texts).to_pylist()
    data = (b" " * order).join([b"", *values, bytes(8)])
    byte_windows = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    sizes = [len(value) for value in values]
    starts = sizes_to_offsets([size + order for size in sizes]).tolist()
    ngrams = np.concatenate(
        [byte_windows[start : start + size] for start, size in zip(starts, sizes)],
        dtype=np.uint64,
    )
    ngrams >>= 8 * (7 - order)
    return ngrams.view(np.int64), sizes_to_offsets(sizes)


def _lookup_indices(
    sorted_keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(sorted_keys, wanted).clip(max=len(sorted_keys) - 1)
    is_found = sorted_keys[indices] == wanted
    return is_found, indices[is_found]


@dataclass(frozen=True)
class _ContextLevel:
    """Bit costs of observed bytes and of escapes, for all contexts of one length."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """PPM model for one language, built from its highest-order n-gram counts."""

    def __init__(
        self, max_order_ngrams: np.ndarray, uses: np.ndarray, order: int
    ) -> None:
        self._levels: list[_ContextLevel] = []
        prev_counts = prev_totals = np.empty(0)
        for length in range(order + 1):
            ngrams, ngram_indices = np.unique(
                max_order_ngrams % 256 ** (length + 1), return_inverse=True
            )
            contexts, context_indices, distinct_counts = np.unique(
                ngrams >> 8, return_inverse=True, return_counts=True
            )
            counts = np.bincount(ngram_indices, uses)
            totals = np.bincount(context_indices, counts) + distinct_counts
            # Counts are static, so the gain from exclusion can be precomputed and folded into the escape cost.
            if length == 0:
                exclusion_gain = 1 / np.maximum(256 - distinct_counts, 1)
            else:
                prev_level = self._levels[-1]
                backoff_totals = prev_totals[
                    np.searchsorted(prev_level.contexts, contexts % 256 ** (length - 1))
                ]
                excluded_counts = np.bincount(
                    context_indices,
                    prev_counts[
                        np.searchsorted(prev_level.grams, ngrams % 256**length)
                    ],
                )
                exclusion_gain = backoff_totals / (backoff_totals - excluded_counts)
            ngram_bits = np.log2(totals[context_indices] / counts)
            escape_bits = np.log2(totals / distinct_counts / exclusion_gain)
            self._levels.append(
                _ContextLevel(ngrams, ngram_bits, contexts, escape_bits)
            )
            prev_counts, prev_totals = counts, totals

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self._levels))):
            suffixes = ngrams[pending] & 256 ** (length + 1) - 1
            has_ngram, indices = _lookup_indices(level.grams, suffixes)
            bits[pending[has_ngram]] += level.gram_bits[indices]
            pending = pending[~has_ngram]
            has_context, indices = _lookup_indices(
                level.contexts, suffixes[~has_ngram] >> 8
            )
            bits[pending[has_context]] += level.escape_bits[indices]
        return bits


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return total code lengths in bits, with one row per language and one column per text."""
        ngrams, offsets = _extract_byte_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        distinct_ngrams = encoded.dictionary.to_numpy()
        ngram_indices = encoded.indices.to_numpy().astype(np.intp)
        sorted_ngrams, ranks = np.unique(distinct_ngrams, return_inverse=True)
        return np.array(
            [
                segment_sums(
                    tree.code_lengths(sorted_ngrams)[ranks].take(ngram_indices), offsets
                )
                for tree in self.trees.values()
            ]
        )

    def identify(self, texts: pa.Array) -> pa.StructArray:
        bits = self.code_lengths(texts)
        sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
        best_bits, is_empty = bits.min(axis=0), sizes == 0
        runner_up_bits = np.minimum(
            np.sort(bits, axis=0)[1:].min(axis=0, initial=np.inf), 8 * sizes
        )
        return struct_array(
            lang_pred=pa.array([*self.trees, UNDETERMINED]).take(
                np.where(is_empty, len(bits), bits.argmin(axis=0))
            ),
            score=1
            - np.exp2(np.minimum(best_bits - runner_up_bits, 0) / np.maximum(sizes, 1)),
            bits_per_byte=pa.array(best_bits / np.maximum(sizes, 1), mask=is_empty),
        )


def _has_letter() -> Column:
    return is_true(col("text").rlike(r"\p{L}"))


def fit_language_model(
    labelled_df: DataFrame, order: int = 4, sample_texts: int = 2000
) -> LanguageModel:
    """Fit a model with contexts of up to ``order`` bytes on ``(lang, text)`` rows.

    Each language is trained on every n-gram of up to ``sample_texts`` distinct full texts, sampled by hash. Rows
    with a null language or no letters are ignored, and texts are deduplicated. Raises ``ValueError`` before
    collecting to the driver if the model exceeds ``MOST_MODEL_GRAMS`` n-grams.
    """
    if not 0 <= order <= MAX_CONTEXT_BYTES:
        raise ValueError(f"The order must be between 0 and {MAX_CONTEXT_BYTES}")

    def count_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
        count_batches = []
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            ngrams, counts = pc.value_counts(
                _extract_byte_ngrams(texts, order)[0]
            ).flatten()
            count_batches.append(
                pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams,
                        "uses": counts,
                    }
                )
            )
        return pa.concat_batches(count_batches)

    with scratch_scope():
        sample_df = _sample_per_language(
            labelled_df.select("lang", "text").filter("lang IS NOT NULL"), sample_texts
        )
        counts_df = map_slices(
            sample_df, "text", count_ngrams, "lang string, gram long, uses long"
        )
        counts_df, num_ngrams = materialize_counting(
            counts_df.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
        )
        if num_ngrams > MOST_MODEL_GRAMS:
            raise ValueError(
                f"A model of {num_ngrams:,} grams is too large; lower the order, the sample or the languages"
            )
        counts_table = counts_df.toArrow()
    trees = {}
    for lang in sorted(counts_table["lang"].unique().to_pylist()):
        lang_counts = counts_table.filter(pc.equal(counts_table["lang"], lang))
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["uses"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def _sample_per_language(labelled_df: DataFrame, texts: int) -> DataFrame:
    """Sample up to ``texts`` distinct texts per language.

    Each language is downsampled during the scan to about twice the sample size, to limit the shuffle and sort.
    """
    text_hash = xxhash64("text")
    # Duplicates share a hash, so the sampling rate must be based on the number of distinct eligible texts.
    counts_df = materialize(
        labelled_df.filter(_has_letter())
        .groupBy("lang")
        .agg(count_distinct(text_hash).alias("count"))
    )
    hash_fraction = shiftrightunsigned(text_hash, 11) / 2**53
    sampled_df = lookup(labelled_df, counts_df, "lang", spread="text").filter(
        (hash_fraction * col("count") < 2 * texts) & _has_letter()
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(hash_fraction, "text")
    )
    return (
        sampled_df.distinct()
        .withColumn("place", row_number)
        .filter(col("place") <= texts)
        .select("lang", "text")
    )


def _predict_language(docs_df: DataFrame, model: LanguageModel) -> Column:
    if not model.trees:
        return struct(
            *alias_columns(
                lang_pred=lit(UNDETERMINED),
                score=0.0,
                bits_per_byte=lit(None).cast("double"),
            )
        )
    model_broadcast = docs_df.sparkSession.sparkContext.broadcast(model)
    return_schema = "lang_pred string, score double, bits_per_byte double"
    identify_udf = sliced_udf(
        docs_df.sparkSession,
        lambda texts: model_broadcast.value.identify(texts),
        return_schema,
        SCORING_SLICE_BYTES,
    )
    return identify_udf(when(_has_letter(), col("text")))


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` and ``bits_per_byte``, computed from the full ``text``.

    ``score`` is ``1 - 2 ** -margin``, where the margin is the bits per byte saved over the next-best language or raw
    bytes, whichever is cheaper. It is therefore low for mixed-language text and for languages not in the model.
    Ties are broken alphabetically and score 0. A text that is null or has no letters gets ``und``, a score of 0 and
    null ``bits_per_byte``, as does every text if the model is empty. Duplicate rows are each scored, and empty input
    produces an empty DataFrame.
    """
    return with_struct_fields(docs_df, _predict_language(docs_df, model))


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.05,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return, unchanged, the rows confidently identified as one of ``languages`` (default: all in the model).

    The correct language's margin depends on how much the languages overlap: about three bits per byte with little
    overlap, and one or less if they quote each other. The default ``min_score`` therefore rejects only near ties;
    raise it to reject more mixed-language text. Rows are also dropped if even the best language exceeds
    ``max_bits_per_byte``. An empty model keeps every text that contains a letter.
    """
    if not model.trees:
        return docs_df.filter(_has_letter())
    prediction = _predict_language(docs_df, model)
    is_target_language = prediction["lang_pred"].isin(
        *(model.trees if languages is None else languages)
    )
    return docs_df.filter(
        is_target_language
        & (prediction["score"] >= min_score)
        & (prediction["bits_per_byte"] <= max_bits_per_byte)
    )
