import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from subledger.llm import language
from subledger.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from subledger.llm.queries import language_predictions
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    read_stored_rows,
    write_corpus,
)
from tests.tables import row_multiset, collect_by_key

ORDER = 3
TRAINING = {
    lang: [generate_text(60, seed, lang) for seed in range(5)]
    for lang in sorted(SYLLABLES)
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(lang, text) for lang, texts in TRAINING.items() for text in texts]
    ignored_rows = [(None, "unlabelled"), ("xx", None), ("xx", "123"), rows[0]]
    return fit_language_model(
        spark.createDataFrame(rows + ignored_rows, "lang string, text string").coalesce(
            2
        ),
        ORDER,
    )


def reference_bits(training_texts, text):
    def extract_contexts(input_text):
        data = b" " * ORDER + input_text.encode()
        return [
            ([data[i - length : i] for length in range(ORDER, -1, -1)], data[i])
            for i in range(ORDER, len(data))
        ]

    context_counts, bits = defaultdict(Counter), 0.0
    for contexts, byte in (
        pair
        for training_text in training_texts
        for pair in extract_contexts(training_text)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    for contexts, byte in extract_contexts(text):
        excluded = set()
        for counts in (
            context_counts[context] for context in contexts if context in context_counts
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def reference_language_score(text):
    best, second_best, *_ = sorted(
        reference_bits(training_texts, text) / len(text.encode())
        for training_texts in TRAINING.values()
    )
    return max(1 - 2 ** (best - min(second_best, 8)), 0)


def test_code_lengths_match_bytewise_reference(model):
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        *(generate_text(40, 99, lang) for lang in SYLLABLES),
    ]
    assert list(model.trees) == list(TRAINING)
    for actual, training_texts in zip(
        model.code_lengths(pa.array(texts)), TRAINING.values()
    ):
        assert actual.tolist() == pytest.approx(
            [reference_bits(training_texts, text) for text in texts]
        )


@pytest.mark.parametrize(
    "padding", ["'copied text'", "string(id)"], ids=["copies", "letterless"]
)
def test_duplicate_and_non_alphabetic_rows_do_not_reduce_sample_size(spark, padding):
    texts = ["copied text", *(generate_text(20, seed) for seed in range(200))]
    base_df = spark.createDataFrame(
        [("en", text) for text in texts], "lang string, text string"
    ).coalesce(2)
    padded_df = base_df.union(
        spark.range(50_000, numPartitions=2).selectExpr("'en'", padding)
    )
    expected = fit_language_model(
        base_df.orderBy(shiftrightunsigned(xxhash64("text"), 11)).limit(50), ORDER
    )
    actual = fit_language_model(padded_df, ORDER, sample_texts=50)
    assert list(actual.trees) == ["en"]
    assert actual.code_lengths(pa.array(texts)) == pytest.approx(
        expected.code_lengths(pa.array(texts))
    )


def test_held_out_accuracy_on_sample(spark, sample_dir):
    predictions = collect_by_key(
        language_predictions(spark, sample_dir),
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
    )
    held_out = [
        row
        for row in read_stored_rows(sample_dir, "documents")
        if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
    ]
    assert sum(is_held_out for is_held_out, _, _ in predictions.values()) == len(
        held_out
    )
    assert sum(
        predictions[row["doc_id"]][:2] == (True, row["lang"]) for row in held_out
    ) >= 0.97 * len(held_out)
    assert all(0 <= score <= 1 for _, _, score in predictions.values())


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (
            n,
            generate_text(30, n),
            "xx" if zlib.crc32(b"%d" % n) % 4 == 2 else "en",
            None,
            None,
        )
        for n in range(20)
    ]
    predictions = language_predictions(
        spark, write_corpus(spark, tmp_path, documents=rows)
    )
    assert set(row_multiset(predictions, "held_out", "lang_pred")) == {
        (True, "en"),
        (False, "en"),
    }


def test_prediction_uses_full_text_and_handles_edge_cases(spark, model):
    mostly_french = f"{generate_text(2000)} {generate_text(30_000, lang='fr')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3"),
        (4, mostly_french),
        *[(None, generate_text(30, 7, "de"))] * 2,
    ]
    predictions = identify_languages(
        documents(spark, rows).withColumn("score", lit("old")), model
    )
    assert row_multiset(
        predictions, "doc_id", "lang_pred", "round(score)", "bits_per_byte IS NULL"
    ) == {
        (1, "und", 0, True): 1,
        (2, "und", 0, True): 1,
        (3, "und", 0, True): 1,
        (4, "fr", 1, False): 1,
        (None, "de", 1, False): 2,
    }
    assert collect_by_key(predictions.distinct(), "doc_id", "score") == pytest.approx(
        {
            1: 0,
            2: 0,
            3: 0,
            **{doc_id: reference_language_score(text) for doc_id, text in rows[3:]},
        }
    )


def test_mixed_unseen_and_tied_languages_score_low(spark):
    rows = [
        (lang, generate_text(300, seed, lang))
        for lang in ("en", "fr")
        for seed in range(5)
    ]
    model = fit_language_model(
        spark.createDataFrame(rows, "lang string, text string").coalesce(2), ORDER
    )
    texts = [
        generate_text(80, 9),
        f"{generate_text(100, 9)} {generate_text(80, 9, 'fr')}",
        generate_text(80, 9, "de"),
    ]
    assert set(
        row_multiset(
            filter_by_language(
                documents(spark, enumerate(texts)), model, min_score=0.5
            ),
            "doc_id",
        )
    ) == {(0,)}
    tied_model = LanguageModel(
        ORDER, {"aa": model.trees["en"], "bb": model.trees["en"]}
    )
    assert row_multiset(
        identify_languages(documents(spark, [(1, texts[0])]), tied_model),
        "lang_pred",
        "score",
    ) == {("aa", 0): 1}


def test_default_filter_keeps_clean_texts_despite_mixed_language_training_data(spark):
    lang_pairs = {"en": "fr", "fr": "en"}.items()
    rows = [
        (lang, f"{generate_text(500, n, lang)} {generate_text(200, -n, other_lang)}")
        for lang, other_lang in lang_pairs
        for n in range(20)
    ]
    model = fit_language_model(
        spark.createDataFrame(rows, "lang string, text string").coalesce(2), order=1
    )
    clean_df = documents(
        spark,
        [
            (n, generate_text(200, 100 + n, lang))
            for lang in ("en", "fr")
            for n in range(20)
        ],
    )
    assert filter_by_language(clean_df, model, min_score=0.5).isEmpty()
    assert row_multiset(filter_by_language(clean_df, model)) == row_multiset(clean_df)


def test_fit_keeps_all_ngrams_of_large_script_and_rejects_oversized_model(
    spark, monkeypatch
):
    rng = random.Random(1)
    texts = [
        "".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(1000))
        for _ in range(101)
    ]
    training_df = spark.createDataFrame(
        [("zh", text) for text in texts[1:]], "lang string, text string"
    ).coalesce(2)
    sample = texts[0] + texts[1]
    actual = fit_language_model(training_df, ORDER).code_lengths(pa.array([sample]))
    assert actual.item() == pytest.approx(reference_bits(texts[1:], sample))
    monkeypatch.setattr(language, "MOST_MODEL_GRAMS", 250_000)
    with pytest.raises(ValueError, match="too large"):
        fit_language_model(training_df, ORDER)


def test_filter_rejects_unknown_scripts_and_unselected_languages(spark, model):
    docs = documents(
        spark,
        enumerate(
            [
                generate_text(30, 8),
                generate_text(30, 8, "fr"),
                "совсем другой язык",
                None,
            ]
        ),
    )
    assert set(row_multiset(filter_by_language(docs, model), "doc_id")) == {(0,), (1,)}
    assert set(row_multiset(filter_by_language(docs, model, ["fr"]), "doc_id")) == {
        (1,)
    }


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_model = fit_language_model(
        spark.createDataFrame([], "lang string, text string")
    )
    docs = documents(spark, [(1, "words"), (2, "12")])
    assert row_multiset(
        identify_languages(docs, empty_model), "lang_pred", "score"
    ) == {("und", 0): 2}
    assert row_multiset(filter_by_language(docs, empty_model)) == {(1, "words"): 1}
