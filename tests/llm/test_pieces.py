import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from subledger.llm import word_cache
from subledger.llm.pieces import PieceModel, decode_pieces, encode_pieces
from subledger.llm.queries import PIECE_MODEL, document_pieces
from subledger.llm.word_cache import TOKEN_IDS_TYPE, WordCache, read_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_stored_rows
from tests.tables import row_multiset, collect_by_key


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_tokenizer(PIECE_MODEL))


@pytest.fixture(scope="module")
def model():
    return PieceModel(read_tokenizer(PIECE_MODEL))


def encode_texts(model, texts):
    return model.encode(
        pa.array([text.encode() for text in texts], pa.large_binary())
    ).to_pylist()


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Build a serialized SentencePiece unigram model with a synthetic vocabulary."""

    def encode_field(field_number, payload):
        return bytes([field_number * 8 + 2, len(payload)]) + payload

    pieces = [
        encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        for piece, score in scores.items()
    ]
    return b"".join(
        encode_field(1, piece)
        for piece in [encode_field(1, b"<unk>") + b"\x18\x02", *pieces]
    )


def test_sample_token_ids_match_sentencepiece(spark, sample_dir, library):
    assert collect_by_key(
        document_pieces(spark, sample_dir), "doc_id", "ids", "round_trip"
    ) == {
        row["doc_id"]: (tuple(library.encode(row["text"])), True)
        for row in read_stored_rows(sample_dir, "documents")
    }


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text(
            st.sampled_from("  ▁aaeintsr.=\r\n1é漢\U00010348")
            | st.characters(codec="utf-8")
        ),
        min_size=1,
    )
)
def test_bpe_encoding_matches_sentencepiece_on_arbitrary_text(model, library, texts):
    assert encode_texts(model, texts) == [library.encode(text) for text in texts]


def test_unigram_model_finds_optimal_segmentation():
    rng = random.Random(1)
    pieces = {
        prefix + "".join(rng.choices("abc", k=rng.randint(1, 4)))
        for prefix in ("", "▁")
        for _ in range(30)
    }
    model_proto = build_unigram_model(
        {piece: -rng.uniform(1, 9) for piece in sorted(pieces | {"▁", "a", "b", "c"})}
    )
    texts = ["".join(rng.choices("aaabbbccc z", k=40)) for _ in range(300)]
    processor = SentencePieceProcessor(model_proto=model_proto)
    # Compare sorted IDs: permutations of the same pieces have equal scores, and rounding breaks the tie.
    assert list(map(sorted, encode_texts(PieceModel(model_proto), texts))) == list(
        map(sorted, processor.encode(texts))
    )


def test_rejects_pieces_spanning_word_boundaries():
    with pytest.raises(ValueError):
        PieceModel(build_unigram_model({"▁a▁b": -1.0}))


def test_decoding_matches_sentencepiece(model, library):
    ids = [
        [],
        [1, 2],
        [1, *library.encode("after a control id"), 2],
        library.encode("  é\U00010348"),
        [0, 264],
    ]
    assert model.decode(pa.array(ids, TOKEN_IDS_TYPE)).to_pylist() == [
        library.decode(row).encode() for row in ids
    ]


def test_edge_case_and_duplicate_rows_round_trip(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    encoded_df = encode_pieces(
        documents(spark, rows).withColumn("ids", lit("old")), PIECE_MODEL
    )
    assert row_multiset(
        decode_pieces(encoded_df, PIECE_MODEL),
        "doc_id",
        "text",
        "round_trip",
        "n_tokens = size(ids)",
    ) == Counter((doc_id, text or "", True, True) for doc_id, text in rows)
    assert decode_pieces(
        encode_pieces(documents(spark, []), PIECE_MODEL), PIECE_MODEL
    ).isEmpty()


def test_handles_undecodable_ids_and_flags_lossy_encoding(spark):
    ids_df = spark.createDataFrame(
        [(1, None), (2, [None]), (3, [10**6]), (4, [3 + 0xFF])], "n int, ids array<int>"
    )
    assert collect_by_key(
        decode_pieces(ids_df.coalesce(1), PIECE_MODEL), "n", "text"
    ) == {1: "", 2: " ⁇ ", 3: " ⁇ ", 4: "�"}
    assert (
        not encode_pieces(documents(spark, [(1, "a▁b")]), PIECE_MODEL)
        .first()
        .round_trip
    )


def test_word_cache_reuses_encodings_and_remains_correct_when_full(monkeypatch):
    cache_misses = []

    def fake_encode(words):
        cache_misses.extend(words)
        return [[len(word)] * len(word) for word in words]

    cache = WordCache(fake_encode, batch_words=2)
    assert cache.ids_of_texts(
        pa.array([b"bb", b"a", b"", b"bb"]), [0, 1, 1, 4]
    ).to_pylist() == [[2, 2], [], [1, 2, 2]]
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 0)
    assert cache.ids_of_texts(pa.array([b"c", b"a"]), [0, 2]).to_pylist() == [[1, 1]]
    assert cache.ids_of_texts(pa.array([b"c", b"bb"]), [0, 2]).to_pylist() == [
        [1, 2, 2]
    ]
    assert cache_misses == ["", "a", "bb", "c", "bb"]
