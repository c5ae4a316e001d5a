import os
import random
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from subledger.llm import alignment
from subledger.llm.alignment import (
    Aligner,
    ByteBpe,
    align_tokenizers,
    coalesce,
    count_links,
    score_links,
)
from subledger.llm.queries import (
    BYTE_TOKENIZER,
    PIECE_MODEL,
    WORD_TOKENIZER,
    tokenizer_alignments,
)
from subledger.llm.word_cache import read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_stored_rows,
    write_corpus,
)
from tests.tables import row_multiset


@cache
def libraries():
    byte_bpe = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{BYTE_TOKENIZER}")
    byte_bpe.encode_special_tokens = True
    return byte_bpe, SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL}"
    )


def reference_alignment(text):
    """Return token IDs, serialized groups and links by mapping each byte to its token in both library tokenizers."""
    if not text or "▁" in text:
        return [], [], [], []
    byte_bpe, sp_model = libraries()
    a_encoding = byte_bpe.encode(f" {text}", add_special_tokens=False)
    b_ids = sp_model.encode(text)
    a_ids = a_encoding.ids
    a_sizes = [len(token) for token in a_encoding.tokens]
    b_sizes = [
        (
            1
            if sp_model.is_byte(token_id)
            else len(sp_model.id_to_piece(token_id).replace("▁", " ").encode())
        )
        for token_id in b_ids
    ]
    byte_to_token = (
        [index for index, size in enumerate(sizes) for _ in range(size)]
        for sizes in (a_sizes, b_sizes)
    )
    a_boundaries, b_boundaries = (
        {end: index for index, end in enumerate(accumulate(sizes, initial=0))}
        for sizes in (a_sizes, b_sizes)
    )
    groups = [
        "|".join(
            ",".join(map(str, ids[boundaries[start] : boundaries[end]]))
            for ids, boundaries in ((a_ids, a_boundaries), (b_ids, b_boundaries))
        )
        for start, end in pairwise(sorted(a_boundaries.keys() & b_boundaries.keys()))
    ]
    return a_ids, b_ids, groups, sorted(set(zip(*byte_to_token, strict=True)))


def reference_alignment_scores(rows):
    aligned = [(doc_id, *reference_alignment(text)) for doc_id, text in rows]
    pair_counts = Counter(
        (a_ids[i], b_ids[j]) for _, a_ids, b_ids, _, links in aligned for i, j in links
    )
    max_counts = Counter()
    for (_, b_id), count in pair_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return Counter(
        (
            doc_id,
            len(a_ids),
            len(b_ids),
            len(groups),
            len(links),
            sum(
                pair_counts[a_ids[i], b_ids[j]] == max_counts[b_ids[j]]
                for i, j in links
            ),
            sum(pair_counts[a_ids[i], b_ids[j]] for i, j in links),
            sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for doc_id, a_ids, b_ids, groups, links in aligned
    )


def test_coalesce_matches_hand_computed_intervals():
    actual = coalesce(np.array([0, 2, 5, 6, 9]), np.array([0, 1, 3, 5, 6, 7, 9]))
    assert (actual.first_a.tolist(), actual.first_b.tolist()) == (
        [0, 2, 3, 4],
        [0, 3, 4, 6],
    )
    assert list(zip(actual.link_a, actual.link_b)) == [
        (0, 0),
        (0, 1),
        (1, 1),
        (1, 2),
        (2, 3),
        (3, 4),
        (3, 5),
    ]


def test_alignment_matches_reference_on_random_texts():
    rng = random.Random(1)
    fragments = [
        *" \n\t.,'aZé7▁\0",
        "  ",
        " ",
        " ",
        "\x85",
        "\x1c",
        "'s",
        "the",
        "да",
        "漢",
        "😀",
        "<|endoftext|>",
    ]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "".join(rng.choices(fragments, k=n % 14)) for n in range(6000)
    ]
    aligner = Aligner(read_tokenizer(BYTE_TOKENIZER), read_tokenizer(PIECE_MODEL))
    for text, actual in zip(
        texts, aligner.align(pa.array(texts).cast(pa.binary())).to_pylist(), strict=True
    ):
        a_ids, b_ids, groups, links = reference_alignment(text)
        assert (actual["a_ids"], actual["b_ids"], actual["groups"]) == (
            a_ids,
            b_ids,
            ";".join(groups),
        ), text
        assert list(zip(actual["link_a"], actual["link_b"])) == links
        assert actual["b_ends"] == list(
            accumulate(group.split("|")[1].count(",") + 1 for group in groups)
        )


def test_scores_match_reference_on_sample_data(spark, data_root):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(data_root / "sf0.001", "documents")
    ]
    assert row_multiset(
        tokenizer_alignments(spark, str(data_root / "sf0.001"))
    ) == reference_alignment_scores(rows)


def test_edge_case_scores_match_reference_when_most_pairs_are_not_broadcast(
    as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", 100)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a ▁ mark", generate_text(60_000)]),
        *[(None, generate_text(30, 1, "fr"))] * 2,
        (4, "same id"),
    ]
    corpus_dir = write_corpus(
        as_if_large, tmp_path, documents=[(*row, None, None, None) for row in rows]
    )
    assert row_multiset(
        tokenizer_alignments(as_if_large, corpus_dir)
    ) == reference_alignment_scores(rows)


def test_marks_all_tied_links_as_best_and_overwrites_conflicting_columns(spark):
    docs = documents(spark, [(1, "да")]).withColumns(
        {name: lit("old") for name in ("groups", "n_best", "row")}
    )
    aligned = align_tokenizers(docs, BYTE_TOKENIZER, PIECE_MODEL)
    a_ids, b_ids, groups, links = reference_alignment("да")
    assert len(links) > len(b_ids)
    assert set(row_multiset(count_links(aligned).drop("pair"))) == {
        (a_ids[i], b_ids[j], 1, True) for i, j in links
    }
    assert row_multiset(score_links(aligned, ["groups", "row", "n_best"])) == {
        (";".join(groups), "old", *[len(links)] * 2): 1
    }


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_tokens(spark, tmp_path, rows):
    corpus_dir = write_corpus(
        spark, tmp_path, documents=[(*row, None, None, None) for row in rows]
    )
    assert row_multiset(
        tokenizer_alignments(spark, corpus_dir)
    ) == reference_alignment_scores(rows)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError):
        ByteBpe(read_tokenizer(WORD_TOKENIZER))
