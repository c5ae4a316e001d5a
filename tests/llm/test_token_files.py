import heapq
import random
import zlib
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from subledger.llm.huffman import HuffmanCode, code_lengths
from subledger.llm.queries import WORD_TOKENIZER, token_file_index
from subledger.llm.token_files import read_token_files, write_token_files
from subledger.llm.word_cache import read_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_stored_rows
from tests.tables import collect_by_key


def pack_token_ids(tokenizer_file, texts, end_id):
    tokenizer = Tokenizer.from_buffer(read_tokenizer(tokenizer_file))
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [np.array([*ids, end_id], "<u4").tobytes() for ids in encoded]


def test_loose_length_limit_matches_standard_huffman_cost():
    counts = np.random.default_rng(1).zipf(1.6, 300).clip(max=999)
    heap, cost = sorted(counts.tolist()), 0
    while len(heap) > 1:
        cost += (merged := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, merged)
    assert code_lengths(counts, 25) @ counts == cost


def test_code_is_optimal_under_tight_length_limit():
    counts = np.array([1, 1, 2, 3, 5, 8, 130])
    candidates = (
        lengths
        for lengths in product(range(1, 5), repeat=7)
        if sum(2**-bits for bits in lengths) <= 1
    )
    lengths = code_lengths(counts, 4)
    assert lengths.max() == 4 and lengths @ counts == min(
        counts @ candidate for candidate in candidates
    )
    with pytest.raises(ValueError):
        code_lengths(counts, 2)


def test_codes_are_canonical_and_checkpoints_are_bit_offsets():
    bits, checkpoints = HuffmanCode(np.array([2, 1, 0, 3, 3]), run_ids=2).encode(
        np.array([0, 1, 3, 4, 1])
    )
    assert (bits, checkpoints.tolist()) == (
        bytes([0b10_0_110_11, 0b1_0_000000]),
        [0, 3, 9],
    )


@pytest.mark.parametrize("counts", [[0, 5], [2**power for power in range(40)]])
def test_blocks_decode_independently(counts):
    code = HuffmanCode(code_lengths(np.array(counts), 25), run_ids=16)
    for size in (1, 15, 16, 17, 1000):
        ids = np.random.default_rng(size).choice(np.flatnonzero(counts), size)
        bits, checkpoints = code.encode(ids)
        assert (
            code.decode(
                np.frombuffer(bits, np.uint8), [0], checkpoints, np.array([size])
            ).tolist()
            == ids.tolist()
        )


def test_sample_round_trip_matches_reference_tokenizer(spark, sample_dir):
    docs = sorted(
        read_stored_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    packed_ids = pack_token_ids(WORD_TOKENIZER, [row["text"] for row in docs], 2)
    offsets = accumulate((len(ids) // 4 for ids in packed_ids), initial=0)
    assert collect_by_key(
        token_file_index(spark, sample_dir), "doc_id", "start", "n_tokens", "ids_crc32"
    ) == {
        row["doc_id"]: (start, len(ids) // 4, zlib.crc32(ids))
        for row, start, ids in zip(docs, offsets, packed_ids)
    }


def test_per_word_tokenization_preserves_token_ids(spark, out):
    rng = random.Random(1)
    parts = [*"   \n\t\u00a0aabZéİΣ\u0301..,'~1-", "'s", "The", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3000)]
    write_token_files(
        documents(spark, enumerate(texts)), out, WORD_TOKENIZER, 2, by_word=True
    )
    actual = [
        row.ids for row in read_token_files(spark, out).orderBy("doc_id").collect()
    ]
    assert actual == pack_token_ids(WORD_TOKENIZER, texts, 2)


@pytest.mark.parametrize(
    ("file", "by_word", "end_id"),
    [(WORD_TOKENIZER, True, 2), ("byte_bpe_50k.json", False, 70_000)],
)
def test_writes_edge_case_rows_in_order_across_partitions_and_blocks(
    as_if_large, out, file, by_word, end_id
):
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *enumerate(EDGE_CASE_TEXTS),
        (2**62, generate_text(20_000)),
    ]
    docs_df = documents(as_if_large, rows[::-1]).withColumns(
        {"ids": lit("old"), "row": lit("old")}
    )
    write_token_files(
        docs_df,
        out,
        file,
        end_id,
        by_word=by_word,
        max_code_bits=11,
        block_ids=20,
        run_ids=7,
    )
    packed_ids = pack_token_ids(file, [text for _, text in rows], end_id)
    offsets = accumulate((len(ids) // 4 for ids in packed_ids), initial=0)
    assert collect_by_key(
        read_token_files(as_if_large, out), "start", "doc_id", "ids"
    ) == {
        start: (doc_id, ids)
        for start, (doc_id, _), ids in zip(offsets, rows, packed_ids)
    }


def test_empty_input_writes_empty_files_and_existing_output_is_not_overwritten(
    spark, out
):
    write_token_files(documents(spark, []), out, WORD_TOKENIZER, 2)
    assert read_token_files(spark, out).isEmpty()
    with pytest.raises(AnalysisException):
        write_token_files(documents(spark, []), out, WORD_TOKENIZER, 2)
