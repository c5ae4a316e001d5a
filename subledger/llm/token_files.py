"""Store a tokenized corpus as Huffman-coded files, sorted by ``doc_id``.

A token directory contains ``blocks/``, Parquet files with one independently decodable block of whole documents per
row, and ``_tokens.json``, a manifest that stores the Huffman code. The manifest is written last, so a directory
without it is incomplete.
"""

import json
from collections.abc import Iterator
from functools import cached_property
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer
from tokenizers.models import Model

from subledger.llm.huffman import HuffmanCode, code_lengths
from subledger.llm.tasks import (
    BATCH_BYTES,
    to_binary_array,
    flatten_bytes,
    map_slices,
    sizes_to_offsets,
    sliced_udf,
    slice_batch,
    iter_chunk_ranges,
)
from subledger.llm.word_cache import TOKEN_IDS_TYPE, WordCache, read_tokenizer
from subledger.storage import files
from subledger.storage.scratch import materialize, scratch_scope

MANIFEST_FILE = "_tokens.json"
BLOCK_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "start_in_part": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_sizes": pa.list_(pa.int64()),
        "checkpoints": pa.list_(pa.int64()),
        "bits": pa.binary(),
    }
)
# Bounds the size of read batches: Spark reads thousands of Parquet rows at a time, but never across row groups.
ROW_GROUP_BYTES = 16 * 2**20
DIVIDER, WORDS_PER_CALL = "~", 32


def _split_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts before whitespace and between a letter and a period or comma.

    Return the words and the offset of each text's first word.
    """
    data, offsets = flatten_bytes(texts)
    is_word_start = np.append((data == ord(" ")) | (data == ord("\n")), True)
    punct_indices = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_word_start[
        punct_indices[np.isin(data[punct_indices - 1], list(ascii_letters.encode()))]
    ] = True
    is_word_start[offsets] = True
    bounds = np.flatnonzero(is_word_start)
    return to_binary_array(
        np.where(data == ord("\n"), ord(" "), data), bounds
    ), np.searchsorted(bounds, offsets)


class _Encoder:
    """Wraps a ``tokenizers`` tokenizer to return each text's token ids as bytes."""

    def __init__(self, definition: bytes, end_id: int, by_word: bool) -> None:
        self._definition = definition
        self._end_id = end_id
        self._by_word = by_word
        self.id_count = (
            max(*Tokenizer.from_buffer(definition).get_vocab().values(), end_id) + 1
        )
        self.id_type = np.dtype("<u2" if self.id_count <= 2**16 else "<u4")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _model(self) -> Model:
        return self._tokenizer.model

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._ids_of_words)

    def _ids(self, text: str) -> list[int]:
        # A single-item batch skips offset tracking and keeps the work on this task's core.
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _ids_of_letters(self, word: str) -> list[int]:
        return [token.id for token in self._model.tokenize(word.lower())]

    def _ids_of_words(self, words: list[str]) -> list[list[int]]:
        """Tokenize words, passing ASCII-letter words directly to the model if preprocessing only lowercases them."""
        words = [word.lstrip(" ") for word in words]
        only_lowercases = self._ids(ascii_letters) == self._ids_of_letters(
            ascii_letters
        )
        fast_path_mask = [
            only_lowercases and word.isascii() and word.isalpha() for word in words
        ]
        fallback_ids = iter(
            self._ids_between_dividers(
                [word for word, fast in zip(words, fast_path_mask) if not fast]
            )
        )
        return [
            self._ids_of_letters(word) if fast else next(fallback_ids)
            for word, fast in zip(words, fast_path_mask)
        ]

    def _ids_between_dividers(self, words: list[str]) -> list[list[int]]:
        """Tokenize words in delimiter-separated batches to amortize the per-call overhead."""
        divider_ids, word_ids = self._ids(DIVIDER), []
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL]
            ids, end = self._ids("".join([f"{word} {DIVIDER} " for word in batch])), -1
            if len(divider_ids) == 1 and ids.count(divider_ids[0]) == len(batch):
                word_ids += [
                    ids[end + 1 : (end := ids.index(divider_ids[0], end + 1))]
                    for _ in batch
                ]
            else:
                word_ids += map(self._ids, batch)
        return word_ids

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        if self._by_word:
            ids = self._cache.ids_of_texts(*_split_words(texts))
        else:
            ids = pa.array(
                [
                    self._ids(text.decode(errors="replace"))
                    for text in texts.to_pylist()
                ],
                TOKEN_IDS_TYPE,
            )
        offsets = ids.offsets.to_numpy()
        terminated_ids = np.insert(
            ids.values.to_numpy().astype(self.id_type), offsets[1:], self._end_id
        )
        return to_binary_array(terminated_ids, offsets + np.arange(len(offsets)))


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    *,
    by_word: bool = False,
    max_code_bits: int = 20,
    block_ids: int = 2**15,
    run_ids: int = 256,
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write the ids to a new directory at ``path``.

    The Huffman code is optimal for the corpus-wide token frequencies, with code lengths limited to ``max_code_bits``.
    Each block holds about ``block_ids`` ids, or a single longer document, with a checkpoint every ``run_ids`` ids.

    Set ``by_word`` if the tokenizer drops whitespace and never merges a word with trailing punctuation. The output
    is identical, but each distinct word is tokenized only once per worker.

    Null texts are treated as empty, and rows are not deduplicated. Null ``doc_id`` values sort first, and ties are
    broken by a hash of the tokens. Other columns are ignored. Empty input produces a directory with no blocks.
    """
    spark = docs.sparkSession
    encoder = _Encoder(read_tokenizer(tokenizer_file), end_id, by_word)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    tokenize = sliced_udf(
        spark,
        lambda texts: broadcast_encoder.value.encode(texts),
        "binary",
        BATCH_BYTES,
    )
    with scratch_scope():
        tokenized = docs.select(
            "doc_id",
            tokenize("text").alias("ids"),
            monotonically_increasing_id().alias("row"),
        )
        tokenized = materialize(tokenized, compression="zstd")
        counts = _count_token_ids(tokenized, encoder.id_type, encoder.id_count)
        code = HuffmanCode(code_lengths(counts, max_code_bits), run_ids)
        sort_keys = ["doc_id", "ids_hash", "row"]
        partitioned = tokenized.withColumn(
            "ids_hash", xxhash64("ids")
        ).repartitionByRange(*sort_keys)
        blocks = _pack_blocks(
            partitioned.sortWithinPartitions(*sort_keys),
            encoder.id_type,
            code,
            block_ids,
        )
        blocks.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
            f"{path}/blocks"
        )
    broadcast_encoder.unpersist()
    part_sizes = dict(_read_blocks(spark, path).groupBy("part").sum("n_ids").collect())
    manifest = {
        "code_lengths": code.lengths.tolist(),
        "run_ids": run_ids,
        "part_sizes": [
            part_sizes.get(part, 0) for part in range(max(part_sizes, default=-1) + 1)
        ],
    }
    files.write_text_atomic(spark, f"{path}/{MANIFEST_FILE}", json.dumps(manifest))


def _count_token_ids(
    tokenized: DataFrame, id_type: np.dtype, vocab_size: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for chunk in slice_batch(batch, "ids"):
                frequencies += np.bincount(
                    flatten_bytes(chunk["ids"])[0].view(id_type), minlength=vocab_size
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(frequencies), "uses": frequencies[frequencies > 0]}
        )

    counts = np.zeros(vocab_size, np.int64)
    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "id long, uses long"
    )
    for token_id, count in partial_counts.groupBy("id").sum("uses").collect():
        counts[token_id] = count
    return counts


def _pack_blocks(
    sorted_docs: DataFrame, id_type: np.dtype, code: HuffmanCode, block_ids: int
) -> DataFrame:
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        ids_written = 0
        for batch in batches:
            data, offsets = flatten_bytes(batch["ids"])
            ids = data.view(id_type)
            offsets = offsets // id_type.itemsize
            doc_ids = batch["doc_id"].to_pylist()
            doc_sizes, blocks = np.diff(offsets), []
            for start, end in iter_chunk_ranges(doc_sizes, block_ids):
                bits, checkpoints = code.encode(ids[offsets[start] : offsets[end]])
                blocks.append(
                    {
                        "part": partition_id,
                        "start_in_part": ids_written + offsets[start],
                        "n_ids": offsets[end] - offsets[start],
                        "doc_ids": doc_ids[start:end],
                        "doc_sizes": doc_sizes[start:end],
                        "checkpoints": checkpoints,
                        "bits": bits,
                    }
                )
            ids_written += len(ids)
            yield pa.RecordBatch.from_pylist(blocks, BLOCK_SCHEMA)

    return sorted_docs.select("doc_id", "ids").mapInArrow(
        pack_partition, from_arrow_schema(BLOCK_SCHEMA)
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(BLOCK_SCHEMA)).parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token directory into ``(doc_id, start, n_tokens, ids)``.

    ``start`` is the document's token offset in the corpus. ``ids`` holds little-endian unsigned 32-bit integers.
    """
    manifest = json.loads(files.read_text(spark, f"{path}/{MANIFEST_FILE}"))
    code = HuffmanCode(manifest["code_lengths"], manifest["run_ids"])
    part_starts = sizes_to_offsets(manifest["part_sizes"])

    def unpack_blocks(blocks: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flatten_bytes(blocks["bits"])
        block_sizes = blocks["n_ids"].to_numpy()
        doc_sizes = blocks["doc_sizes"].flatten().to_numpy()
        ids = code.decode(
            data, offsets[:-1], blocks["checkpoints"].flatten().to_numpy(), block_sizes
        )
        block_starts = (
            part_starts[blocks["part"].to_numpy()] + blocks["start_in_part"].to_numpy()
        )
        shifts = np.repeat(
            block_starts - sizes_to_offsets(block_sizes)[:-1],
            blocks["doc_ids"].value_lengths(),
        )
        return pa.record_batch(
            {
                "doc_id": blocks["doc_ids"].flatten(),
                "start": shifts + sizes_to_offsets(doc_sizes)[:-1],
                "n_tokens": doc_sizes,
                "ids": to_binary_array(
                    ids.astype("<u4", copy=False), sizes_to_offsets(doc_sizes)
                ),
            }
        )

    return map_slices(
        _read_blocks(spark, path),
        "bits",
        unpack_blocks,
        "doc_id long, start long, n_tokens long, ids binary",
    )
