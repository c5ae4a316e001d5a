"""Align the output of two tokenizers by coalescing byte intervals, and count token id co-occurrences.

Tokenizer A is a byte-level BPE and B is a SentencePiece model. Both encode the same bytes, so each token maps to a byte
interval. The counts of linked ids map one vocabulary to the other, for model distillation or tokenizer transfer.
"""

import json
from collections.abc import Sequence
from functools import cached_property
from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from subledger.functions.columns import alias_columns
from subledger.functions.numbers import total
from subledger.llm.columns import with_struct_fields
from subledger.llm.pieces import SPACE_MARKER, PieceModel
from subledger.llm.tasks import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    sliced_udf,
    iter_chunk_ranges,
    struct_array,
)
from subledger.llm.word_cache import WordCache, read_tokenizer
from subledger.operators.joins import lookup
from subledger.storage.scratch import materialize, new_scratch_folder

ALIGNMENT_SCHEMA = """
    a_ids array<int>, b_ids array<int>, a_ends array<int>, b_ends array<int>, groups string,
    link_a array<int>, link_b array<int>, link_pairs array<bigint>"""
ID_BITS = 32
# Maximum number of id pairs to broadcast.
COMMON_PAIRS = 2**20
ALIGNMENT_BATCH_BYTES = 2**17
ENCODING_SLICE_BYTES = 3 * 2**19
# Limits the read batch size: Spark reads thousands of Parquet rows per batch, but a batch never spans row groups.
ROW_GROUP_BYTES = 4 * 2**20

# A byte-level vocabulary maps these bytes to themselves, and the rest to code points starting at U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256),
    [
        chr(code_point).encode()[0]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ],
)


class ByteBpe:
    """A byte-level BPE from the ``tokenizers`` library that encodes special token strings as plain text."""

    def __init__(self, definition: bytes) -> None:
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_standard = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
        )
        if (
            not is_standard
            or config["normalizer"]
            or not all(token["special"] for token in config["added_tokens"])
        ):
            raise ValueError(
                "Only byte-level tokenizers that split in the standard way and add nothing are supported"
            )
        non_printable_bytes = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        byte_decoder = dict(enumerate(non_printable_bytes, 0x100))
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        self._definition = definition
        self.spellings = pa.array(
            [
                id_to_token.get(token_id, "").translate(byte_decoder).encode("latin-1")
                for token_id in range(max(id_to_token) + 1)
            ]
        )

    @cached_property
    def _cache(self) -> WordCache:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        # A single-item batch skips offset tracking and keeps the work on this task's core.
        return WordCache(
            lambda words: [
                tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids
                for word in words
            ]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts to token ids using the word cache.

        Words start where the tokenizer always splits: at the last space or newline of a whitespace run, and at a
        period or comma that follows an ASCII letter.
        """
        data, offsets = flatten_bytes(texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        space_indices = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        punct_indices = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        is_word_start[
            space_indices[~_IS_WHITESPACE_LEAD_BYTE[data[space_indices + 1]]]
        ] = True
        is_word_start[
            punct_indices[
                np.isin(data[punct_indices - 1], list(ascii_letters.encode()))
            ]
        ] = True
        is_word_start[offsets - 1], is_word_start[offsets] = False, True
        word_offsets = np.flatnonzero(is_word_start)
        return self._cache.ids_of_texts(
            to_binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)
        )


def _get_piece_bytes(definition: bytes) -> pa.Array:
    model = SentencePieceProcessor(model_proto=definition)
    return pa.array(
        [
            (
                bytes.fromhex(piece[3:-1])
                if model.is_byte(piece_id)
                else piece.replace(SPACE_MARKER, " ").encode()
            )
            for piece_id, piece in enumerate(model.id_to_piece(list(range(len(model)))))
        ]
    )


class AlignmentGroups(NamedTuple):
    """Token indices of an alignment's groups and links.

    ``first_a`` and ``first_b`` hold the index of each group's first token, followed by the total token count.
    ``link_a`` and ``link_b`` hold the indices of the two tokens in each link.
    """

    first_a: np.ndarray
    first_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def coalesce(a_bounds: np.ndarray, b_bounds: np.ndarray) -> AlignmentGroups:
    """Align two tokenizations of the same bytes, each given as ascending token boundary offsets.

    With tokens sorted by start offset, a token starts a new group if no earlier token extends past its start. Any other
    token overlaps the latest token of the other tokenizer, which yields each overlap once, regardless of group size.
    """
    starts = np.concatenate([a_bounds[:-1], b_bounds[:-1]])
    ends = np.concatenate([a_bounds[1:], b_bounds[1:]])
    is_b = np.arange(len(starts)) >= len(a_bounds) - 1
    order = np.lexsort((is_b, starts))
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = starts[order[1:]] >= np.maximum.accumulate(ends[order[:-1]])
    b_running_count = np.cumsum(is_b[order])
    a_running_count = np.arange(1, len(order) + 1) - b_running_count
    return AlignmentGroups(
        np.append(a_running_count[is_group_start] - 1, len(a_bounds) - 1),
        np.append(b_running_count[is_group_start], len(b_bounds) - 1),
        a_running_count[~is_group_start] - 1,
        b_running_count[~is_group_start] - 1,
    )


class _Tokens(NamedTuple):
    """The flattened tokens of a batch of texts.

    ``first`` holds each text's offset into ``ids``, and ``bounds`` holds each token's byte offset into ``data``.
    """

    ids: np.ndarray
    first: np.ndarray
    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, id_lists: pa.ListArray, vocab_bytes: pa.Array) -> "_Tokens":
        ids = id_lists.flatten()
        return cls(
            ids.to_numpy(),
            sizes_to_offsets(id_lists.value_lengths().fill_null(0)),
            *flatten_bytes(vocab_bytes.take(ids)),
        )

    def spell(self, texts: pa.Array) -> pa.Array:
        return pc.equal(to_binary_array(self.data, self.bounds[self.first]), texts)


class Aligner:
    def __init__(self, byte_bpe: bytes, piece_model: bytes) -> None:
        self._a = ByteBpe(byte_bpe)
        self._b = PieceModel(piece_model)
        self._spellings = self._a.spellings, _get_piece_bytes(piece_model)

    @cached_property
    def _numerals(self) -> pa.Array:
        """Lookup table of four decimal strings per token id: prefixed with ``,``, ``|`` or ``;``, and unprefixed."""
        ids = range(max(map(len, self._spellings)))
        return pa.array(
            [
                f"{delimiter}{token_id}"
                for token_id in ids
                for delimiter in (",", "|", ";", "")
            ]
        )

    def align(self, texts: pa.Array) -> pa.StructArray:
        """Return a struct matching ``ALIGNMENT_SCHEMA`` for each text."""
        prefixed_texts = pa.array(
            [text and b" " + text for text in texts.to_pylist()], pa.binary()
        )
        a_ids = self._a.encode(prefixed_texts)
        b_ids = self._b.encode(texts)
        return pa.concat_arrays(
            [
                self._align_some(
                    prefixed_texts[start:end], a_ids[start:end], b_ids[start:end]
                )
                for start, end in iter_chunk_ranges(
                    pc.binary_length(prefixed_texts).to_numpy(), ALIGNMENT_BATCH_BYTES
                )
            ]
        )

    def _align_some(
        self, prefixed_texts: pa.Array, *encodings: pa.ListArray
    ) -> pa.StructArray:
        a, b = map(_Tokens.of, encodings, self._spellings)
        if (
            is_lossless := pc.and_(a.spell(prefixed_texts), b.spell(prefixed_texts))
        ).false_count:
            a, b = map(
                _Tokens.of,
                (pc.if_else(is_lossless, ids, None) for ids in encodings),
                self._spellings,
            )
        groups = coalesce(a.bounds, b.bounds)
        group_offsets = np.searchsorted(groups.first_a, a.first)
        link_offsets = np.searchsorted(groups.link_a, a.first)

        def to_relative_indices(
            indices: np.ndarray, tokens: _Tokens, offsets: np.ndarray
        ) -> pa.ListArray:
            relative_indices = indices - np.repeat(tokens.first[:-1], np.diff(offsets))
            return pa.ListArray.from_arrays(offsets, relative_indices.astype(np.int32))

        packed_pairs = (
            a.ids[groups.link_a].astype(np.int64) << ID_BITS | b.ids[groups.link_b]
        )
        return struct_array(
            a_ids=pa.ListArray.from_arrays(a.first, a.ids),
            b_ids=pa.ListArray.from_arrays(b.first, b.ids),
            a_ends=to_relative_indices(groups.first_a[1:], a, group_offsets),
            b_ends=to_relative_indices(groups.first_b[1:], b, group_offsets),
            groups=self._spelled_groups(a, b, groups),
            link_a=to_relative_indices(groups.link_a, a, link_offsets),
            link_b=to_relative_indices(groups.link_b, b, link_offsets),
            link_pairs=pa.ListArray.from_arrays(link_offsets, packed_pairs),
        )

    def _spelled_groups(
        self, a: _Tokens, b: _Tokens, groups: AlignmentGroups
    ) -> pa.Array:
        first_a, first_b = groups.first_a, groups.first_b
        lookup_indices = np.empty(len(a.ids) + len(b.ids), np.int32)
        lookup_indices[
            np.arange(len(a.ids)) + np.repeat(first_b[:-1], np.diff(first_a))
        ] = (4 * a.ids)
        lookup_indices[
            np.arange(len(b.ids)) + np.repeat(first_a[1:], np.diff(first_b))
        ] = (4 * b.ids)
        text_starts = a.first + b.first
        lookup_indices[first_a[1:] + first_b[:-1]] += 1
        lookup_indices[first_a[:-1] + first_b[:-1]] += 2
        lookup_indices[np.unique(text_starts)[:-1]] += 1
        data, offsets = flatten_bytes(self._numerals.take(lookup_indices))
        return to_binary_array(data, offsets[text_starts]).view(pa.string())


def align_tokenizers(
    docs: DataFrame, byte_bpe_file: str, piece_model_file: str
) -> DataFrame:
    """Add token alignment columns for each full ``text``, replacing existing columns with the same names.

    - ``a_ids`` and ``b_ids`` are the token ids, without special tokens. B adds a prefix space, so A is given one too.
    - A group ends wherever an A and a B token end at the same byte. ``a_ends`` and ``b_ends`` are the cumulative token
      counts at the end of each group, and ``groups`` serializes their ids, e.g. ``a1,a2|b1;a3|b2,b3``.
    - A link is an A and a B token whose bytes overlap. ``link_a`` and ``link_b`` are their zero-based indices, and
      ``link_pairs`` packs their ids into one integer, with the A id shifted left by ``ID_BITS``.

    All of these are empty if the text is null or empty, or does not round-trip through both tokenizers, e.g. because it
    contains a literal ``▁``. Rows are aligned independently, including duplicates. Empty input gives empty output.
    """
    spark = docs.sparkSession
    aligner = spark.sparkContext.broadcast(
        Aligner(read_tokenizer(byte_bpe_file), read_tokenizer(piece_model_file))
    )
    align_udf = sliced_udf(
        spark,
        lambda texts: aligner.value.align(texts),
        ALIGNMENT_SCHEMA,
        ENCODING_SLICE_BYTES,
    )
    return with_struct_fields(docs, align_udf("text"))


def count_links(aligned: DataFrame) -> DataFrame:
    """Return each linked ``pair`` with its ``a_id``, ``b_id`` and number of ``links`` across all rows.

    ``is_best`` flags the pair with the most links for each B id, including ties.
    """
    pairs = (
        aligned.select(explode("link_pairs").alias("pair"))
        .groupBy("pair")
        .agg(count("*").alias("links"))
    )
    pair_counts = materialize(pairs).withColumns(
        {
            "a_id": shiftright("pair", ID_BITS).cast("int"),
            "b_id": (col("pair") % 2**ID_BITS).cast("int"),
        }
    )
    max_counts = materialize(
        pair_counts.groupBy("b_id").agg(F.max("links").alias("most"))
    )
    return lookup(pair_counts, max_counts, "b_id", spread="a_id").selectExpr(
        "pair", "a_id", "b_id", "links", "links = most AS is_best"
    )


def score_links(aligned: DataFrame, kept: Sequence[str]) -> DataFrame:
    """Return each row's ``kept`` columns with link frequency scores, based on ``count_links`` over all rows.

    ``n_best`` counts the links whose pair is flagged ``is_best``, and ``count_sum`` sums the pair counts of all the
    row's links. Both are 0 for a row without links, and replace ``kept`` columns with the same names. Duplicate rows
    are counted and returned separately.

    Pairs with more than ``1 / COMMON_PAIRS`` of all links are broadcast; there are at most ``COMMON_PAIRS`` of them.
    Only the links of rare pairs are shuffled, so there are no hot keys.
    """
    scratch_path = f"{new_scratch_folder(aligned.sparkSession)}/rows"
    with_row_ids = aligned.select(
        *alias_columns(row=monotonically_increasing_id(), kept=struct(*kept)),
        "link_pairs",
    )
    with_row_ids.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
        scratch_path
    )
    staged = aligned.sparkSession.read.schema(with_row_ids.schema).parquet(scratch_path)

    pair_counts = materialize(
        count_links(staged).select("pair", "links", col("is_best").cast("bigint"))
    )
    common_pairs = pair_counts.filter(
        col("links") > pair_counts.agg(total("links")).first()[0] // COMMON_PAIRS
    )
    partial_scores = (
        staged.select("row", explode("link_pairs").alias("pair"))
        .join(broadcast(common_pairs), "pair", "left")
        .groupBy("row", when(col("links").isNull(), col("pair")).alias("pair"))
        .agg(
            *alias_columns(
                uses=count("*"), n_best=F.sum("is_best"), count_sum=F.sum("links")
            )
        )
    )
    scores = (
        lookup(partial_scores, pair_counts, "pair", spread="row")
        .groupBy("row")
        .agg(
            *alias_columns(
                n_best=expr("sum(coalesce(n_best, uses * is_best))"),
                count_sum=expr("sum(coalesce(count_sum, uses * links))"),
            )
        )
    )
    scored = (
        staged.select("row", "kept")
        .join(scores, "row", "left")
        .fillna(0, ["n_best", "count_sum"])
    )
    output_struct = (
        col("kept")
        .withField("n_best", col("n_best"))
        .withField("count_sum", col("count_sum"))
    )
    return scored.select(output_struct.alias("kept")).select("kept.*")
