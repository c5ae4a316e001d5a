"""SentencePiece encoding using a Viterbi search that reuses work across words with a common prefix.

Iterating over sorted words is equivalent to a depth-first trie traversal. The best segmentations of a prefix do not
depend on what follows it, so each word reuses the forward scores of the prefix it shares with the previous word.

With a unigram model, any piece may follow any other and the highest total score is selected. A BPE model is defined
by a sequence of merges instead, but there is exactly one segmentation in which every adjacent pair is stable under
those merges. Restricting the search to such pairs produces the same ids as the BPE algorithm.
"""

import struct
import sys
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from subledger.llm.columns import with_struct_fields
from subledger.llm.tasks import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    prepare_workers,
    sliced_udf,
    iter_chunk_ranges,
    struct_array,
)
from subledger.llm.word_cache import WordCache, read_tokenizer

SPACE_MARKER = "▁"
# Model type and piece type enum values from the SentencePiece model format.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
# SentencePiece's penalty for an unknown character, relative to the lowest piece score, and its decoded text.
UNKNOWN_PENALTY, UNKNOWN_TEXT = 10.0, " ⁇ "
UNREACHABLE_SCORE = float("-inf")
DECODED_AT_ONCE, REMEMBERED_PAIRS = 2**17, 2**19
# A slice uses about 15 times its size in memory, but each slice requires a pass over the word cache.
ENCODING_SLICE_BYTES = 2 * 2**20


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the ``(field number, value)`` pairs of a Protocol Buffers message."""
    data = iter(message)

    def read_varint(byte: int) -> int:
        return byte if byte < 128 else byte - 128 + (read_varint(next(data)) << 7)

    for byte in data:
        field_number, wire_type = divmod(read_varint(byte), 8)
        value = {1: 8, 5: 4}.get(wire_type) or read_varint(next(data))
        yield field_number, (
            value if wire_type == 0 else bytes(next(data) for _ in range(value))
        )


class PieceModel:
    """A unigram or BPE SentencePiece model with no user-defined symbols and no pieces that span words."""

    def __init__(self, definition: bytes) -> None:
        fields = list(_iter_protobuf_fields(definition))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == 1
        ]
        trainer_spec, normalizer_spec = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (2, 3)
        )
        self._definition = definition
        self._kind = trainer_spec.get(3, UNIGRAM)
        self._adds_mark = normalizer_spec.get(3, 1)
        self._pieces = [(entry[1].decode(), entry.get(3, NORMAL)) for entry in entries]
        self._ids = {
            piece: i for i, (piece, kind) in enumerate(self._pieces) if kind == NORMAL
        }
        self._scores = {
            piece: struct.unpack("<f", entries[i].get(2, bytes(4)))[0]
            for piece, i in self._ids.items()
        }
        self._byte_ids = {
            int(piece[1:-1], 16): i
            for i, (piece, kind) in enumerate(self._pieces)
            if kind == BYTE
        }
        self._neighbours: dict[str, dict[str, bool]] = defaultdict(dict)
        self._verdicts = 0
        kinds = [kind for _, kind in self._pieces]
        self._unknown_id, self._unknown_score = (
            kinds.index(UNKNOWN),
            min(self._scores.values()) - UNKNOWN_PENALTY,
        )
        if self._kind not in (UNIGRAM, BPE) or set(kinds) - {
            NORMAL,
            UNKNOWN,
            CONTROL,
            BYTE,
        }:
            raise ValueError(
                "Only unigram and BPE models without user-defined or unused pieces are supported"
            )
        if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self._ids):
            raise ValueError("The model has pieces that span words")

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self.segment)

    @cached_property
    def _endings(self) -> dict[str, float]:
        """Map each piece to its score, and other piece suffixes to ``UNREACHABLE_SCORE``."""
        suffixes = (
            piece[start:]
            for piece in self._scores
            for start in range(1, len(piece) - 1)
        )
        return dict.fromkeys(suffixes, UNREACHABLE_SCORE) | self._scores

    def _may_follow(self, left: str, right: str) -> bool:
        if self._kind == UNIGRAM:
            return True
        pair_cache = self._neighbours[right]
        if (is_valid := pair_cache.get(left)) is None:
            is_valid = pair_cache[sys.intern(left)] = self._survive_merging(left, right)
            self._verdicts += 1
            if self._verdicts % REMEMBERED_PAIRS == 0:
                self._neighbours.clear()
        return is_valid

    def _survive_merging(self, left: str, right: str) -> bool:
        symbols = list(left + right)
        while len(symbols) > 1:
            scores = [
                self._scores.get(first + second, UNREACHABLE_SCORE)
                for first, second in zip(symbols, symbols[1:])
            ]
            if (best_score := max(scores)) == UNREACHABLE_SCORE:
                break
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols == ([left, right] if left else [right])

    def segment(self, words: list[str]) -> list[list[int]]:
        """Return the piece ids of space-marked words. Any order works, but sorted input scores each prefix once."""
        suffix_scores = self._endings
        may_follow = self._may_follow
        unknown_score = self._unknown_score
        # Viterbi state for each prefix length: the best score and the last piece on the best path.
        forward_scores, last_pieces = [0.0], [""]
        previous_word, segmentations = "", []
        for word in words:
            prefix_length = len(commonprefix((previous_word, word)))
            del forward_scores[prefix_length + 1 :], last_pieces[prefix_length + 1 :]
            for end in range(prefix_length + 1, len(word) + 1):
                start = end - 1
                piece = word[start]
                best_score = UNREACHABLE_SCORE
                best_piece = piece
                score = suffix_scores.get(piece, unknown_score)
                while score is not None:
                    if (
                        score > UNREACHABLE_SCORE
                        and forward_scores[start] + score >= best_score
                        and may_follow(last_pieces[start], piece)
                    ):
                        best_score = forward_scores[start] + score
                        best_piece = piece
                    start -= 1
                    piece = word[start:end]
                    score = suffix_scores.get(piece) if start >= 0 else None
                forward_scores.append(best_score)
                last_pieces.append(best_piece)
            segmentations.append(self._trace_back(last_pieces))
            previous_word = word
        return segmentations

    def _trace_back(self, last_pieces: list[str]) -> list[int]:
        ids, end = [], len(last_pieces) - 1
        while end:
            piece = last_pieces[end]
            end -= len(piece)
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in reversed(piece.encode())]
            elif ids[-1:] != [self._unknown_id]:
                ids.append(self._unknown_id)
        return ids[::-1]

    @cached_property
    def _never_joined(self) -> np.ndarray:
        """Boolean matrix of the byte pairs that occur in no piece and whose second byte starts a character.

        All false without byte fallback, because consecutive unknown characters merge into one unknown piece.
        """
        can_split = np.full((256, 256), bool(self._byte_ids))
        can_split[:, 0x80:0xC0] = False
        vocab_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self._ids), np.uint8
        )
        can_split[vocab_bytes[:-1], vocab_bytes[1:]] = False
        return can_split

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as ids, splitting words before each run of space markers and at boundaries no piece spans."""
        data, offsets = flatten_bytes(
            pa.array([self._normalizer.normalize(text) for text in texts.to_pylist()])
        )
        first, second, third = SPACE_MARKER.encode()
        marker_offsets = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = self._never_joined[data[:-1], data[1:]]
        (
            is_word_start[marker_offsets],
            is_word_start[marker_offsets + 3],
            is_word_start[offsets],
        ) = (True, False, True)
        word_offsets = np.flatnonzero(is_word_start)
        return self._cache.ids_of_texts(
            to_binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        """Lookup table of the decoded bytes of all ids, followed by their start-of-text variants."""

        def decode_piece(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([int(piece[1:-1], 16)])
            return {
                NORMAL: piece.replace(SPACE_MARKER, " "),
                UNKNOWN: UNKNOWN_TEXT,
                CONTROL: "",
            }[kind].encode()

        prefixes = ("", SPACE_MARKER if self._adds_mark else "")
        return pa.array(
            [
                decode_piece(piece.removeprefix(prefix), kind)
                for prefix in prefixes
                for piece, kind in self._pieces
            ]
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to UTF-8 bytes."""
        chunk_ranges = iter_chunk_ranges(
            ids.value_lengths().fill_null(0), DECODED_AT_ONCE
        )
        return pa.concat_arrays(
            [self._decode_some(ids[start:end]) for start, end in chunk_ranges]
        )

    def _decode_some(self, ids: pa.ListArray) -> pa.BinaryArray:
        vocab_size = len(self._pieces)
        flat_ids = ids.flatten().fill_null(self._unknown_id).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < vocab_size), flat_ids, self._unknown_id
        )
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0))
        non_empty_positions = np.flatnonzero(
            pc.binary_length(self._spellings).to_numpy().astype(bool)[flat_ids]
        )
        first_piece_indices = np.unique(np.searchsorted(non_empty_positions, offsets))[
            :-1
        ]
        flat_ids[non_empty_positions[first_piece_indices]] += vocab_size
        data, piece_offsets = flatten_bytes(self._spellings.take(flat_ids))
        return to_binary_array(data, piece_offsets[offsets])


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Tokenize the full ``text``, adding ``ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode back to it).

    The ids match those of the SentencePiece library, which is used only for normalization. ``round_trip`` is false
    when encoding is lossy, as it is for a literal ``▁`` in every model. Null text is treated as empty and has no
    ids. Rows are encoded independently, including duplicates, and existing columns with the output names are
    replaced. Empty input returns no rows.
    """
    model = docs.sparkSession.sparkContext.broadcast(
        PieceModel(read_tokenizer(model_file))
    )

    def encode(texts: pa.Array) -> pa.StructArray:
        ids = model.value.encode(texts)
        round_trip = pc.equal(model.value.decode(ids), texts)
        return struct_array(
            ids=ids,
            n_tokens=ids.value_lengths().cast(pa.int64()),
            round_trip=round_trip,
        )

    return_schema = "ids array<int>, n_tokens bigint, round_trip boolean"
    return with_struct_fields(
        docs,
        sliced_udf(docs.sparkSession, encode, return_schema, ENCODING_SLICE_BYTES)(
            "text"
        ),
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing it if it exists.

    Null ``ids`` decode to an empty string, and a null or unknown id to the model's unknown piece. Control ids are
    skipped, and invalid UTF-8 bytes become replacement characters.
    """
    model = df.sparkSession.sparkContext.broadcast(
        PieceModel(read_tokenizer(model_file))
    )

    def decode(ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                text.decode(errors="replace")
                for text in model.value.decode(ids).to_pylist()
            ],
            pa.string(),
        )

    prepare_workers(df.sparkSession)
    return with_struct_fields(
        df, F.struct(arrow_udf(decode, "string")("ids").alias("text"))
    )
