"""b-bit MinHash signatures of shingle sets, based on Li and König, "b-Bit Minwise Hashing"."""

import math
from dataclasses import dataclass
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa

from subledger.llm.tasks import as_bytes, to_binary_array, struct_array
from subledger.llm.words import GOLDEN_RATIO, Words, mix64

WHITESPACE = b" \t\n\v\f\r"
SKETCH_SCHEMA = (
    "n_shingles bigint, fingerprint binary, buckets array<bigint>, signature binary"
)
# Compare signatures in batches of this size so the working set fits in the CPU cache.
COMPARISON_BATCH_SIZE = 16


def _deduplicate_shingles(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles in ascending order, and their offsets. Sorts ``shingles`` in place."""
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first)
    return shingles[unique_indices[:-1]], np.searchsorted(unique_indices, offsets)


@dataclass(frozen=True)
class MinHash:
    """Similarity settings and MinHash sketching for near-duplicate detection.

    Texts are split on whitespace, ASCII-lowercased and represented as sets of shingles of ``shingle_words`` words. A
    shorter text forms a single shingle. Two sets are similar if their Jaccard similarity is at least ``min_percent``.

    Two sets become LSH candidates if all ``rows`` min-hashes match in any of the ``bands``. A pair is discarded if
    its similarity, estimated from the lowest ``bits`` bits of every min-hash, is more than ``sigmas`` standard
    deviations below the threshold. With the defaults, the false negative rate is about one in a million at the
    threshold, and lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 48
    rows: int = 6
    bits: int = 2
    sigmas: float = 5.5

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8):
            raise ValueError("A minimum must keep 1, 2, 4 or 8 bits")

    @property
    def minima(self) -> int:
        return self.bands * self.rows

    def shingle_hashes(self, texts: pa.Array) -> pa.ListArray:
        hashes, offsets = _deduplicate_shingles(
            *Words.split(texts, WHITESPACE).shingles(self.shingle_words)
        )
        return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Compute the ``SKETCH_SCHEMA`` fields: set size, SHA-256 of the words, band hashes and packed signature."""
        words = Words.split(texts, WHITESPACE)
        shingles, offsets = words.shingles(self.shingle_words)
        sizes = np.diff(offsets)
        row_offsets = np.arange(len(texts) + 1)
        values = shingles.astype(np.uint32)
        starts = offsets[:-1][sizes > 0]
        seeds = mix64(np.arange(1, self.minima + 1, dtype=np.uint64) * GOLDEN_RATIO)
        raw_minima = np.empty((self.minima, len(starts)), np.uint32)
        permuted = np.empty_like(values)
        for row, factor in zip(raw_minima, seeds.astype(np.uint32) | 1):
            np.minimum.reduceat(
                np.multiply(values, factor, out=permuted), starts, out=row
            )
        minima = np.zeros((len(texts), self.minima), np.uint64)
        # A product's low bits depend only on the shingle's low bits. Rehash to make them independent across minima.
        minima[sizes > 0] = mix64(raw_minima.T + seeds)

        buckets = mix64(minima.reshape(-1, self.rows).sum(axis=1)).view(np.int64)
        low_bits = (
            minima.astype(np.uint8)[:, :, None] >> np.arange(self.bits, dtype=np.uint8)
            & 1
        )
        packed = np.packbits(
            low_bits.reshape(len(texts), -1), axis=1, bitorder="little"
        )
        packed = np.pad(packed, [(0, 0), (0, -packed.shape[1] % 8)])
        normalized_texts = (
            b" ".join(text.lower().split()) for text in as_bytes(texts).to_pylist()
        )
        return struct_array(
            n_shingles=np.diff(
                _deduplicate_shingles(*words.exact_shingles(self.shingle_words))[1]
            ),
            fingerprint=pa.array(
                [sha256(normalized).digest() for normalized in normalized_texts],
                pa.binary(),
            ),
            buckets=pa.ListArray.from_arrays(self.bands * row_offsets, buckets),
            signature=to_binary_array(packed, packed.shape[1] * row_offsets),
        )

    def estimates(self, left: list[bytes], right: list[bytes]) -> np.ndarray:
        """Estimate the Jaccard similarity of each left/right signature pair, corrected for low-bit collisions."""
        signature_words = -(-self.minima * self.bits // 64)
        left_matrix, right_matrix = (
            np.frombuffer(b"".join(side), "<u8").reshape(-1, signature_words)
            for side in (left, right)
        )
        low_bit_mask = (2**64 - 1) // (2**self.bits - 1)
        mismatches = np.empty((len(left_matrix), len(right_matrix)))
        for start in range(0, len(left_matrix), COMPARISON_BATCH_SIZE):
            diff_bits = (
                left_matrix[start : start + COMPARISON_BATCH_SIZE, :, None]
                ^ right_matrix.T
            )
            for step in range(self.bits.bit_length() - 1):
                diff_bits |= diff_bits >> 2**step
            mismatches[start : start + COMPARISON_BATCH_SIZE] = np.bitwise_count(
                diff_bits & low_bit_mask
            ).sum(axis=1)
        return 1 - mismatches / self.minima / (1 - 2**-self.bits)

    def may_be_similar(self, left: list[bytes], right: list[bytes]) -> np.ndarray:
        threshold = self.min_percent / 100
        no_collision_prob = 1 - 2**-self.bits
        mismatch_prob = (1 - threshold) * no_collision_prob
        stddev = (
            math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.minima)
            / no_collision_prob
        )
        return self.estimates(left, right) >= threshold - self.sigmas * stddev

    def are_similar(self, left: list[bytes], right: list[bytes]) -> np.ndarray:
        """Check each left/right pair for similarity exactly, without relying on hashes. Texts must contain words."""
        texts = pa.array(right if left == right else left + right, pa.binary())
        shingles, offsets = _deduplicate_shingles(
            *Words.split(texts, WHITESPACE).exact_shingles(self.shingle_words)
        )
        unique_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
        sizes = np.diff(offsets)
        first_right = len(texts) - len(right)
        right_ids = shingle_ids[offsets[first_right] :]
        right_starts = offsets[first_right:-1] - offsets[first_right]
        intersection_sizes = np.empty((len(left), len(right)), np.int64)
        for row, start, end in zip(intersection_sizes, offsets, offsets[1:]):
            in_left = np.zeros(len(unique_shingles), np.int32)
            in_left[shingle_ids[start:end]] = 1
            row[:] = np.add.reduceat(
                in_left.take(right_ids), right_starts, dtype=np.int32
            )
        return 100 * intersection_sizes >= self.min_percent * (
            sizes[: len(left), None] + sizes[first_right:] - intersection_sizes
        )
