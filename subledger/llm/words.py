"""Vectorized word splitting and shingling, producing 64-bit hashes or collision-free integer codes."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from subledger.llm.tasks import as_bytes, to_binary_array, sizes_to_offsets

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
# SplitMix64 constants: the increment and the two finalizer multipliers.
GOLDEN_RATIO = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit values."""
    values = (values ^ values >> 30) * _FIRST_FACTOR
    values = (values ^ values >> 27) * _SECOND_FACTOR
    return values ^ values >> 31


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = sizes_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for shift in range(1, width):
        combined *= GOLDEN_RATIO
        combined += hashes[shift : shift + num_windows]
    return mix64(combined)


def _factorize(values: pa.Array) -> tuple[np.ndarray, int]:
    """Dictionary-encode the values, returning their zero-based codes and the distinct count."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.uint64), len(encoded.dictionary)


def rolling_numbers(numbers: np.ndarray, width: int) -> np.ndarray:
    """Encode each sliding window of ``width`` numbers as a collision-free integer by treating them as digits."""
    num_windows = max(len(numbers) - width + 1, 0)
    base = int(numbers.max(initial=0)) + 1
    combined = numbers[:num_windows]
    upper_bound = base
    for shift in range(1, width):
        if upper_bound * base > 2**64:
            combined, upper_bound = _factorize(pa.array(combined))
        combined = combined * base + numbers[shift : shift + num_windows]
        upper_bound = upper_bound * base
    return combined


@dataclass(frozen=True)
class Words:
    """Words in a batch of texts. Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` begins at word ``first[t]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Lowercase ASCII letters and split on spaces and the ASCII ``separators``, which become spaces in ``data``."""
        table = bytes.maketrans(separators, b" " * len(separators)).lower()
        values = as_bytes(texts).to_pylist()
        data = b" ".join([b"", *values, b" " * 8]).translate(table)
        in_word = np.frombuffer(data, np.uint8) != ord(" ")
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(
                starts, sizes_to_offsets([len(value) + 1 for value in values])
            ),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Hash each word in full, reading it in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            content = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            return mix64(content + bytes_left.view(np.uint64) * GOLDEN_RATIO)

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_indices = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, extra_chunks)
        offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(
                self.starts[word_indices] + offsets, lengths[word_indices] - offsets
            ),
        )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles and their per-text offsets.

        A text with at least one word but fewer than ``width`` produces a single shingle.
        """
        return self._runs(self.hashes(), width, rolling_hashes)

    def exact_shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Like ``shingles``, but return integer codes that are collision-free within this batch."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words = to_binary_array(np.frombuffer(self.data, np.uint8), bounds).take(
            2 * np.arange(len(self.starts))
        )
        return self._runs(_factorize(words)[0] + 1, width, rolling_numbers)

    def _runs(
        self,
        word_codes: np.ndarray,
        width: int,
        rolling_fn: Callable[[np.ndarray, int], np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = self.counts
        padded_sizes = np.maximum(counts, width)
        offsets = sizes_to_offsets(padded_sizes)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], counts)] = word_codes
        shingle_counts = np.where(counts > 0, padded_sizes - width + 1, 0)
        return rolling_fn(padded, width)[
            concat_ranges(offsets[:-1], shingle_counts)
        ], sizes_to_offsets(shingle_counts)
