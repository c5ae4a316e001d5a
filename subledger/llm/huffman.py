"""Canonical, length-limited Huffman codes for token ids."""

from functools import cached_property

import numpy as np

from subledger.llm.tasks import sizes_to_offsets
from subledger.llm.words import concat_ranges

# A code must fit in 32 bits regardless of its starting bit offset within a byte.
MAX_CODE_BITS = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute each id's optimal code length, up to ``max_bits``, using package-merge. Unused ids get length 0."""
    used_ids = np.flatnonzero(counts)
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    if max_bits > MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot be coded with a limit of {max_bits} bits"
        )
    weights = counts[used_ids].astype(np.float64)
    packages, is_leaf_by_level = np.empty(0), []
    for _ in range(max_bits):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        is_leaf_by_level.append(order < len(used_ids))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(is_leaf_by_level):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from per-id code lengths. Codes are assigned in order of length, then id.

    A block is a bit string, most significant bit first, with the bit offset of every ``run_ids``-th id stored as a
    checkpoint. Runs between checkpoints are independent, so decoding is vectorized across them.
    """

    def __init__(self, lengths: np.ndarray, run_ids: int) -> None:
        self.lengths = np.asarray(lengths, np.uint8)
        self.run_ids = run_ids
        used_ids = np.flatnonzero(self.lengths)
        self._in_code_order = used_ids[
            np.argsort(self.lengths[used_ids], kind="stable")
        ]
        self._longest = int(self.lengths.max(initial=1))
        self._spans = 1 << (
            self._longest - self.lengths[self._in_code_order].astype(np.int64)
        )
        self._left_aligned = np.zeros(len(self.lengths), np.uint64)
        self._left_aligned[self._in_code_order] = (
            sizes_to_offsets(self._spans)[:-1].astype(np.uint64) << 64 - self._longest
        )

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table indexed by lookahead bits. Each entry packs an id with its code length in the low 5 bits."""
        entries = (self._in_code_order << 5 | self.lengths[self._in_code_order]).astype(
            np.uint32
        )
        return np.resize(np.repeat(entries, self._spans), 2**self._longest)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode a non-empty array of ids as one block, returning its bytes and checkpoints."""
        bit_offsets = sizes_to_offsets(self.lengths.take(ids))
        starts = bit_offsets[:-1]
        shifted_codes = self._left_aligned.take(ids) >> (starts & 31).view(np.uint64)
        # Sum the codes that start in each 32-bit word. The high half is that word; the low half spills into the next.
        sums = np.add.reduceat(
            shifted_codes, np.flatnonzero(np.diff(starts >> 5, prepend=-1))
        )
        words = np.zeros(len(sums) + 1, np.uint32)
        words[:-1] = sums >> 32
        words[1:] |= sums.astype(np.uint32)
        return (
            words.astype(">u4").tobytes()[: (bit_offsets[-1] + 7) // 8],
            starts[:: self.run_ids].copy(),
        )

    def decode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        checkpoints: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Decode all ids from the blocks in ``data``, given each block's byte offset and size in ids."""
        run_counts = -(-sizes // self.run_ids)
        bit_offsets = checkpoints + 8 * np.repeat(offsets, run_counts)
        # A block's last run may be short. Decoding reads past its end, and the extra ids are dropped below.
        padded = np.concatenate([data, np.zeros(4 * self.run_ids + 4, np.uint8)])
        next_bits = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        entries = np.empty((self.run_ids, len(bit_offsets)), np.uint32)
        for entry in entries:
            lookahead = next_bits.take(bit_offsets >> 3) << (bit_offsets & 7).astype(
                np.uint32
            )
            entry[:] = self._table.take(lookahead >> 32 - self._longest)
            bit_offsets += entry & 31
        num_remaining = np.repeat(sizes, run_counts) - self.run_ids * concat_ranges(
            np.zeros_like(run_counts), run_counts
        )
        return entries.T[np.arange(self.run_ids) < num_remaining[:, None]] >> 5
