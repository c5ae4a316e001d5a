"""A Bloom filter of 64-bit hashes, built with Spark and probed with NumPy."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

NUM_PROBES = 4
BITS_PER_HASH = 64
# The filter is broadcast, so it is capped at 32 MiB. Beyond that, more hashes only raise the false positive rate.
MOST_BITS = 2**28


@dataclass(frozen=True)
class BloomFilter:
    bits: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame) -> "BloomFilter":
        """Build a filter from a DataFrame with a single bigint column of uniformly distributed hashes."""
        num_bits = min(
            2 ** (BITS_PER_HASH * (hashes.count() + 1)).bit_length(), MOST_BITS
        )
        bit_index_expr = f"((hash & {2**32 - 1}) + probe * shiftrightunsigned(hash, 32)) & {num_bits - 1}"
        nonzero_words = (
            hashes.toDF("hash")
            .selectExpr("hash", f"explode(sequence(0, {NUM_PROBES - 1})) AS probe")
            .selectExpr(f"{bit_index_expr} AS bit")
            .groupBy(expr("bit div 64").alias("word"))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
            .toArrow()
        )
        words = np.zeros(num_bits // 64, "<i8")
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint8))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned ``hashes`` that may be in the filter. There are no false negatives."""
        indices = np.arange(len(hashes))
        for probe in range(NUM_PROBES):
            bit_indices = (
                (hashes + probe * (hashes >> 32)) & 8 * len(self.bits) - 1
            ).view(np.int64)
            matches = np.flatnonzero(
                self.bits.take(bit_indices >> 3) >> (bit_indices & 7).astype(np.uint8)
                & 1
            )
            indices = indices[matches]
            hashes = hashes[matches]
        return indices
