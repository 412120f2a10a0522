"""A Bloom filter that sets one bit per key, so tasks can avoid sending keys that are definitely not in a table.

It uses at most 16 MB and has no false negatives. False positives do occur, at a rate approaching 100% for tables with
several hundred million keys, so keys that pass the filter must still be looked up.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
)

# A key's highest bits select a partition, the next bits a 64-bit word within it, and the lowest six a bit in that word.
_PART_BITS, _WORD_BITS = 5, 16
_SHIFT = 64 - _PART_BITS - _WORD_BITS
# Halve the filter while the fraction of non-zero words is below this threshold (about two set bits per word).
_SPARSITY_THRESHOLD = 0.85


@dataclass(frozen=True)
class Sieve:
    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, key_col: str) -> "Sieve":
        """Build a Bloom filter from a column of non-null 64-bit hashes."""

        def build_bitmap(partition: pa.Table) -> pa.Table:
            words = np.zeros(2**_WORD_BITS, np.int64)
            words[partition["word"].to_numpy() % len(words)] = partition[
                "bits"
            ].to_numpy()
            return pa.table({"part": partition["part"][:1], "words": [words.tobytes()]})

        mask = call_function(
            "shiftleft", lit(1).cast("long"), col(key_col).bitwiseAND(63).cast("int")
        )
        word_bits = df.groupBy(shiftrightunsigned(key_col, _SHIFT).alias("word")).agg(
            bit_or(mask).alias("bits")
        )
        partitions = word_bits.withColumn(
            "part", shiftright("word", _WORD_BITS)
        ).groupBy("part")
        words = np.zeros((2**_PART_BITS, 2**_WORD_BITS), np.uint64)
        for partition in (
            partitions.applyInArrow(build_bitmap, "part long, words binary")
            .toArrow()
            .to_pylist()
        ):
            words[partition["part"]] = np.frombuffer(partition["words"], np.uint64)
        words = words.ravel()
        while len(words) > 2 and np.count_nonzero(words) < _SPARSITY_THRESHOLD * len(
            words
        ):
            words = words[::2] | words[1::2]
        return cls(words)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the unsigned hashes that the table might contain."""
        shift = 64 - (len(self.words) - 1).bit_length()
        return ((self.words[(keys >> shift).view(np.int64)] >> (keys & 63)) & 1).astype(
            bool
        )
