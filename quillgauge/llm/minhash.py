"""MinHash fingerprints (Broder, 1997) and near-duplicate detection with LSH banding.

A fingerprint holds the minimum hash of a text's word shingles under each of many hash permutations. The probability
that two fingerprints match at a given position equals the Jaccard index of the texts.

Fingerprints are deterministic across runs. Null is treated as empty text, and all texts without words share one
fingerprint. Long texts are processed in bounded chunks and never truncated.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    lit,
    sequence,
    size,
    unhex,
    when,
    xxhash64,
)

from quillgauge.functions.basics import ColumnOrName, let
from quillgauge.llm import verification
from quillgauge.llm.arrays import lists, records, run_start_mask, mix_hash64
from quillgauge.llm.frames import apply_text_kernel, stored, utf8, with_struct_fields
from quillgauge.llm.verification import SimilarityConfig
from quillgauge.llm.words import SHINGLE_WORDS, ShingleSets, build_shingle_sets
from quillgauge.operators.relational import skew_join

# Shingles permuted per chunk, small enough for the intermediate products to fit in the CPU cache.
_CHUNK_SIZE = 512
_VALUE_BYTES = 4


@dataclass(frozen=True)
class MinHash:
    """MinHash with `n_hashes` strongly universal hashes, (a * x + b) mod 2**64 div 2**32 (Dietzfelbinger, 1996)."""

    n_hashes: int = 128
    width: int = SHINGLE_WORDS
    seed: int = 0

    def signatures(self, sets: ShingleSets) -> np.ndarray:
        """Return one row per set, holding its minimum value under each hash function."""
        multipliers, increments = mix_hash64(
            mix_hash64(np.arange(2 * self.n_hashes)) + self.seed
        ).reshape(2, -1, 1)
        shingles = sets.hashes >> 32
        set_indices = np.repeat(np.arange(len(sets.sizes)), sets.sizes)
        min_hashes = np.full(
            (len(sets.sizes), self.n_hashes), np.iinfo(np.uint64).max, np.uint64
        )
        is_start = run_start_mask(set_indices)
        is_start[::_CHUNK_SIZE] = True
        for chunk_start in range(0, len(shingles), _CHUNK_SIZE):
            permuted = multipliers * shingles[chunk_start : chunk_start + _CHUNK_SIZE]
            permuted += increments
            starts = np.flatnonzero(is_start[chunk_start : chunk_start + _CHUNK_SIZE])
            rows = set_indices[chunk_start + starts]
            min_hashes[rows] = np.minimum(
                min_hashes[rows], np.minimum.reduceat(permuted, starts, axis=1).T
            )
        return (min_hashes >> 32).astype(">u4")

    def fingerprint(self, text: ColumnOrName = "text") -> Column:
        """Return the signature of a text as a hex string, with eight digits per hash function."""

        def compute_fingerprints(texts: list[bytes]) -> pa.Array:
            return pa.array(
                [
                    row.tobytes().hex()
                    for row in self.signatures(build_shingle_sets(texts, self.width))
                ]
            )

        return apply_text_kernel(compute_fingerprints, "string", text)


def with_fingerprints(documents: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Add or replace the `fingerprint` column, computed from `text`. Duplicate rows are preserved."""
    return documents.withColumn("fingerprint", minhash.fingerprint())


def estimate_jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the Jaccard index as the fraction of matching fingerprint positions. Null if either input is null."""

    def compute_match_ratio(pair: Column) -> Column:
        positions = sequence(lit(1), length(pair[0]), lit(_VALUE_BYTES))
        value_bytes = lit(_VALUE_BYTES)
        matches = F.filter(
            positions,
            lambda pos: pair[0].substr(pos, value_bytes)
            == pair[1].substr(pos, value_bytes),
        )
        return when(
            pair[0].isNotNull() & pair[1].isNotNull(), size(matches) / size(positions)
        )

    return let(array(unhex(left), unhex(right)), compute_match_ratio)


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    bands: int = 25,
    band_size: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Documents that match on a full signature band become candidate pairs and are verified by exact Jaccard index, so
    there are no false positives. A pair with index j is missed with probability at most (1 - j**band_size)**bands,
    which is 0.001 at the default threshold.

    Texts without words have no links. A null id has no links and a null cluster, and rows with the same id are
    treated as one document. Empty input gives empty output. Only `doc_id` and `text` are read.
    """
    minhash = MinHash(bands * band_size, similarity.width, seed)

    def compute_band_keys(texts: list[bytes]) -> pa.Array:
        sets = build_shingle_sets(texts, similarity.width)
        indexed_hashes = minhash.signatures(sets).astype(np.int64) + (
            np.arange(minhash.n_hashes) << 32
        )
        band_hashes = (
            mix_hash64(indexed_hashes).reshape(-1, band_size).sum(axis=1).view(np.int64)
        )
        keys = lists(band_hashes, bands * np.arange(len(texts) + 1))
        return records(n_shingles=sets.sizes, digest=sets.digests(), keys=keys)

    texts = documents.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        utf8().alias("text"),
    )
    banded = with_struct_fields(
        texts,
        apply_text_kernel(
            compute_band_keys, "n_shingles long, digest binary, keys array<long>"
        ),
    )
    keyed = stored(banded.drop("text"))
    join_keys = ["doc_id", "text_hash"]
    band_keys = keyed.where("n_shingles > 0").select(
        *join_keys, explode("keys").alias("key")
    )
    candidates = (
        skew_join(band_keys, band_keys.groupBy("key").count().where("count > 1"), "key")
        .select(*join_keys)
        .distinct()
    )
    candidate_texts = texts.join(stored(candidates), join_keys).dropDuplicates(
        join_keys
    )
    return verification.cluster_duplicates(
        stored(keyed.join(candidate_texts, join_keys, "left")), similarity
    )
