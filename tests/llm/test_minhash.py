"""Tests for MinHash against a reference implementation and exact Jaccard similarity on synthetic texts."""

import random

import numpy as np
import pytest

from quillgauge.llm import minhash
from quillgauge.llm.minhash import MinHash
from quillgauge.llm.words import build_shingle_sets
from tests.helpers import assert_same_rows, create_df, to_tuples
from tests.llm import made_up


def test_signature_is_elementwise_minimum_of_shingle_signatures():
    rng = random.Random(0)
    texts = [made_up.prose(rng, n) for n in (1, 4, 700, 5, 30, 1500)]
    signatures = MinHash().signatures(
        build_shingle_sets([text.encode() for text in texts])
    )
    for text, signature in zip(texts, signatures):
        singleton_sets = build_shingle_sets(
            [" ".join(shingle).encode() for shingle in made_up.shingles(text)]
        )
        assert np.array_equal(
            signature, MinHash().signatures(singleton_sets).min(axis=0)
        )


def test_signature_matches_pure_python_reference():
    def splitmix64(x: int) -> int:
        x = (x + 0x9E3779B97F4A7C15) % 2**64
        x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        x = (x ^ x >> 27) * 0x94D049BB133111EB % 2**64
        return x ^ x >> 31

    def hash_shingle(shingle: tuple[str, ...]) -> int:
        word_hashes = (
            splitmix64(splitmix64(int.from_bytes(word.encode(), "little")) + len(word))
            for word in shingle
        )
        return (
            splitmix64(
                sum(
                    word_hash * (splitmix64(index) | 1)
                    for index, word_hash in enumerate(word_hashes)
                )
            )
            >> 32
        )

    rng = random.Random(1)
    coefficients = [splitmix64(splitmix64(n) + 7) for n in range(32)]
    texts = [made_up.prose(rng, n) for n in (0, 1, 4, 5, 6, 30, 1500)]
    signatures = MinHash(n_hashes=16, seed=7).signatures(
        build_shingle_sets([text.encode() for text in texts])
    )
    for text, signature in zip(texts, signatures.tolist()):
        hashes, hash_params = list(map(hash_shingle, made_up.shingles(text))), zip(
            coefficients[:16], coefficients[16:]
        )
        permuted = ([(a * x + b) % 2**64 >> 32 for x in hashes] for a, b in hash_params)
        assert signature == [min(values, default=2**32 - 1) for values in permuted]


def test_jaccard_estimate_is_close_to_exact_similarity(spark):
    words = made_up.words(random.Random(0), 2000)
    pairs = [
        (" ".join(words[:1000]), " ".join(words[shift : shift + 1000]))
        for shift in range(0, 1001, 50)
    ]
    hasher = MinHash(n_hashes=512)
    df = create_df(spark, "left string, right string", pairs)
    fingerprinted = df.select(
        "*",
        hasher.fingerprint("left").alias("a"),
        hasher.fingerprint("right").alias("b"),
    )
    for left, right, estimate in to_tuples(
        fingerprinted.select("left", "right", minhash.estimate_jaccard("a", "b"))
    ):
        left_set = made_up.shingles(left)
        right_set = made_up.shingles(right)
        assert estimate == pytest.approx(
            len(left_set & right_set) / len(left_set | right_set), abs=0.08
        )


def test_handles_edge_case_duplicate_and_very_long_texts(spark):
    long_text = made_up.prose(random.Random(0), 200_000)
    texts = [*made_up.EDGE_CASE_TEXTS, long_text, f"{long_text} {long_text[::-1]}"]
    documents = made_up.with_conflicting_columns(
        made_up.documents(spark, texts * 2), "fingerprint"
    )
    fingerprinted = minhash.with_fingerprints(documents)
    assert fingerprinted.columns == documents.columns
    fingerprints = dict(to_tuples(fingerprinted.select("doc_id", "fingerprint")))
    assert all(
        fingerprints[n] == fingerprints[n + len(texts)] and len(fingerprints[n]) == 1024
        for n in range(len(texts))
    )
    assert len(set(fingerprints.values())) == len(set(map(made_up.shingles, texts)))


def test_jaccard_estimate_is_null_for_null_fingerprint(spark):
    df = create_df(
        spark,
        "a string, b string",
        [(None, "00000001"), ("0000000100000002", "0000000100000003")],
    )
    assert to_tuples(df.select(minhash.estimate_jaccard("a", "b"))) == [(None,), (0.5,)]


def test_lsh_clusters_match_brute_force(spark):
    texts = made_up.generate_near_duplicates(seed=3)
    documents = made_up.with_conflicting_columns(
        made_up.documents(spark, texts), "keys", "digest"
    )
    assert_same_rows(
        minhash.cluster_near_duplicates(documents), made_up.expected_clusters(texts)
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = made_up.documents(spark, [])
    assert (
        to_tuples(minhash.with_fingerprints(empty_df))
        == to_tuples(minhash.cluster_near_duplicates(empty_df))
        == []
    )
