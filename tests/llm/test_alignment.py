"""Test cross-tokenizer alignment against both tokenizer libraries and a byte-offset reference, on synthetic texts."""

import hashlib
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from quillgauge.llm import queries
from quillgauge.llm.alignment import (
    align_tokens,
    galloping_search,
    link_counts,
    with_link_support,
)
from quillgauge.llm.vocabularies import ByteLevelVocabulary, resolve_tokenizer_path
from tests.helpers import create_df, to_tuples
from tests.llm import made_up

TEXTS = [
    *made_up.EDGE_CASE_TEXTS * 2,
    *made_up.generate_tokenizer_edge_cases(3, 300),
    made_up.prose(random.Random(0), 30_000, "cc"),
]


@pytest.fixture(scope="module")
def byte_library() -> Tokenizer:
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.BYTE_LEVEL_FILE))
    )
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="module")
def align_plainly(byte_library, piece_library):
    def piece_to_bytes(token_id: int) -> bytes:
        piece = piece_library.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if piece_library.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align(text: str | None) -> dict:
        a, b = byte_library.encode(
            f" {text}", add_special_tokens=False
        ).ids, piece_library.encode(text or "")
        if not text or b"".join(map(piece_to_bytes, b)) != f" {text}".encode():
            a = b = []
        a_ends = list(
            accumulate(len(byte_library.id_to_token(token_id)) for token_id in a)
        )
        b_ends = list(accumulate(len(piece_to_bytes(token_id)) for token_id in b))
        group_ends = [
            (bisect_right(a_ends, end), bisect_right(b_ends, end))
            for end in sorted({*a_ends} & {*b_ends})
        ]
        groups = [
            (a[i:j], b[k:m]) for (i, k), (j, m) in pairwise([(0, 0), *group_ends])
        ]
        links = Counter((left[-1], right[-1]) for left, right in groups)
        b_spans = pairwise([0, *b_ends])
        return {
            "n_a": len(a),
            "n_b": len(b),
            "n_groups": len(groups),
            "a_ids": a,
            "b_ids": b,
            "group_ends": [{"a": i, "b": k} for i, k in group_ends],
            "overlaps": [
                {"start": bisect_right(a_ends, i), "end": bisect_left(a_ends, j) + 1}
                for i, j in b_spans
            ],
            "groups": ";".join(
                "|".join(",".join(map(str, side)) for side in group) for group in groups
            ),
            "links": [
                {"a_id": a_id, "b_id": b_id, "n": n}
                for (a_id, b_id), n in sorted(links.items())
            ],
        }

    return align


def support(alignments: list[dict]) -> list[tuple[int, int, int]]:
    rows = [
        [
            (link["a_id"], link["b_id"])
            for link in doc["links"]
            for _ in range(link["n"])
        ]
        for doc in alignments
    ]
    counts = Counter(pair for row in rows for pair in row)
    max_counts = Counter()
    for (_, b), n in counts.items():
        max_counts[b] = max(max_counts[b], n)
    return [
        (
            len(row),
            sum(counts[a, b] == max_counts[b] for a, b in row),
            sum(map(counts.get, row)),
        )
        for row in rows
    ]


@pytest.mark.parametrize("seed", range(10))
def test_galloping_search_matches_binary_search(seed):
    rng = np.random.default_rng(seed)
    values = np.cumsum(rng.integers(1, 4, 3000))
    targets = [
        np.unique(rng.integers(0, values[-1] + 1, n))
        for n in (0, 1, 5, 64, 65, 0, 9000)
    ]
    actual = galloping_search(
        np.concatenate(targets),
        np.array(list(map(len, targets))),
        values,
        np.zeros(len(targets), int),
    )
    assert actual.tolist() == np.searchsorted(values, np.concatenate(targets)).tolist()


def test_byte_level_ids_match_tokenizers_library(byte_level, byte_library):
    unicode_texts = [
        f"a{char}'s 1{char}1.{char}\n\n{char}"
        for char in map(chr, [*range(0x3100), *range(0x10000, 0x20000, 7)])
    ]
    whitespace_runs = [
        f"{char * n}{suffix}"
        for char in " \n"
        for n in (510, 511, 512, 513, 1023, 1024, 1025)
        for suffix in ("", "a")
    ]
    texts = [
        *filter(None, TEXTS),
        *unicode_texts,
        *whitespace_runs,
        " " * 1_100_000 + "a",
    ]
    expected = [
        encoding.ids
        for encoding in byte_library.encode_batch(
            [f" {text}" for text in texts], add_special_tokens=False
        )
    ]
    assert (
        byte_level.encode([text.encode() for text in texts]).as_lists().to_pylist()
        == expected
    )


def test_rejects_tokenizer_that_modifies_text():
    with pytest.raises(ValueError, match="leaves its text as it is"):
        ByteLevelVocabulary(resolve_tokenizer_path("word_bpe_49k.json"))


def test_all_columns_match_reference_alignment(
    spark, byte_level, pieces, align_plainly
):
    documents = made_up.with_conflicting_columns(
        made_up.documents(spark, TEXTS), "links", "n_a"
    )
    actual = (
        align_tokens(documents, byte_level, pieces)
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )
    assert actual == [
        {"doc_id": doc_id} | align_plainly(text) for doc_id, text in enumerate(TEXTS)
    ]
    assert {np.sign(row["n_a"] - row["n_b"]) for row in actual} == {-1, 0, 1}
    assert all(
        row["n_a"] == 0 for row, text in zip(actual, TEXTS) if not text or "▁" in text
    )


@pytest.mark.parametrize(
    ("max_broadcast_pairs", "is_shuffled"), [(10**6, False), (0, True)]
)
def test_link_support_matches_reference_with_and_without_broadcast(
    spark, byte_level, pieces, align_plainly, max_broadcast_pairs, is_shuffled, capsys
):
    doc_ids = [None, None, 7, 7, *range(len(TEXTS) - 4)]
    documents = create_df(spark, "doc_id long, text string", zip(doc_ids, TEXTS[::-1]))
    aligned = align_tokens(documents, byte_level, pieces, ["links"])
    actual = with_link_support(
        made_up.with_conflicting_columns(aligned, "n", "count", "N_BEST"),
        max_broadcast_pairs,
    )
    expected = [
        (doc_id, *sums)
        for doc_id, sums in zip(doc_ids, support(list(map(align_plainly, TEXTS[::-1]))))
    ]
    assert Counter(
        to_tuples(actual.select("doc_id", "n_links", "n_best", "count_sum"))
    ) == Counter(expected)
    actual.explain()
    assert ("hashpartitioning(a_id" in capsys.readouterr().out) == is_shuffled


def test_all_tied_pairs_are_flagged_as_best(spark):
    links = [{"a_id": a_id, "b_id": 9, "n": n} for a_id, n in [(1, 2), (2, 1), (3, 1)]]
    df = create_df(
        spark,
        "links array<struct<a_id: int, b_id: int, n: int>>",
        [links, links[1:2], None],
    )
    assert sorted(to_tuples(link_counts(df))) == [
        (1, 9, 2, True),
        (2, 9, 2, True),
        (3, 9, 1, False),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_tokens(spark, byte_level, pieces, texts):
    actual = with_link_support(
        align_tokens(made_up.documents(spark, texts), byte_level, pieces)
    )
    assert to_tuples(actual.select("n_a", "groups", "n_links", "count_sum")) == [
        (0, "", 0, 0)
    ] * len(texts)


def test_query_matches_reference_alignment(spark, data_folder, align_plainly):
    table = pq.read_table(data_folder / "sf0.001" / "documents.parquet").to_pydict()
    alignments = list(map(align_plainly, table["text"]))
    digests = [
        doc["groups"] and hashlib.sha256(doc["groups"].encode()).hexdigest()
        for doc in alignments
    ]
    rows = zip(table["doc_id"], alignments, support(alignments), digests)
    actual = queries.token_alignment(spark, str(data_folder / "sf0.001"))
    assert actual.dtypes == [
        *(
            (name, "bigint")
            for name in "doc_id n_a n_b n_groups n_links n_best count_sum".split()
        ),
        ("groups_sha256", "string"),
    ]
    expected = [
        (doc_id, doc["n_a"], doc["n_b"], doc["n_groups"], *sums, digest)
        for doc_id, doc, sums, digest in rows
    ]
    assert sorted(to_tuples(actual)) == sorted(expected)
