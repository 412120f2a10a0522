"""Test decontamination against a brute-force search. All texts and benchmark items are synthetic."""

import random
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from quillgauge.llm import decontamination, queries
from quillgauge.llm.frames import stored
from quillgauge.llm.words import PUNCTUATION_TABLE, TokenizedTexts
from tests.helpers import assert_same_rows, create_df, to_tuples
from tests.llm import made_up

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS_SCHEMA = "item_id long, text string"


def expected_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = made_up.split(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = made_up.split(item, WORD_PATTERN)
        width = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if item_words
        }
        for i in (
            i for i in range(len(words)) if tuple(words[i : i + width]) in ngrams
        ):
            hit_positions.update(range(i, i + width))
            matched_ids.add(item_id)
    word_spans = [
        match.span()
        for match in re.finditer(WORD_PATTERN, (text or "").encode().lower().decode())
    ]
    starts = [
        word_spans[i][0] for i in sorted(hit_positions) if i - 1 not in hit_positions
    ]
    ends = [
        word_spans[i][1] for i in sorted(hit_positions) if i + 1 not in hit_positions
    ]
    spans = [{"start": start, "end": end} for start, end in zip(starts, ends)]
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None})), spans


@pytest.mark.parametrize("part_bytes", [10**6, 700], ids=["one broadcast", "several"])
def test_find_contamination_matches_brute_force(spark, part_bytes):
    rng = random.Random(0)
    passages = [made_up.words(rng, n, "bb") for n in (3, 9, 10, 11, 25, 40, 40)]
    items = [(n * 5, " ".join(passage)) for n, passage in enumerate(passages)]
    items += [
        items[2],
        (100, items[4][1]),
        (None, "no id here"),
        (101, None),
        (102, " ?! "),
        (103, "ONE"),
    ]
    texts = [
        *made_up.EDGE_CASE_TEXTS,
        "No ID, here",
        "no id",
        "here",
        "no_id\nhere😀",
        items[2][1],
        items[2][1],
    ]
    for _ in range(150):
        excerpts = [
            passage[rng.choice([0, 0, 1, 12]) : rng.choice([10, 22, 99])]
            for passage in passages
        ]
        parts = [*rng.sample(excerpts, 2), made_up.words(rng, rng.randrange(4), "bb")]
        rng.shuffle(parts)
        texts.append(
            "".join(
                word + rng.choice([" ", ", ", "\n", "_"])
                for part in parts
                for word in part
            ).title()
        )
    documents = made_up.with_conflicting_columns(
        made_up.documents(spark, texts), "n_hit", "Spans", "word_spans"
    )
    actual = decontamination.find_contamination(
        documents, create_df(spark, ITEMS_SCHEMA, items), 10, part_bytes
    )
    assert (
        actual.columns[:5] == ["doc_id", "text", "a.b", "_work0", "word_spans"]
        and len(actual.columns) == 9
    )
    assert_same_rows(
        actual.select("doc_id", "n_words", "n_hit", "item_ids", "spans"),
        [
            (doc_id, *expected_contamination(text, items))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_split_benchmark_matches_single_broadcast_on_long_text_without_materializing_text(
    spark, monkeypatch
):
    rng, materialized_dfs = random.Random(1), []
    items = [(item_id, made_up.prose(rng, 12, "bb")) for item_id in range(20)]
    long_text = " ".join(f"{made_up.prose(rng, 25_000)} {item}" for _, item in items)
    documents = made_up.documents(spark, [long_text, long_text, items[0][1], None])
    benchmark = create_df(spark, ITEMS_SCHEMA, items)
    monkeypatch.setattr(
        decontamination,
        "stored",
        lambda df: materialized_dfs.append(stored(df)) or materialized_dfs[-1],
    )
    part_bytes = (
        sum(len(f"{item_id}{item}".encode()) for item_id, item in items) // 5 + 1
    )
    actual = (
        decontamination.find_contamination(documents, benchmark, part_bytes=part_bytes)
        .drop("text")
        .toArrow()
    )
    assert_same_rows(
        actual, decontamination.find_contamination(documents, benchmark).drop("text")
    )
    assert sorted(actual["n_hit"].to_pylist()) == [0, 12, 240, 240]
    assert (
        len(materialized_dfs) == 5
        and sum(df.toArrow().nbytes for df in materialized_dfs) < 5000
    )


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts, "hashes", lambda words: np.zeros(len(words.starts), np.uint64)
    )
    ngram_index = decontamination._build_ngram_index(
        pa.table({"item_id": ["1", "2"], "text": [b"a b", b"c d"]}), 10
    )
    match_starts, _, _ = ngram_index.occurrences(
        TokenizedTexts([b"x y c d z"], PUNCTUATION_TABLE)
    )
    assert match_starts.tolist() == [2]


def test_removes_contaminated_spans_or_documents(spark):
    padding = "clean words " * 250_000
    contaminated_text = "Café: the Secret answer! Then more. The secret, answer"
    texts = [contaminated_text, None, "the secret", f"{padding}the secret answer"]
    documents = made_up.with_conflicting_columns(
        made_up.documents(spark, texts), "n_hit", "spans"
    )
    benchmark = create_df(spark, ITEMS_SCHEMA, [(1, "the secret answer")])
    filtered_df = decontamination.drop_contaminated(documents, benchmark)
    assert_same_rows(filtered_df, documents.where("doc_id IN (1, 2)"))
    redacted_df = decontamination.cut_contaminated_spans(documents, benchmark)
    assert redacted_df.columns == filtered_df.columns == documents.columns
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        enumerate(["Café: ! Then more. ", None, "the secret", padding]),
    )


def test_handles_empty_tables(spark):
    actual = decontamination.find_contamination(
        made_up.documents(spark, ["a b"]), create_df(spark, ITEMS_SCHEMA, [])
    )
    assert to_tuples(actual) == [(0, "a b", 2, 0, [], [])]
    actual = decontamination.find_contamination(
        made_up.documents(spark, []), create_df(spark, ITEMS_SCHEMA, [(1, "a")])
    )
    assert to_tuples(actual) == []


def test_query_matches_reference_sql(spark, folders):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(
                f"{folders['generated']}/{name}.parquet"
            ).create_view(name)
        expected = connection.sql(queries.BENCHMARK_OVERLAP_SQL).fetchall()
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, folders["generated"]), expected)
