"""Tests for the queries on Parquet tables: output schemas, fold assignment and no leakage from held-out rows."""

import math
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quillgauge.llm import queries
from tests.helpers import assert_same_rows, to_tuples
from tests.llm import made_up

DECISION_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"


def is_held_out(row: dict, n_folds: int = 4) -> bool:
    return zlib.crc32(str(row["doc_id"]).encode()) % n_folds == 2


def columns(df) -> str:
    return ", ".join(map(" ".join, df.dtypes))


@pytest.fixture(scope="module")
def folder(data_folder) -> str:
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="module")
def documents(folder) -> list[dict]:
    return pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture(scope="module")
def falsified(folder, tmp_path_factory) -> str:
    """Copy the tables with dummy sources, flipping the labels and replacing the language of every held-out row."""
    output_dir = tmp_path_factory.mktemp("falsified")
    overrides = {
        "documents": lambda row: {
            "source": "made up",
            "lang": "xx" if is_held_out(row) else row["lang"],
        },
        "labels": lambda row: {
            name: row[name] ^ is_held_out(row) for name in ("quality", "toxic")
        },
    }
    for name, override in overrides.items():
        table = pq.read_table(f"{folder}/{name}.parquet")
        rows = [row | override(row) for row in table.to_pylist()]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "schema", "threshold"),
    [
        (
            queries.document_languages,
            "doc_id bigint, held_out boolean, lang_pred string, score double",
            None,
        ),
        (queries.document_quality, DECISION_SCHEMA, 0.7),
        (queries.document_toxicity, DECISION_SCHEMA, 0.3),
    ],
    ids=["languages", "quality", "toxicity"],
)
def test_classifiers_flag_held_out_fold_and_do_not_train_on_it(
    spark, folder, falsified, documents, query, schema, threshold
):
    result = query(spark, folder)
    rows = sorted(result.collect())
    assert columns(result) == schema
    assert [row[:2] for row in rows] == [
        (row["doc_id"], is_held_out(row)) for row in documents
    ]
    assert (
        all(0 <= row.score <= 1 for row in rows)
        and len({row.score for row in rows}) > 1
    )
    if threshold:
        assert [row.predicted for row in rows] == [
            int(row.score >= threshold) for row in rows
        ]
    else:
        assert sum(
            row.lang_pred == doc["lang"] for row, doc in zip(rows, documents)
        ) > 0.95 * len(rows)
    assert_same_rows(query(spark, falsified), rows, tolerance=1e-9)


def test_likelihoods_use_token_counts_from_training_folds_only(
    spark, folder, documents
):
    doc_tokens = [[*made_up.split(row["text"]), None] for row in documents]
    counts = Counter(
        token
        for row, tokens in zip(documents, doc_tokens)
        if not is_held_out(row, 7)
        for token in tokens
    )
    total = counts.total()

    def build_expected_row(row: dict, tokens: list) -> tuple:
        base_score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        return (
            row["doc_id"],
            is_held_out(row, 7),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            base_score,
        )

    result = queries.document_likelihoods(spark, folder)
    assert columns(result) == (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, "
        "score double"
    )
    assert_same_rows(
        result.drop("score"),
        map(build_expected_row, documents, doc_tokens),
        tolerance=1e-9,
    )


def test_source_mix_preserves_total_word_count(spark, folder, documents):
    result = queries.source_mix(spark, folder)
    sizes = Counter()
    sampled_words = Counter()
    targets = {}
    assert columns(result).startswith(
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    for row in documents:
        sizes[row["source"]] += len(made_up.split(row["text"]))
    for row, doc in zip(sorted(result.collect()), documents, strict=True):
        assert (row.size, row.source_size) == (
            len(made_up.split(doc["text"])),
            sizes[doc["source"]],
        )
        assert row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
        targets[row.source] = row.target
    weights = {source: 1 + n % 3 for n, source in enumerate(sorted(sizes))}
    per_weight = [
        target / weights[source]
        for source, target in targets.items()
        if target < 3 * sizes[source]
    ]
    assert sum(targets.values()) == pytest.approx(sizes.total()) and min(
        per_weight
    ) == pytest.approx(max(per_weight))
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_similarity_clusters_match_brute_force(spark, folder, documents):
    result = queries.similarity_classes(spark, folder)
    ids = [row["doc_id"] for row in documents]
    assert columns(result) == "doc_id bigint, n_shingles bigint, component_id bigint"
    clusters = made_up.expected_clusters([row["text"] for row in documents])
    assert_same_rows(
        result, [(ids[n], n_shingles, ids[root]) for n, n_shingles, root in clusters]
    )


def test_every_page_has_article_text_with_matching_length(spark, folder):
    result = queries.page_articles(spark, folder)
    pages = pq.read_table(f"{folder}/pages.parquet")
    assert columns(result) == "page_id bigint, url string, text string, n_chars bigint"
    rows = to_tuples(result)
    assert_same_rows([row[:2] for row in rows], pages.select(["page_id", "url"]))
    assert all(0 < len(text) == n_chars for _, _, text, n_chars in rows)
