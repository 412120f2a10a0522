"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison on synthetic texts."""

import random
from collections import Counter

import numpy as np
import pytest

from quillgauge.llm import jaccard_join, verification
from quillgauge.llm.components import connected_components
from quillgauge.llm.jaccard_join import PartEnum
from quillgauge.llm.verification import SimilarityConfig
from quillgauge.llm.words import build_shingle_sets
from tests.helpers import assert_same_rows, create_df, to_tuples
from tests.llm import made_up


def rarest_signature_keys(
    texts: list[str | None], config: SimilarityConfig, scheme: PartEnum
) -> list[set[int]]:
    shingle_sets = build_shingle_sets([(text or "").encode() for text in texts])
    signatures = jaccard_join._Signatures(shingle_sets, config, scheme, n_buckets=1000)
    log_frequencies = (8 * np.log2(signatures.counted()[1])).astype(np.uint8)
    return list(map(set, signatures.rarest(log_frequencies).to_pylist()))


@pytest.mark.parametrize("percent", [50, 75, 90, 100])
@pytest.mark.parametrize(
    "scheme",
    [
        PartEnum(),
        PartEnum(3, 1, 1, 0),
        PartEnum(1, 0, 1, 0),
        PartEnum(5, 2, 1, 0),
        PartEnum(4, 1, 2, 3),
    ],
)
def test_every_similar_pair_shares_a_signature(percent, scheme):
    for seed in range(4):
        texts = made_up.generate_near_duplicates(seed)
        keys = rarest_signature_keys(texts, SimilarityConfig(percent / 100), scheme)
        assert all(keys[n] & keys[m] for n, m in made_up.links(texts, percent))


def test_pairs_at_exact_threshold_share_a_signature_across_band_boundaries():
    words = [f"w{n}" for n in range(2000)]
    for smaller_size in range(3, 800, 3):
        texts = [
            " ".join(words[: n_shingles + 4])
            for n_shingles in (smaller_size, smaller_size // 3 * 4)
        ]
        left, right = rarest_signature_keys(texts, SimilarityConfig(), PartEnum())
        assert left & right


def test_shared_passage_produces_no_candidates():
    rng = random.Random(0)
    passage = made_up.prose(rng, 60)
    assert not any(
        rarest_signature_keys(
            [f"{made_up.prose(rng, 120)} {passage}" for _ in range(500)],
            SimilarityConfig(),
            PartEnum(),
        )
    )


@pytest.mark.parametrize(
    ("cell_load", "max_receivers"),
    [(2**20, 3), (3000, 99)],
    ids=["relays", "many cells"],
)
def test_clusters_match_brute_force(spark, cell_load, max_receivers):
    texts = made_up.generate_near_duplicates(seed=1)
    documents = made_up.with_conflicting_columns(
        made_up.documents(spark, texts), "block", "keys", "component_id"
    )
    scheme = PartEnum(block_bytes=20_000, max_receivers=max_receivers)
    result = jaccard_join.assign_similarity_clusters(
        documents, SimilarityConfig(cell_load=cell_load), scheme
    )
    assert_same_rows(result, made_up.expected_clusters(texts))


def test_link_counts_match_brute_force(spark):
    texts = made_up.generate_near_duplicates(seed=3)
    n_links = Counter(n for pair in made_up.links(texts) for n in pair)
    result = jaccard_join.cluster_with_link_counts(
        made_up.documents(spark, texts), SimilarityConfig(cell_load=5000)
    )
    assert_same_rows(
        result, [(*row, n_links[row[0]]) for row in made_up.expected_clusters(texts)]
    )


def test_similar_pairs_match_brute_force_with_exact_duplicates_collapsed(spark):
    texts = made_up.generate_near_duplicates(seed=2)
    shingle_sets = list(map(made_up.shingles, texts))
    expected = [
        (n, m, jaccard)
        for (n, m), jaccard in made_up.links(texts).items()
        if shingle_sets.index(shingle_sets[m]) == m
        and shingle_sets.index(shingle_sets[n]) in (n, m)
    ]
    assert_same_rows(
        jaccard_join.find_similar_pairs(
            made_up.documents(spark, texts), SimilarityConfig(cell_load=5000)
        ),
        expected,
    )


def test_handles_large_clusters_and_very_long_texts(spark):
    rng = random.Random(0)
    base = made_up.prose(rng, 100)
    long_text = made_up.prose(rng, 300_000)
    texts = [
        *[base] * 1500,
        *(f"{base} {n}" for n in range(1500)),
        long_text,
        f"{long_text} more",
        f"{long_text[:900_000]} else",
    ]
    result = jaccard_join.assign_similarity_clusters(made_up.documents(spark, texts))
    assert_same_rows(
        result.groupBy("component_id").count(), [(0, 3000), (3000, 2), (3002, 1)]
    )


@pytest.fixture
def texts_sent(monkeypatch) -> list[int]:
    """Record the number of texts sent for comparison in each verification step."""
    original_by_tile = verification._by_tile
    counts = []

    def spy_by_tile(df):
        counts.append(df.count())
        return original_by_tile(df)

    monkeypatch.setattr(verification, "_by_tile", spy_by_tile)
    return counts


def chain(n_texts: int, step: int) -> list[str]:
    """Generate 100-word sliding-window texts, each offset by `step` words from the previous one."""
    return [
        " ".join(f"w{n}" for n in range(step * index, step * index + 100))
        for index in range(n_texts)
    ]


@pytest.mark.parametrize(
    ("step", "cell_load"), [(10, 30_000), (15, 6000)], ids=["linked", "nearly linked"]
)
def test_compares_only_candidates_in_long_chain(spark, texts_sent, step, cell_load):
    texts = chain(400, step)
    result = jaccard_join.assign_similarity_clusters(
        made_up.documents(spark, texts), SimilarityConfig(cell_load=cell_load)
    )
    assert_same_rows(result, made_up.expected_clusters(texts))
    assert 0 < sum(texts_sent) < 8 * len(texts)


def test_cluster_with_several_large_groups_takes_linear_work(spark, texts_sent):
    linking_texts = chain(21, 10)
    texts = linking_texts + [
        f"{base} extra{n}" for base in linking_texts[::10] for n in range(200)
    ]
    result = jaccard_join.assign_similarity_clusters(
        made_up.documents(spark, texts), SimilarityConfig(cell_load=12_000)
    )
    assert_same_rows(result, made_up.expected_clusters(texts))
    assert 0 < sum(texts_sent) < 4 * len(texts)


def test_duplicate_id_tie_break_is_independent_of_row_order(spark):
    rows = [(1, "b", "x"), (1, None, "x"), (1, "a", "z"), (1, "a", "y")]
    rows += [(2, text and f"{text} too", source) for _, text, source in reversed(rows)]
    deduplicated = jaccard_join.drop_near_duplicates(
        create_df(spark, "doc_id long, text string, source string", rows)
    )
    assert_same_rows(deduplicated, [(1, "a", "y"), (2, "a too", "y")])


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    rows = [
        (-5, "a b"),
        (-5, "a b"),
        (2**62, "A  b"),
        (None, "a b"),
        (None, "a b"),
        (7, None),
        (8, None),
    ]
    documents = made_up.with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows), "component_id"
    )
    deduplicated = jaccard_join.drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert_same_rows(
        deduplicated.select("doc_id"), [(-5,), (None,), (None,), (7,), (8,)]
    )


def test_drops_duplicates_without_shuffling_text_when_ids_are_unique(spark, capsys):
    deduplicated = jaccard_join.drop_near_duplicates(
        spark.range(9).selectExpr("string(id % 3) AS text", "id AS doc_id")
    )
    deduplicated.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert_same_rows(deduplicated, [("0", 0), ("1", 1), ("2", 2)])


def test_empty_input_returns_no_clusters(spark):
    assert (
        to_tuples(jaccard_join.assign_similarity_clusters(made_up.documents(spark, [])))
        == []
    )


def test_connected_components_of_path_and_star_graphs_split_across_tasks(spark):
    nodes = random.Random(0).sample(range(-(2**40), 2**40), 900)
    edges = [
        *zip(nodes[:400], nodes[1:400]),
        *((nodes[400], node) for node in nodes[401:800]),
    ]
    edges += zip(nodes[800::2], nodes[801::2])
    result = connected_components(
        create_df(spark, "a long, b long", edges), links_per_task=100
    )
    assert_same_rows(result, made_up.components(nodes, edges).items())
