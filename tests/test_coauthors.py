"""Test the co-author graph against reference implementations that enumerate every author pair."""

import random
from collections import defaultdict

import numpy as np
import pytest

from quillgauge.operators import linear
from quillgauge.operators.coauthors import CoauthorGraph, coauthor_rank
from quillgauge.operators.graphs import connected_components
from quillgauge.sources.storage import checkpoint
from tests import plain
from tests.helpers import assert_same_rows, create_df, to_tuples


def build_adjacency(author_lists) -> dict[str, set[str]]:
    neighbours = defaultdict(set)
    for names in author_lists:
        for name in names:
            neighbours[name] |= set(names) - {name}
    return neighbours


def load_coauthor_graph(folder: str) -> dict[str, set[str]]:
    return build_adjacency(
        plain.names(book["authors"]) for book in plain.table(folder, "books")
    )


def expected_author_labels(folder: str) -> dict[str, tuple]:
    return plain.classify(plain.table(folder, "books"), plain.table(folder, "reviews"))


@pytest.mark.query("coauthor_groups")
def test_coauthor_groups(result, tables):
    graph = load_coauthor_graph(tables)
    labelled = expected_author_labels(tables)

    def build_expected_row(author: str) -> tuple:
        component, frontier = set(), {author}
        while frontier:
            component |= frontier
            frontier = set().union(*(graph[name] for name in frontier)) - component
        labels = [labelled[name][2] for name in component]
        return (
            author,
            min(component),
            len(component),
            labels.count("good"),
            labels.count("bad"),
        )

    assert_same_rows(result, map(build_expected_row, graph))


@pytest.mark.query("coauthor_rank")
def test_pagerank_matches_exact_solution_within_tolerance(result, tables):
    graph = load_coauthor_graph(tables)
    profile_names = plain.profile_names(tables)
    names = list(graph)
    transition_matrix = np.zeros((len(names), len(names)))
    for column, name in enumerate(names):
        for coauthor in graph[name]:
            transition_matrix[names.index(coauthor), column] = 1 / len(graph[name])
    exact = np.linalg.solve(
        np.eye(len(names)) - 0.85 * transition_matrix, np.full(len(names), 0.15)
    )
    expected = [
        (name, len(graph[name]), float(value), name in profile_names)
        for name, value in zip(names, exact)
    ]
    assert_same_rows(result, expected, tolerance=1e-3)


def test_pagerank_iterations_do_not_broadcast(spark, monkeypatch, capsys):
    def checkpoint_and_explain(df):
        checkpointed_df = checkpoint(df)
        df.explain()
        return checkpointed_df

    monkeypatch.setattr(linear, "checkpoint", checkpoint_and_explain)
    ranked = coauthor_rank(
        create_df(spark, "authors string", ["['Ann', 'Bo']", "['Bo', 'Cy']", "['Di']"])
    )
    query_plans = capsys.readouterr().out
    assert "Join" in query_plans and "Broadcast" not in query_plans
    assert_same_rows(
        ranked,
        [("Ann", 1, 57 / 74), ("Bo", 2, 54 / 37), ("Cy", 1, 57 / 74), ("Di", 0, 0.15)],
        5e-4,
    )


@pytest.mark.query("coauthor_score_spread")
def test_scores_propagate_from_nearest_reviewed_coauthors(result, tables):
    graph = load_coauthor_graph(tables)
    frontier = {
        name: score
        for name, (score, n_books, _) in expected_author_labels(tables).items()
        if n_books
    }
    unvisited, expected, hops = set(graph) - set(frontier), [], 0
    while frontier:
        neighbour_scores = {
            name: [frontier[other] for other in graph[name] if other in frontier]
            for name in unvisited
        }
        frontier = {
            name: round(sum(scores) / len(scores), 12)
            for name, scores in neighbour_scores.items()
            if scores
        }
        unvisited, hops = unvisited - set(frontier), hops + 1
        expected += [
            (name, hops, score, plain.label(score, 1e-9))
            for name, score in frontier.items()
        ]
    assert_same_rows(
        result, expected + [(name, None, None, "neutral") for name in unvisited]
    )


@pytest.mark.parametrize("large_team", [5, 500])
def test_overlapping_teams_count_each_coauthor_once(spark, monkeypatch, large_team):
    monkeypatch.setattr("quillgauge.operators.coauthors.LARGE_TEAM", large_team)
    rng = random.Random(0)
    author_lists = [
        [str(n) for n in rng.choices(range(40), k=rng.choice([1, 2, 3, 15]))]
        for _ in range(30)
    ] * 2
    graph = CoauthorGraph.of(
        create_df(spark, "authors string", map(repr, author_lists))
    )
    adjacency = {
        name: others for name, others in build_adjacency(author_lists).items() if others
    }
    sums = graph.sums(
        create_df(
            spark,
            "author string, bit bigint",
            [(name, 2 ** int(name)) for name in adjacency],
        )
    )
    assert dict(to_tuples(sums)) == {
        name: sum(2 ** int(other) for other in others)
        for name, others in adjacency.items()
    }


def test_near_duplicate_large_teams_avoid_pairwise_expansion(spark):
    names = [f"Poet {n}" for n in range(3000)]
    author_lists = [
        names,
        names[1:] + ["Newcomer"],
        *([name, f"Friend of {name}"] for name in names),
    ]
    graph = CoauthorGraph.of(
        create_df(spark, "authors string", map(repr, author_lists))
    )
    assert graph.links.count() < 3 * len(names)
    degrees = dict(to_tuples(graph.sums(graph.authors.selectExpr("author", "1 AS n"))))
    assert (degrees["Poet 0"], degrees["Poet 1"], degrees["Newcomer"]) == (
        3000,
        3001,
        2999,
    )


def test_half_overlapping_large_teams_avoid_pairwise_expansion(spark):
    names = [f"Poet {n}" for n in range(3000)]
    graph = CoauthorGraph.of(
        create_df(spark, "authors string", [repr(names[:2000]), repr(names[1000:])])
    )
    assert (graph.links.count(), graph.residents.count()) == (1, 4)
    degrees = dict(to_tuples(graph.sums(graph.authors.selectExpr("author", "1 AS n"))))
    assert (degrees["Poet 0"], degrees["Poet 1500"], degrees["Poet 2999"]) == (
        1999,
        2999,
        1999,
    )


def test_overlapping_medium_teams_avoid_pairwise_expansion(spark):
    names = [f"Poet {n}" for n in range(700)]
    assert (
        CoauthorGraph.of(
            create_df(spark, "authors string", [repr(names[:500]), repr(names[250:])])
        ).links.count()
        == 1
    )


def test_connected_components_of_long_chain_and_large_star(spark):
    edges = [(n, n + 1) for n in range(499)] + [(500, n) for n in range(500, 1500)]
    nodes = spark.range(1502).toDF("node")
    sizes = (
        connected_components(nodes, create_df(spark, "a bigint, b bigint", edges))
        .groupBy("component")
        .count()
    )
    assert sorted(size for _, size in to_tuples(sizes)) == [1, 1, 500, 1000]
