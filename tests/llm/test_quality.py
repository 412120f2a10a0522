"""Tests for the line-level CRF against brute-force label enumeration and on synthetic high- and low-quality text."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from quillgauge.llm import quality
from tests.helpers import assert_same_rows, create_df, to_tuples
from tests.llm import made_up

LABELS_SCHEMA = "doc_id long, quality int"


def line(rng: random.Random, is_good: bool) -> str:
    words = made_up.words(rng, rng.randint(6, 40))
    bad_lines = [
        " | ".join(words),
        "!! ".join(words).upper(),
        "### ".join(words),
        " ".join(words[:1] * len(words)),
    ]
    return " ".join(words).capitalize() + "." if is_good else rng.choice(bad_lines)


def generate_corpus(seed: int, n: int) -> tuple[list[str], list[int]]:
    rng = random.Random(seed)
    labels = [int(rng.random() < 0.7) for _ in range(n)]
    openings = [[line(rng, True)] * (rng.random() < 0.3) for _ in labels]
    bodies = [[line(rng, label) for _ in range(rng.randint(2, 8))] for label in labels]
    return [
        "\n".join(opening + body) for opening, body in zip(openings, bodies)
    ], labels


@pytest.fixture(scope="module")
def field(spark):
    texts, labels = generate_corpus(0, 300)
    documents = made_up.with_conflicting_columns(
        made_up.documents(spark, [*texts, None, ""]), "label", "lengths"
    )
    rows = [
        *enumerate(labels),
        (0, labels[0]),
        (1, None),
        (300, 1),
        (301, 0),
        (None, 1),
        (999, 0),
    ]
    return quality.fit_line_crf(
        documents.union(documents),
        made_up.with_conflicting_columns(create_df(spark, LABELS_SCHEMA, rows), "text"),
    )


@pytest.mark.parametrize("stickiness", [-1.0, 0.0, 2.5])
def test_marginals_match_brute_force_enumeration(stickiness):
    n_lines = np.array([1, 0, 7, 2, 0, 5])
    emissions = np.random.default_rng(0).normal(0, 2, n_lines.sum())
    good_probs, agreement_probs = quality.Chain(n_lines).forward_backward(
        emissions, stickiness
    )
    for start, end in pairwise(np.unique([0, *np.cumsum(n_lines)])):
        label_sequences = np.array(list(product([0, 1], repeat=end - start)))
        agreements = label_sequences[:, 1:] == label_sequences[:, :-1]
        potentials = np.exp(
            label_sequences @ emissions[start:end] + stickiness * agreements.sum(axis=1)
        )
        assert good_probs[start:end] == pytest.approx(
            potentials @ label_sequences / potentials.sum()
        )
        assert agreement_probs[start : end - 1] == pytest.approx(
            potentials @ agreements / potentials.sum()
        )


def test_predicts_labels_of_held_out_documents(spark, field):
    texts, labels = generate_corpus(1, 300)
    scores = dict(
        to_tuples(
            quality.score_quality(made_up.documents(spark, texts), field).select(
                "doc_id", "score"
            )
        )
    )
    assert (
        np.mean([(scores[n] >= 0.7) == label for n, label in enumerate(labels)]) > 0.97
    )


def test_score_is_length_weighted_mean_of_line_scores(spark, field):
    rng = random.Random(2)
    lines = [line(rng, n < 15_000) for n in range(20_000)]
    ((*_, score, line_scores),) = to_tuples(
        quality.score_quality(made_up.documents(spark, ["\n \n".join(lines)]), field)
    )
    assert np.mean(line_scores[:15_000]) > 0.95 and np.mean(line_scores[15_000:]) < 0.05
    assert score == pytest.approx(
        np.average(line_scores, weights=list(map(len, lines)))
    )


def test_handles_edge_case_and_duplicate_texts(spark, field):
    documents = made_up.with_conflicting_columns(
        made_up.documents(spark, made_up.EDGE_CASE_TEXTS * 2), "score"
    )
    scores = [
        score
        for _, score in sorted(
            to_tuples(quality.score_quality(documents, field).select("doc_id", "score"))
        )
    ]
    assert (
        scores[:3] == [0, 0, 0]
        and scores[:10] == pytest.approx(scores[10:])
        and all(0 <= s <= 1 for s in scores)
    )
    passing_ids = [n for n, score in enumerate(scores) if score >= 0.7]
    assert_same_rows(
        quality.drop_low_quality(documents, field),
        documents.where(documents.doc_id.isin(passing_ids)),
    )
    assert to_tuples(
        quality.score_quality(made_up.documents(spark, [None]), field)
    ) == [(0, None, 0.0, [])]


def test_model_fit_without_labels_keeps_all_nonblank_texts(spark):
    empty_df = made_up.documents(spark, [])
    crf = quality.fit_line_crf(empty_df, create_df(spark, LABELS_SCHEMA, []))
    assert to_tuples(
        quality.drop_low_quality(made_up.documents(spark, ["a | b", " "]), crf)
    ) == [(0, "a | b")]
    assert to_tuples(quality.score_quality(empty_df, crf)) == []


def test_line_features_match_reference_implementation():
    def compute_features(line: bytes, lines: list[bytes]) -> list[float]:
        words = line.lower().split()
        byte_ratios = [
            sum(byte in kind for byte in line) / len(line)
            for kind in quality._BYTE_KINDS
        ]
        return [
            *np.sqrt(
                [
                    *byte_ratios,
                    sum(left == right for left, right in pairwise(words)) / len(words),
                ]
            ),
            1 - len(set(words)) / len(words),
            np.mean([len(word) <= 3 for word in words]),
            np.mean([len(word) == 1 for word in words]),
            *np.log([len(line) / len(words), len(words)]),
            sum(sorted(other.lower().split()) == sorted(words) for other in lines) > 1,
            line[:1].isupper(),
            line.endswith((b".", b"!", b"?")),
        ]

    rng, fragments = random.Random(0), [
        *"aaB7.!#é    \t\r\n\n",
        "longer",
        "a a",
        "\nSame line.\n",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([0, 1, 3, 80]))).encode()
        for _ in range(100)
    ]
    nonblank_lines = [
        [line.strip() for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    features, lengths, n_lines = quality.line_features(texts)
    assert n_lines.tolist() == list(map(len, nonblank_lines))
    assert lengths.tolist() == [len(line) for lines in nonblank_lines for line in lines]
    assert features == pytest.approx(
        np.array(
            [
                compute_features(line, lines)
                for lines in nonblank_lines
                for line in lines
            ]
        )
    )
