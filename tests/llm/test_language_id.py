"""Tests for the byte-level language ID network on synthetic languages, two of which share an alphabet."""

import random

import numpy as np
import pytest

from quillgauge.llm import language_id
from quillgauge.llm.language_id import fit_language_network, identify_languages
from tests.helpers import assert_same_rows, create_df, to_tuples
from tests.llm import made_up

SCHEMA = "text string, lang string"


def generate_examples(seed: int, n: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    languages = rng.choices(list(made_up.SYLLABLES), [20, 3, 2, 1], k=n)
    return [
        (made_up.prose(rng, rng.randint(4, 80), language), language)
        for language in languages
    ]


@pytest.fixture(scope="module")
def network(spark):
    rows = [
        *generate_examples(0, 600),
        (None, "xx"),
        ("123 !", "yy"),
        ("kalo", None),
    ] * 2
    return fit_language_network(
        made_up.with_conflicting_columns(create_df(spark, SCHEMA, rows), "draw"),
        max_examples=400,
        steps=300,
    )


def test_predicts_language_of_held_out_texts(spark, network):
    rows = to_tuples(
        identify_languages(create_df(spark, SCHEMA, generate_examples(1, 400)), network)
    )
    assert network.languages == list(made_up.SYLLABLES)
    assert np.mean([lang == predicted for _, lang, predicted, _ in rows]) > 0.99
    assert all(0.25 <= score <= 1 for *_, score in rows)


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, network
):
    rng = random.Random(2)
    long_text = (
        f"{made_up.prose(rng, 100_000, 'aa')} {made_up.prose(rng, 250_000, 'bb')}"
    )
    texts = [None, "", "12 + 3 — 😀 ½", "да", "да", long_text]
    result = identify_languages(
        made_up.with_conflicting_columns(
            made_up.documents(spark, texts), "score", "lang"
        ),
        network,
    )
    assert result.columns == [
        "doc_id",
        "text",
        "a.b",
        "_work0",
        "lang",
        "lang_pred",
        "score",
    ]
    rows = [
        row[1:]
        for row in sorted(to_tuples(result.select("doc_id", "lang_pred", "score")))
    ]
    assert rows[:3] == [("und", 0.0)] * 3 and rows[3] == rows[4]
    assert (rows[3][0], rows[5][0]) == ("cc", "bb") and 0.6 < rows[5][1] < 0.9


def test_handles_single_language_and_empty_input(spark, network):
    documents = made_up.documents(spark, ["any text"])
    for rows, expected in [([], ("und", 0.0)), ([("kalo", "aa")], ("aa", 1.0))]:
        result = identify_languages(
            documents, fit_language_network(create_df(spark, SCHEMA, rows))
        )
        assert_same_rows(result.select("lang_pred", "score"), [expected])
    assert to_tuples(identify_languages(made_up.documents(spark, []), network)) == []


def test_training_sample_respects_limits_without_truncating_texts(spark):
    rng = random.Random(3)
    rows = [
        (made_up.prose(rng, 1000, language), language) for language in ["aa", "bb"] * 10
    ]
    for max_examples, max_bytes, allowed_sizes in [
        (20, 10**6, [20]),
        (6, 10**6, range(1, 7)),
        (20, 30_000, range(2, 6)),
    ]:
        texts = language_id._sample_training_data(
            create_df(spark, SCHEMA, rows), max_examples, max_bytes
        )["text"].to_pylist()
        assert len(texts) in allowed_sizes and sum(map(len, texts)) <= max_bytes
        assert {text.decode() for text in texts} <= {text for text, _ in rows}


def test_prediction_is_mean_of_windows_weighted_by_letter_count(network):
    def reference_predict(text: bytes) -> np.ndarray:
        padded = b" " + text.lower()
        stride = network.window - 4
        scores = np.zeros(len(network.languages))
        for start in range(0, len(padded), stride):
            window, pooled = (
                padded[start : start + network.window].ljust(network.window),
                [],
            )
            for kernel in network.filters:
                spans = (
                    window[offset : offset + len(kernel)]
                    for offset in range(len(window) - len(kernel) + 1)
                )
                pooled += [
                    *np.max(
                        [
                            sum(weights[byte] for weights, byte in zip(kernel, span))
                            for span in spans
                        ],
                        axis=0,
                    )
                ]
            exp_logits = np.exp(
                np.maximum(pooled, 0).astype(float) @ network.weights + network.bias
            )
            scores += (
                exp_logits
                / exp_logits.sum()
                * sum(
                    byte > 127 or chr(byte).isalpha() for byte in window[: stride + 1]
                )
            )
        return scores / (scores.sum() or 1)

    mixed_text = " ".join(text for text, _ in generate_examples(4, 12)).title().encode()
    texts = [mixed_text[:n] for n in (0, 1, 58, 59, 60, 61, 64, 119, 120, 900)] + [
        b"12 + 3"
    ]
    assert network.predict(texts) == pytest.approx(
        np.array(list(map(reference_predict, texts))), abs=1e-5
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = [
        rng.normal(size=shape) for shape in [(2, 256, 3), (3, 256, 3), (6, 4), 4]
    ]
    windows = rng.integers(256, size=(10, 5))
    labels = rng.integers(4, size=5)

    def loss(values: list[np.ndarray]) -> float:
        def conv_max_pool(kernel: np.ndarray, row: np.ndarray) -> np.ndarray:
            spans = np.lib.stride_tricks.sliding_window_view(row, len(kernel))
            return np.max(
                [kernel[np.arange(len(kernel)), span].sum(axis=0) for span in spans],
                axis=0,
                initial=0,
            )

        pooled = [
            np.concatenate([conv_max_pool(kernel, row) for kernel in values[:2]])
            for row in windows.T
        ]
        logits = pooled @ values[2] + values[3]
        return np.mean(
            np.log(np.exp(logits).sum(axis=1)) - logits[np.arange(5), labels]
        )

    steps = [1e-7 * rng.normal(size=values.shape) for values in parameters]
    expected_delta = sum(
        np.sum(grad * step)
        for grad, step in zip(
            language_id._compute_gradients(parameters, windows, labels), steps
        )
    )
    assert loss(list(map(np.add, parameters, steps))) - loss(
        parameters
    ) == pytest.approx(expected_delta, rel=1e-3)
