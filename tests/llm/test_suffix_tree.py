"""Test the suffix tree against a pure-Python reference implementation. All texts are synthetic."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from quillgauge.llm import suffix_tree
from quillgauge.llm.sieve import Sieve
from quillgauge.llm.suffix_tree import fit_suffix_tree, score_texts
from tests.helpers import assert_same_rows, create_df, to_tuples
from tests.llm import made_up

END = None


class ReferenceSuffixTree:
    def __init__(self, texts, max_depth: int, min_count: int, min_divergence: float):
        self.after = defaultdict(Counter)
        for symbols in map(self.symbols, texts):
            for i in range(1, len(symbols)):
                for depth in range(min(max_depth, i) + 1):
                    self.after[symbols[i - depth : i]][symbols[i]] += 1
        self.root = self.after[()]
        frequent = [
            context
            for context, counts in self.after.items()
            if counts.total() >= min_count
        ]
        selected = [
            context
            for context in frequent
            if context and self.divergence(context) >= min_divergence
        ]
        self.nodes = {
            context[start:] for context in selected for start in range(len(context))
        }

    @staticmethod
    def symbols(text) -> tuple:
        return (END, *made_up.split(text), END)

    def divergence(self, context: tuple) -> float:
        counts = self.after[context]
        parent_counts = self.after[context[1:]]
        bins = [(n, parent_counts[symbol]) for symbol, n in counts.items() if n > 1]
        remainder = counts.total() - sum(
            n for n, _ in bins
        ), parent_counts.total() - sum(m for _, m in bins)
        gain = sum(
            n * math.log(n / counts.total() * parent_counts.total() / m)
            for n, m in [*bins, remainder]
            if n
        )
        return (gain - len(bins)) / counts.total()

    def probability(self, history: tuple, symbol) -> float:
        prob = (self.root[symbol] + 1) / (self.root.total() + len(self.root) + 1)
        for counts in (
            self.after[history[-n:]]
            for n in range(1, len(history) + 1)
            if history[-n:] in self.nodes
        ):
            prob = (max(counts[symbol] - 1, 0) + len(counts) * prob) / counts.total()
        return prob

    def scores(self, text) -> tuple:
        symbols = self.symbols(text)
        positions = range(1, len(symbols))
        return (
            len(positions),
            sum(symbols[i] in self.root for i in positions),
            math.fsum(math.log10(self.probability((), symbols[i])) for i in positions),
            math.fsum(
                math.log10(self.probability(symbols[max(i - 9, 0) : i], symbols[i]))
                for i in positions
            ),
        )


def generate_phrases(rng: random.Random, n: int) -> str:
    """Generate random words mixed with phrases whose last word needs three words of context to predict."""
    choices = [
        "red in the sky",
        "salt in the sea",
        "The End",
        made_up.word(rng),
        made_up.word(rng),
    ]
    return " ".join(rng.choices(choices, k=n))


def test_scores_match_reference_and_beat_unigram_baseline_on_held_out_texts(spark):
    rng = random.Random(0)
    training = [
        *(generate_phrases(rng, rng.randrange(40)) for _ in range(150)),
        *made_up.EDGE_CASE_TEXTS,
    ] * 2
    held_out = [
        *(generate_phrases(rng, 30) for _ in range(20)),
        generate_phrases(rng, 3000),
    ]
    texts = [*held_out, *training, "never seen before"]
    tree = fit_suffix_tree(
        made_up.with_conflicting_columns(made_up.documents(spark, training), "count"),
        4,
        20,
        0.05,
    )
    reference = ReferenceSuffixTree(training, 4, 20, 0.05)
    assert ("salt", "in", "the") in reference.nodes and (
        "sky",
        "salt",
        "in",
        "the",
    ) not in reference.nodes
    assert (tree.n_tokens, tree.nodes.count()) == (
        reference.root.total(),
        len(reference.nodes) + 1,
    )
    outcomes = [*reference.root, "any unknown word"]
    assert sum(
        reference.probability(("salt", "in", "the"), symbol) for symbol in outcomes
    ) == pytest.approx(1)

    documents = made_up.with_conflicting_columns(
        made_up.documents(spark, texts), "score", "block"
    )
    scores = sorted(to_tuples(score_texts(documents, tree, block_bytes=30_000)))
    assert_same_rows(
        scores,
        [(n, *reference.scores(text)) for n, text in enumerate(texts)],
        tolerance=1e-9,
    )
    assert all(score > base_score for *_, base_score, score in scores[: len(held_out)])


def test_context_is_retained_by_count_regardless_of_corpus_size(spark):
    rare = ["red up in the sky", "salt up in the sea"]
    training = [*rare * 20, *["too seldom"] * 19, "tick tock " * 150_000]
    tree = fit_suffix_tree(made_up.documents(spark, training))
    reference = ReferenceSuffixTree(training, 4, 20, 0.05)
    assert ("salt", "up", "in", "the") in reference.nodes and (
        "too",
    ) not in reference.nodes
    texts = [*rare, "salt up in the sky", "too seldom"]
    expected = [(n, *reference.scores(text)) for n, text in enumerate(texts)]
    assert_same_rows(
        score_texts(made_up.documents(spark, texts), tree), expected, tolerance=1e-9
    )
    assert tree.nodes.count() == len(reference.nodes) + 1


def test_sieve_false_positives_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(Sieve, "of", lambda df, key: Sieve(~np.zeros(2**21, np.uint64)))
    rng = random.Random(1)
    texts = [generate_phrases(rng, rng.randrange(40)) for _ in range(120)]
    tree = fit_suffix_tree(made_up.documents(spark, texts[:100]))
    reference = ReferenceSuffixTree(texts[:100], 4, 20, 0.05)
    expected = [(n, *reference.scores(text)) for n, text in enumerate(texts)]
    assert_same_rows(
        score_texts(made_up.documents(spark, texts), tree), expected, tolerance=1e-9
    )
    assert tree.nodes.count() == len(reference.nodes) + 1


def test_limited_fan_out_preserves_scores_and_only_node_successor_counts_are_stored(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "_SYMBOLS_PER_BUCKET", 1200)
    rng = random.Random(2)
    texts = [generate_phrases(rng, rng.randrange(40)) for _ in range(100)]
    documents = made_up.documents(spark, texts)
    reference = ReferenceSuffixTree(texts, 2, 20, 0.05)
    tree = fit_suffix_tree(documents, max_depth=2, max_receivers=2)
    expected = [(n, *reference.scores(text)) for n, text in enumerate(texts)]
    assert_same_rows(
        score_texts(documents, tree, block_bytes=7000, max_receivers=2),
        expected,
        tolerance=1e-9,
    )
    assert tree.counts.count() == len(reference.root) + sum(
        n > 1 for node in reference.nodes for n in reference.after[node].values()
    )


def test_tree_fitted_on_empty_corpus_scores_every_row_zero(spark):
    empty_df = made_up.documents(spark, [])
    tree = fit_suffix_tree(empty_df)
    documents = create_df(
        spark, "doc_id long, text string", [(1, "a b"), (1, "a b"), (None, None)]
    )
    assert_same_rows(
        score_texts(documents, tree),
        [(1, 3, 0, 0.0, 0.0), (1, 3, 0, 0.0, 0.0), (None, 1, 0, 0.0, 0.0)],
    )
    assert to_tuples(score_texts(empty_df, tree)) == []


def test_text_longer_than_chunk_is_fully_counted_and_scored(spark):
    documents = made_up.documents(spark, ["tick tock " * 300_000])
    ((_, n_tokens, n_known, base_score, score),) = to_tuples(
        score_texts(documents, fit_suffix_tree(documents))
    )
    assert n_tokens == n_known == 600_001 and base_score < -180_000 and -20 < score < 0
