"""Test that a DataFrame-backed lexicon produces the same results as a compiled one, regardless of size."""

import random

import pytest

from quillgauge import Lexicon
from quillgauge.functions.lexicon import LexiconTable
from quillgauge.operators import authors, lexicon_checks, rescoring, sentiment
from quillgauge.sources.tables import Tables
from quillgauge.streaming import totals
from quillgauge.streaming.feeds import read_table_stream
from tests import plain
from tests.helpers import assert_same_rows, create_df

OPERATORS = [
    sentiment.review_sentiment,
    sentiment.title_scores,
    sentiment.lexicon_counts,
    sentiment.polarity_totals,
    sentiment.sentiment_report,
    rescoring.negation_scores,
    lexicon_checks.word_contexts,
    lexicon_checks.substring_vs_token_counts,
]


@pytest.fixture
def data(spark, folders) -> Tables:
    return Tables(spark, folders["awkward"])


@pytest.mark.parametrize("operator", OPERATORS)
def test_lexicon_table_matches_compiled_for_review_operators(data, operator):
    assert_same_rows(
        operator(data.reviews, LexiconTable(data.read("lexicon"))),
        operator(data.reviews, data.lexicon),
    )


@pytest.mark.parametrize(
    "operator",
    [authors.classify_authors, lexicon_checks.word_leverage, rescoring.label_history],
)
def test_lexicon_table_matches_compiled_for_book_and_review_operators(data, operator):
    actual = operator(data.books, data.reviews, LexiconTable(data.read("lexicon")))
    assert_same_rows(actual, operator(data.books, data.reviews, data.lexicon))


@pytest.mark.parametrize("job", [totals.title_score_job, totals.monthly_sentiment_job])
def test_lexicon_table_matches_compiled_for_streaming_jobs(spark, data, tmp_path, job):
    stream = read_table_stream(spark, data.path("reviews"), "reviews")
    actual = job(
        stream, str(tmp_path / "joined"), LexiconTable(data.read("lexicon"))
    ).catch_up()
    assert_same_rows(
        actual, job(stream, str(tmp_path / "compiled"), data.lexicon).catch_up()
    )


def test_fifty_thousand_word_lexicon_scores_correctly(spark):
    words = [f"w{n}" for n in range(50_000)]
    rng = random.Random(0)
    reference_lexicon = Lexicon(tuple(words[::2]), tuple(words[1::2]))
    texts = [
        None,
        *(" ".join(f"W{rng.randrange(70_000)}," for _ in range(n)) for n in range(30)),
    ] * 2
    lexicon = Lexicon.from_table(
        create_df(spark, "word string, polarity string", reference_lexicon.entries)
    )
    assert isinstance(lexicon, LexiconTable)
    scored = sentiment.with_hits(create_df(spark, "review_text string", texts), lexicon)
    assert_same_rows(
        scored, [(text, *plain.hits(text, reference_lexicon)) for text in texts]
    )
