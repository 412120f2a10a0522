"""Test scores, labels and reports on a synthetic catalogue small enough to verify by hand."""

import pytest

from quillgauge.operators import authors, matching, reputation, sentiment
from quillgauge.operators.relational import MissingColumnsError
from tests.helpers import assert_same_rows, create_df, to_tuples

BOOKS_SCHEMA = "row_id bigint, title string, authors string"
REVIEWS = "title string, review_text string"


@pytest.fixture
def books(spark):
    authors_by_title = {
        "Alpha": "['Ann Lee', 'Bo Chan']",
        "Beta": "['Ann Lee']",
        "Gamma, Vol. 1": "['Cy King, Jr.']",
        "Delta": """["Di O'Neil", 'Bo Chan']""",
        "Epsilon": "['Ann Lee']",
        "Zeta": "['Ed Poe']",
        "Eta": "[]",
        None: "['Flo Ray']",
    }
    return create_df(
        spark,
        BOOKS_SCHEMA,
        [(n, *book) for n, book in enumerate(authors_by_title.items())],
    )


@pytest.fixture
def reviews(spark):
    texts_by_title = {
        "Alpha": ["Good, GOOD and great!", "...not bad"],
        " Beta": ["I loved it", None],
        "Gamma,\nVol. 1": ["good but boring"],
        "Delta": ['An "awful" waste'],
        "Epsilon": ["Sinbad at the café"],
        "Zeta": ["\xa0"],
        "Orphan": ["the worst"],
        None: ["the best"],
    }
    return create_df(
        spark,
        REVIEWS,
        [(title, text) for title, texts in texts_by_title.items() for text in texts],
    )


@pytest.fixture
def profiles(spark):
    names = [
        "Ann Lee",
        "Ann  Lee",
        "bo chan",
        "Cy King, Jr.",
        "Di O'Neil",
        "Gus Orr",
        None,
    ]
    return create_df(spark, "author_name string", names)


def test_author_score_is_unweighted_mean_of_title_scores(books, reviews):
    assert_same_rows(
        authors.classify_authors(books, reviews),
        [
            ("Ann Lee", 0.5, 3, "good"),
            ("Bo Chan", -0.25, 2, "bad"),
            ("Cy King, Jr.", 0.0, 1, "neutral"),
            ("Di O'Neil", -1.0, 1, "bad"),
            ("Ed Poe", 0.0, 0, "neutral"),
            ("Flo Ray", 0.0, 0, "neutral"),
        ],
    )


def test_skip_hitless_excludes_titles_without_hits(books, reviews):
    assert ("Ann Lee", 0.75, 2, "good") in to_tuples(
        authors.classify_authors(books, reviews, skip_hitless=True)
    )


def test_toggle_rule_merges_names_after_apostrophe(books, reviews):
    labelled = to_tuples(authors.classify_authors(books, reviews, list_rule="toggle"))
    assert {("Di ONeil, Bo Chan", -1.0, 1, "bad"), ("Bo Chan", 0.5, 1, "good")} <= set(
        labelled
    )


def test_latest_only_scores_latest_valid_row_per_title(spark, reviews):
    books = create_df(
        spark,
        BOOKS_SCHEMA,
        [
            (1, "Beta", "['A']"),
            (2, "Beta ", "['B', 'B']"),
            (3, "Beta", "[]"),
            (4, "Beta", "C"),
        ],
    )
    labelled = authors.classify_authors(books, reviews, latest_only=True)
    assert_same_rows(labelled, [("A", 0.0, 0, "neutral"), ("B", 1.0, 2, "good")])


def test_scores_that_cancel_out_are_neutral(spark):
    titles = create_df(
        spark, "title string, score double", [("a", -0.1), ("b", -0.2), ("c", 0.3)]
    )
    title_authors = titles.selectExpr("title", "'Ann' AS author")
    assert to_tuples(
        authors.with_label(authors.compute_author_scores(title_authors, titles))
    ) == [("Ann", 0.0, 3, "neutral")]


def test_author_reputation_report(books, reviews, profiles):
    assert to_tuples(
        matching.build_author_reputation_report(books, reviews, profiles)
    ) == [
        ("good", 1, 1, 100.0, 5),
        ("bad", 2, 1, 50.0, 5),
        ("neutral", 3, 1, 33.33, 5),
        ("all", 6, 3, 50.0, 5),
    ]


def test_match_summary_rounds_half_up_and_keeps_empty_labels(spark):
    labelled = spark.range(800).selectExpr("string(id) AS author", "'good' AS label")
    summary = to_tuples(
        matching.match_summary(labelled, create_df(spark, "author_name string", ["0"]))
    )
    assert summary[:2] == [("good", 800, 1, 0.13, 1), ("bad", 0, 0, 0.0, 1)]


def test_error_message_lists_missing_columns(books, reviews):
    message = "The book table has no column 'authors'; its columns are: row_id, title"
    with pytest.raises(MissingColumnsError, match=message):
        authors.classify_authors(books.drop("authors"), reviews)


def test_ranking_requires_fifty_hits_and_truncates_long_titles(spark):
    hits = {"x" * 57: (45, 35), "x" * 58: (35, 45), "even": (25, 25), "few": (49, 0)}
    texts = {title: "good " * pos + "bad " * neg for title, (pos, neg) in hits.items()}
    ranking = sentiment.title_rankings(
        sentiment.title_scores(create_df(spark, REVIEWS, texts.items()))
    )
    best = [("x" * 57, "+0.13"), ("even", "+0.00"), ("x" * 57 + "...", "-0.13")]
    assert (
        to_tuples(ranking.orderBy("side", "place").select("short_title", "score_text"))
        == best + best[::-1]
    )


def test_correlation_with_a_constant_is_null(books, reviews, profiles):
    rated = profiles.selectExpr("*", "4.1D AS average_rating", "1L AS rating_count")
    assert to_tuples(
        reputation.compute_rating_correlation(
            authors.classify_authors(books, reviews), rated
        )
    ) == [(3, None, None)]
