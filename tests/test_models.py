"""Tests for the ML models: output structure on arbitrary input, and quality against known ground truth.

The reviews, books and biographies built by these tests are synthetic.
"""

import random

import numpy as np
import pytest

from quillgauge import Lexicon
from quillgauge.jobs import learning
from quillgauge.models import categories, identities, neighbours
from tests import plain
from tests.helpers import assert_same_rows, create_df

BOOKS_SCHEMA = "row_id bigint, title string, description string, authors string, categories string, published_date string"
PROFILES_SCHEMA = "author_id bigint, author_name string, about string, born string, rating_count bigint"


def reviews_with_text(folder: str) -> list[dict]:
    return [
        review
        for review in plain.table(folder, "reviews")
        if plain.tidy(review["review_text"])
    ]


def stars(review: dict) -> float | None:
    rating = plain.number(review["review_score"])
    return rating if rating is not None and 1 <= rating <= 5 else None


def test_polarity_probability_is_half_when_training_set_has_one_class(spark, tmp_path):
    reviews_df = create_df(
        spark,
        "row_id bigint, review_score string, year int",
        [(1, "5", 2020), (2, "1", 2021)],
    ).selectExpr(
        "*",
        "'some text' AS review_text",
        "make_timestamp(year, 6, 1, 0, 0, 0) AS loaded_at",
    )
    outcome = learning.train_review_polarity_model(reviews_df, str(tmp_path))
    assert_same_rows(outcome.table, [(1, True, False, 0.5), (2, False, True, 0.5)])
    assert outcome.report == {"n_held_out": 1, "area_under_roc": None}


@pytest.mark.parametrize(("score", "predicted"), [("4", 4.0), ("five", None)])
def test_author_rating_model_handles_one_or_no_valid_ratings(
    spark, tmp_path, score, predicted
):
    books_df = create_df(spark, "title string, authors string", [("Alpha", "['Ann']")])
    schema = "row_id bigint, title string, review_score string, review_text string"
    reviews_df = create_df(spark, schema, [(1, "Alpha", score, "ok")])
    assert (
        learning.train_author_rating_model(books_df, reviews_df, str(tmp_path))
        .table.first()
        .predicted_stars
        == predicted
    )


def test_holdout_is_about_20_percent_with_one_skewed_title(spark, tmp_path):
    books_df = spark.range(3000).selectExpr(
        "id AS row_id",
        "if(id % 3 = 0, 'Hot', string(id)) AS title",
        "concat('about topic', id % 7) AS description",
        "concat('[', id % 7, ']') AS categories",
    )
    report = learning.train_book_category_model(books_df, str(tmp_path)).report
    assert 0.17 < report["n_held_out"] / 3000 < 0.23 and report["accuracy"] == 1


@pytest.mark.parametrize(
    "title", ["id % 20", "id % 5", "if(id < 100, id, 100 + id % 9)"]
)
def test_holdout_is_about_20_percent_with_large_title_groups(spark, title):
    books_df = spark.range(3000).selectExpr(
        "id row_id", f"string({title}) title", "'a' description", "'[b]' categories"
    )
    assert (
        0.15
        <= categories.build_category_examples(books_df).where("held_out").count() / 3000
        <= 0.25
    )


def test_neighbours_are_synonyms_not_antonyms(spark):
    rng = random.Random(0)
    adjectives_by_score = {"5": ["good", "splendid"], "1": ["bad", "dreary"]}
    rows = [
        (
            score,
            f"my {rng.choice(['aunt', 'son'])} says the plot is {rng.choice(words)} from start to end",
        )
        for score, words in list(adjectives_by_score.items()) * 100
    ]
    reviews_df = create_df(spark, "review_score string, review_text string", rows)
    neighbours_df = neighbours.find_lexicon_neighbours(
        reviews_df, Lexicon(("good",), ("bad",)), k=1
    )
    assert_same_rows(
        neighbours_df.select("word", "neighbour"),
        [("good", "splendid"), ("bad", "dreary")],
    )


def test_links_spelling_variants_and_disambiguates_same_name_authors(spark):
    profile_rows = [
        (1, "Zoë Ménard", None, None),
        (2, "Ann Lee", "She studies <b>glaciers</b>.", None),
        (3, "Ann Lee", "She bakes sourdough.", None),
        (4, "Bartholomew Quill", None, None),
        (5, "Tom Young", None, "2001-02-03"),
    ]
    book_rows = [
        (10, "Rivers", None, "['ZOE MENARD']", None, None),
        (11, "Ice", "All about glaciers.", "['Ann Lee', 'Cy King']", None, None),
        (12, "Untold", None, "['Cy King', 'Ann Lee']", None, None),
        (13, "Bread", "All about sourdough.", "['Ann Lee']", "['Cooking']", None),
        (14, "Soup", None, "['Ann Lee']", "['Cooking']", None),
        (15, "Verses", None, "['Ann Lee', 'Bartholomew Quil']", None, None),
        (16, "Memoirs", None, "['Tom Young']", None, "1950"),
    ]
    books_df = create_df(spark, BOOKS_SCHEMA, book_rows)
    profiles_df = create_df(spark, PROFILES_SCHEMA, profile_rows)
    assert_same_rows(
        identities.link_identities(books_df, profiles_df)
        .where("source = 'books'")
        .drop("source"),
        [
            (10, "ZOE MENARD", "profile:1", "spelling"),
            (11, "Ann Lee", "profile:2", "biography"),
            (11, "Cy King", "name:cyking", "unlinked"),
            (12, "Ann Lee", "profile:2", "biography"),
            (12, "Cy King", "name:cyking", "unlinked"),
            (13, "Ann Lee", "profile:3", "biography"),
            (14, "Ann Lee", "profile:3", "biography"),
            (15, "Ann Lee", "name:annlee", "unlinked"),
            (15, "Bartholomew Quil", "profile:4", "typo"),
            (16, "Tom Young", "name:tomyoung", "unlinked"),
        ],
    )


@pytest.mark.parametrize("step", [1, -1])
def test_shared_coauthor_links_books_regardless_of_author_order(spark, step):
    profile_rows = [
        (1, "Ann Lee", "She studies glaciers."),
        (2, "Ann Lee", "She bakes sourdough."),
    ]
    author_lists = [
        ["Ann Lee", "Bo", "Di", "Cy"],
        ["Ann Lee", "Ed", "Cy", "Flo"],
        ["Ann Lee", "Gus"],
    ]
    book_rows = [
        (n, f"Book {n}", "" if n else "All about glaciers.", repr(names[::step]))
        for n, names in enumerate(author_lists)
    ]
    linked_df = identities.link_identities(
        create_df(spark, BOOKS_SCHEMA, book_rows),
        create_df(spark, PROFILES_SCHEMA, profile_rows),
    )
    actual_df = linked_df.where("source = 'books' AND name = 'Ann Lee'").select(
        "record_id", "person_id"
    )
    assert_same_rows(
        actual_df, [(0, "profile:1"), (1, "profile:1"), (2, "name:annlee")]
    )
