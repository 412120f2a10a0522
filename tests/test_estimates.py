"""Test that estimates stay within their error bounds, even when the input exceeds sketch capacity."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr, format_string, when

from quillgauge.operators import estimates, words
from tests import plain
from tests.helpers import assert_same_rows, to_tuples


def is_within_tolerance(estimate: int, exact: int, rel_tol: float) -> bool:
    return abs(estimate - exact) <= max(rel_tol * exact, 2) if exact else estimate == 0


def assert_frequency_estimates(rows: list[tuple], counts: dict[str, int]) -> None:
    total = sum(counts.values())
    assert {word for word, n in counts.items() if n >= total / 1000} <= {
        word for word, *_ in rows
    }
    for word, estimate, n_tokens in rows:
        assert n_tokens == total and counts[word] >= total / 2000
        assert abs(estimate - counts[word]) <= math.ceil(total / 5000)


@pytest.mark.query("approx_frequent_words")
def test_frequent_words(result, tables):
    reviews = plain.table(tables, "reviews")
    counts = Counter(
        token for review in reviews for token in plain.tokens(review["review_text"])
    )
    assert_frequency_estimates(to_tuples(result), counts)


def test_frequent_words_when_rare_words_exceed_sketch_capacity(spark):
    reviews = spark.range(200_000).selectExpr(
        "concat('rare', id, ' w', int(pow(id % 1009, 0.7))) AS review_text"
    )
    assert_frequency_estimates(
        to_tuples(estimates.estimate_frequent_words(reviews)),
        dict(to_tuples(words.word_counts(reviews))),
    )


@pytest.mark.query("approx_vocabulary_growth")
def test_vocabulary_growth(result, tables):
    by_year = defaultdict(list)
    for review in plain.table(tables, "reviews"):
        if review["review_time"]:
            by_year[review["review_time"].year] += plain.tokens(review["review_text"])
    assert_same_rows(
        result.select([0, 1]), [(year, len(tokens)) for year, tokens in by_year.items()]
    )
    vocabulary = set()
    for year, _, n_words, n_cumulative_words in sorted(to_tuples(result)):
        vocabulary |= set(by_year[year])
        assert is_within_tolerance(
            n_words, len(set(by_year[year])), 0.05
        ) and is_within_tolerance(n_cumulative_words, len(vocabulary), 0.05)


@pytest.mark.query("approx_author_readers")
def test_author_readers(result, tables):
    titles = defaultdict(set)
    readers = defaultdict(list)
    for book in plain.table(tables, "books"):
        for name in plain.names(book["authors"]):
            titles[name] |= {plain.tidy(book["title"])} - {None}
    for review in plain.table(tables, "reviews"):
        if plain.tidy(review["review_text"]):
            readers[plain.tidy(review["title"])].append(review["user_id"])
    assert sorted(result["author"].to_pylist()) == sorted(titles)
    for author, n_reviews, n_readers in to_tuples(result):
        reader_ids = [reader for title in titles[author] for reader in readers[title]]
        assert n_reviews == len(reader_ids) and is_within_tolerance(
            n_readers, len(set(reader_ids) - {None}), 0.05
        )


def assert_overlap_estimates(
    rows: list[tuple], authors: set[str], profiles: set[str]
) -> None:
    assert [row[0] for row in rows] == ["exact", "lower"]
    for (_, n_authors, n_profiles, n_union, n_common), key in zip(
        rows, (str, str.lower)
    ):
        left = set(map(key, authors))
        right = set(map(key, profiles))
        assert is_within_tolerance(n_authors, len(left), 0.03) and is_within_tolerance(
            n_profiles, len(right), 0.03
        )
        assert is_within_tolerance(n_union, len(left | right), 0.03)
        assert abs(n_common - len(left & right)) <= max(0.03 * len(left | right), 2)
        assert 0 <= n_common <= min(n_authors, n_profiles)


@pytest.mark.query("approx_name_overlap")
def test_name_overlap(result, tables):
    assert_overlap_estimates(
        to_tuples(result), plain.authors(tables), plain.profile_names(tables)
    )


def test_name_overlap_when_names_exceed_sketch_capacity(spark):
    books = spark.range(150_000).select(
        format_string("['Name %d']", "id").alias("authors")
    )
    profiles = spark.range(100_000, 300_000).select(
        format_string("Name %d", "id").alias("author_name")
    )
    author_names, profile_names = (
        {f"Name {n}" for n in ids} for ids in (range(150_000), range(100_000, 300_000))
    )
    assert_overlap_estimates(
        to_tuples(estimates.estimate_name_overlap(books, profiles)),
        author_names,
        profile_names,
    )


@pytest.mark.query("approx_sentiment_quantiles")
def test_quantiles(result, tables):
    reviews = plain.table(tables, "reviews")
    titles = plain.title_counts(reviews).values()
    measures = {
        "review_tokens": sorted(
            len(plain.tokens(review["review_text"])) for review in reviews
        ),
        "title_hits": sorted(pos + neg for _, pos, neg in titles),
        "title_score": sorted(
            float(plain.score(pos, neg)) for _, pos, neg in titles if pos + neg
        ),
    }
    sizes = {name: len(values) for name, values in measures.items() if values}
    expected = [
        (name, percentile, n)
        for name, n in sizes.items()
        for percentile in estimates.PERCENTILES
    ]
    assert_same_rows(result.select([0, 1, 2]), expected)
    for name, percentile, n, estimate in to_tuples(result):
        ranks = range(
            bisect_left(measures[name], estimate) + 1,
            bisect_right(measures[name], estimate) + 1,
        )
        assert any(abs(rank - n * percentile / 100) <= n / 1000 + 1 for rank in ranks)


@pytest.mark.query("sampled_title_scores")
def test_sampled_scores(result, tables):
    titles = plain.title_counts(plain.table(tables, "reviews"))
    assert_same_rows(
        result.select([0, 1, 2]),
        [(title, n, min(n, 200)) for title, (n, *_) in titles.items()],
    )
    for title, n_reviews, _, estimate in to_tuples(result):
        assert abs(estimate - plain.score(*titles[title][1:])) <= (
            0.25 if n_reviews > 200 else 1e-15
        )


def test_samples_are_unbiased_and_depend_on_seed_but_not_on_row_order(spark):
    text = when(col("id") < 10_000, "good").otherwise("bad")
    reviews = spark.range(20_000).withColumns(
        {"review_text": text, "title": expr("string(id % 10)")}
    )
    reviews = reviews.withColumnRenamed("id", "row_id")
    sample = sorted(to_tuples(estimates.sampled_title_scores(reviews)))
    assert {row[1:3] for row in sample} == {(2000, 200)}
    assert abs(sum(row[3] for row in sample) / 10) < 0.08
    assert (
        sorted(to_tuples(estimates.sampled_title_scores(reviews.repartition(7))))
        == sample
    )
    assert sorted(to_tuples(estimates.sampled_title_scores(reviews, seed=1))) != sample
