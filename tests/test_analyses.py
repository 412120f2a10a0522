"""Test the score, word and profile match analyses against pure-Python reference implementations."""

import math
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from itertools import pairwise, product
from statistics import correlation, fmean

import pytest

from quillgauge.operators import rescoring, sentiment
from quillgauge.sources.schemas import SCHEMAS
from tests import plain
from tests.helpers import assert_same_rows, create_df, to_tuples

LABELS = ("good", "bad", "neutral")


class Data:
    """Input tables loaded from a folder, plus the derived lookups shared by most analyses."""

    def __init__(self, folder: str):
        self.reviews = plain.table(folder, "reviews")
        self.books = plain.table(folder, "books")
        self.profiles = plain.table(folder, "author_profiles")
        self.profile_names = plain.profile_names(folder)
        self.lexicon = {
            row["word"]: row["polarity"] for row in plain.table(folder, "lexicon")
        }
        self.labelled, self.counts = plain.classify(
            self.books, self.reviews
        ), plain.title_counts(self.reviews)
        self.credits = [
            (plain.tidy(b["title"]), name)
            for b in self.books
            for name in plain.names(b["authors"])
        ]
        self.titles_of = group_by_key((name, title) for title, name in self.credits)
        title_reviews = (
            (plain.tidy(review["title"]), review)
            for review in self.reviews
            if plain.tidy(review["review_text"])
        )
        self.reviews_of = group_by_key(pair for pair in title_reviews if pair[0])
        self.words_of = {
            title: word_counts(reviews) for title, reviews in self.reviews_of.items()
        }
        rated = [
            profile
            for profile in self.profiles
            if 1 <= (profile["average_rating"] or 0) <= 5
        ]
        self.profile_of = {
            plain.tidy(profile["author_name"]): profile
            for profile in sorted(rated, key=merit)
        }
        self.rated_and_reviewed = [
            name
            for name, (_, n, _) in self.labelled.items()
            if n and name in self.profile_of
        ]

    def score(self, title: str) -> float:
        return float(plain.score(*self.counts[title][1:]))


load = cache(Data)


@pytest.fixture
def data(tables) -> Data:
    return load(tables)


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def word_counts(reviews) -> Counter:
    return Counter(
        token for review in reviews for token in plain.tokens(review["review_text"])
    )


def merit(profile: dict) -> tuple:
    n_ratings = profile["rating_count"]
    return (
        n_ratings is not None,
        n_ratings,
        profile["average_rating"],
        -profile["author_id"],
    )


def top_ten(values: dict) -> list[tuple]:
    return list(enumerate(sorted(values, key=lambda key: (-values[key], key))[:10], 1))


def percent(count: int, total: int, precision: str = "0.01") -> float:
    return float(
        (Decimal(100 * count) / (total or 1)).quantize(
            Decimal(precision), ROUND_HALF_UP
        )
    )


def expected_score(texts) -> float:
    return float(plain.score(*plain.hits(" ".join(texts))))


@pytest.mark.query("pooled_author_labels")
def test_pooled_labels(result, data):
    expected = []
    for name, titles in data.titles_of.items():
        pos, neg = (
            sum(data.counts[title][idx] for title in set(titles) & set(data.counts))
            for idx in (1, 2)
        )
        label = data.labelled[name][2]
        pooled = plain.label(pos - neg)
        expected.append(
            (
                name,
                label,
                pos,
                neg,
                float(plain.score(pos, neg)),
                pooled,
                pooled != label,
            )
        )
    assert_same_rows(result, expected)


def test_label_certainty_requires_enough_hits_and_clear_polarity(spark):
    counts = [
        ("one", 1, 0),
        ("three", 3, 0),
        ("four", 0, 4),
        ("clear", 70, 30),
        ("close", 55, 45),
        ("none", 0, 0),
    ]
    titles = sentiment.with_score(
        create_df(spark, "title string, pos bigint, neg bigint", counts)
    )
    books = create_df(
        spark,
        "title string, authors string",
        [(title, f"['{title}']") for title, *_ in counts] * 3,
    )
    actual = {
        row.author: row
        for row in rescoring.compute_label_confidence(books, titles).collect()
    }
    assert {name for name, row in actual.items() if row.is_certain} == {"four", "clear"}
    assert (actual["one"].expected_score, actual["one"].margin) == pytest.approx(
        (0.3333, 0.9240), abs=1e-4
    )
    assert (actual["clear"].expected_score, actual["clear"].margin) == pytest.approx(
        (0.3922, 0.1777), abs=1e-4
    )


@pytest.mark.query("author_label_history")
def test_label_history(result, data):
    dated = [
        review
        for group in data.reviews_of.values()
        for review in group
        if review["review_time"]
    ]
    expected, previous_labels = [], {}
    for year, reviews in sorted(
        group_by_key((review["review_time"].year, review) for review in dated).items()
    ):
        labelled = plain.classify(
            data.books,
            [review for review in dated if review["review_time"].year <= year],
        )
        reviewed_titles = {plain.tidy(review["title"]) for review in reviews}
        for name in {name for title, name in data.credits if title in reviewed_titles}:
            expected.append((name, year, *labelled[name], previous_labels.get(name)))
            previous_labels[name] = labelled[name][2]
    assert_same_rows(result, expected)


@pytest.mark.query("best_titles_per_category")
def test_rankings_per_category(result, data):
    totals = {
        title: pos + neg
        for title, (_, pos, neg) in data.counts.items()
        if pos + neg >= 50
    }
    pairs = (
        (name, plain.tidy(book["title"]))
        for book in data.books
        for name in plain.names(book["categories"])
    )
    expected = [
        (category, side, rank, title, totals[title], data.score(title))
        for category, titles in group_by_key(pairs).items()
        for side, sign in (("best", 1), ("worst", -1))
        for rank, title in top_ten(
            {title: sign * data.score(title) for title in titles if title in totals}
        )
    ]
    assert_same_rows(result, expected)


@pytest.mark.query("negation_title_scores")
def test_negation(result, data):
    expected = []
    for title, reviews in data.reviews_of.items():
        bigrams = (
            pair
            for review in reviews
            for pair in pairwise(plain.tokens(review["review_text"]))
        )
        negated_pos, negated_neg = plain.hits(
            " ".join(
                word for prev, word in bigrams if prev in ("not", "no", "never", "t")
            )
        )
        pos = data.counts[title][1] - negated_pos + negated_neg
        neg = data.counts[title][2] + negated_pos - negated_neg
        expected.append(
            (
                title,
                negated_pos + negated_neg,
                pos,
                neg,
                float(plain.score(pos, neg)),
                data.score(title),
            )
        )
    assert_same_rows(result, expected)


def test_scores_are_weighted_by_helpfulness(spark):
    rows = [
        ("A", "good", "8/8"),
        ("A", "bad bad", "0/8"),
        ("A", "bad", None),
        ("A", "fine", "9/2"),
    ]
    scores = rescoring.compute_helpfulness_weighted_scores(
        create_df(spark, "title string, review_text string, helpfulness string", rows)
    )
    assert_same_rows(scores, [("A", 4, 2, -0.5, (0.9 - 0.2 - 0.5) / (0.9 + 0.2 + 0.5))])


@pytest.mark.query("repeated_review_effect")
def test_duplicate_review_effect(result, data):
    expected = []
    for title, reviews in data.reviews_of.items():
        deduped = {
            (review["user_id"], plain.tidy(review["review_text"])) for review in reviews
        }
        if len(deduped) < len(reviews):
            expected.append(
                (
                    title,
                    len(reviews),
                    len(deduped),
                    data.score(title),
                    expected_score(text for _, text in deduped),
                )
            )
    assert_same_rows(result, expected)


@pytest.mark.query("sentiment_by_stars")
def test_sentiment_by_stars(result, data):
    rated = (
        (plain.number(review["review_score"]), plain.hits(review["review_text"]))
        for review in data.reviews
    )
    expected = []
    for stars, hits in group_by_key(
        (int(stars) if stars in range(1, 6) else 0, counts) for stars, counts in rated
    ).items():
        label_counts = Counter(
            plain.label(pos - neg) if pos + neg else None for pos, neg in hits
        )
        expected.append(
            (
                stars,
                len(hits),
                *(label_counts[label] for label in (*LABELS, None)),
                *map(sum, zip(*hits)),
            )
        )
    assert_same_rows(result, expected)


@pytest.mark.query("lexicon_word_contexts")
def test_word_contexts(result, data):
    neighbours = defaultdict(Counter)
    for left, right in (
        pair
        for review in data.reviews
        for pair in pairwise(plain.tokens(review["review_text"]))
    ):
        neighbours[left, "after"][right] += 1
        neighbours[right, "before"][left] += 1
    contexts = {
        key: counts for key, counts in neighbours.items() if key[0] in data.lexicon
    }
    expected = [
        (*key, rank, word, counts[word])
        for key, counts in contexts.items()
        for rank, word in top_ten(counts)
    ]
    assert_same_rows(result, expected)


@pytest.mark.query("keyword_vs_token_counts")
def test_substring_vs_token_counts(result, data):
    texts = [(review["review_text"] or "").lower() for review in data.reviews]
    counts = word_counts(data.reviews)
    doc_freq = Counter(token for text in texts for token in set(plain.tokens(text)))

    def get_top_containing_token(word: str) -> str | None:
        return dict(
            top_ten(
                {
                    token: n
                    for token, n in counts.items()
                    if word in token and word != token
                }
            )
        ).get(1)

    expected = [
        (
            word,
            sum(word in t for t in texts),
            doc_freq[word],
            get_top_containing_token(word),
        )
        for word in data.lexicon
    ]
    assert_same_rows(result, expected)


@pytest.mark.query("lexicon_word_leverage")
def test_word_leverage_matches_leave_one_out_relabelling(result, data):
    expected = []
    for word, polarity in data.lexicon.items():
        remaining_words = group_by_key(
            (p, w) for w, p in data.lexicon.items() if w != word
        )
        lexicons = remaining_words["positive"], remaining_words["negative"]
        scores = {
            t: plain.score(*(sum(n[w] for w in words) for words in lexicons))
            for t, n in data.words_of.items()
        }
        labels = {
            name: plain.label(sum(scores.get(t, 0) for t in titles))
            for name, titles in data.titles_of.items()
        }
        changed = [
            label for name, label in labels.items() if label != data.labelled[name][2]
        ]
        expected.append((word, polarity, len(changed), *map(changed.count, LABELS)))
    assert_same_rows(result, expected)


def test_polarity_ratio_has_two_decimal_places(spark):
    totals = sentiment._compute_polarity_totals(
        create_df(spark, "pos bigint, neg bigint", [(4_630_793, 0), (0, 734_908)])
    )
    assert to_tuples(totals) == [(4_630_793, 734_908, "positive", 6.3)]


@pytest.mark.query("title_keywords")
def test_title_keywords(result, data):
    doc_freq = Counter(word for counts in data.words_of.values() for word in counts)
    n_titles = sum(map(bool, data.words_of.values()))
    expected = []
    for title, counts in data.words_of.items():
        tf_idf = {
            word: round(n * math.log(n_titles / doc_freq[word]), 9)
            for word, n in counts.items()
        }
        expected += [
            (title, rank, w, counts[w], doc_freq[w], tf_idf[w])
            for rank, w in top_ten(tf_idf)
        ]
    assert_same_rows(result, expected)


@pytest.mark.query("class_distinctive_words")
def test_distinctive_words(result, data):
    overall, expected = word_counts(data.reviews), []
    for label in LABELS:
        titles = {
            title for title, name in data.credits if data.labelled[name][2] == label
        } & set(data.words_of)
        counts = word_counts(
            review for title in titles for review in data.reviews_of[title]
        )
        doc_freq = Counter(word for title in titles for word in data.words_of[title])
        eligible = [
            word
            for word, n in counts.items()
            if n >= 50 and doc_freq[word] >= 10 and word not in data.lexicon
        ]
        lifts = {
            word: round(
                counts[word] / counts.total() / (overall[word] / overall.total()), 9
            )
            for word in eligible
        }
        expected += [
            (label, rank, word, counts[word], lifts[word])
            for rank, word in top_ten(lifts)
        ]
    assert_same_rows(result, expected)


@pytest.mark.query("first_n_top_words")
def test_top_words_in_first_n_rows(result, data):
    expected = []
    for limit in (1000, 100_000, 1_000_000):
        head = sorted(data.reviews, key=lambda review: review["row_id"])[:limit]
        counts = Counter(
            word
            for review in head
            for word in re.findall(r"\w+", (review["review_text"] or "").lower())
        )
        expected += [
            (limit, rank, word, counts[word], len(head))
            for rank, word in top_ten(counts)
        ]
    assert_same_rows(result, expected)


@pytest.mark.query("input_audit")
def test_input_audit(result, tables):
    expected = []
    for table in ("reviews", "books", "author_profiles"):
        rows = plain.table(tables, table)
        for column in re.findall(r"(\w+) string", SCHEMAS[table]):
            values = [row[column] for row in rows if row[column] is not None]
            blank = sum(not plain.tidy(value) for value in values)
            dirty = sum(plain.tidy(value) not in (None, value) for value in values)
            multiline = sum("\n" in value or "\r" in value for value in values)
            max_length = max(map(len, values), default=0)
            expected.append(
                (
                    table,
                    column,
                    len(rows),
                    len(rows) - len(values),
                    blank,
                    dirty,
                    multiline,
                    max_length,
                )
            )
    assert_same_rows(result, expected)


@pytest.mark.query("title_join_coverage")
def test_title_join_coverage(result, data):
    books = group_by_key(
        (plain.tidy(book["title"]), len(plain.names(book["authors"])))
        for book in data.books
    )
    expected = []
    for title in {*books, *(plain.tidy(review["title"]) for review in data.reviews)} - {
        None
    }:
        rows = books.get(title, [])
        n_reviews = len(data.reviews_of.get(title, []))
        checks = {
            "no_book": not rows,
            "no_reviews": not n_reviews,
            "no_authors": not sum(rows),
            "linked": True,
        }
        case_variant = (
            None
            if rows
            else min(
                (t for t in books if t and t.lower() == title.lower()), default=None
            )
        )
        expected.append(
            (
                title,
                n_reviews,
                len(rows),
                sum(rows),
                next(filter(checks.get, checks)),
                case_variant,
            )
        )
    assert_same_rows(result, expected)


@pytest.mark.query("name_spellings")
def test_name_spellings(result, data):
    credit_counts = Counter(name for _, name in data.credits)
    profile_counts = Counter(
        filter(None, (plain.tidy(profile["author_name"]) for profile in data.profiles))
    )
    counts = credit_counts + profile_counts
    expected = [
        (
            key,
            names,
            max(names, key=counts.get),
            sum(credit_counts[n] for n in names),
            sum(profile_counts[n] for n in names),
        )
        for key, names in group_by_key(
            (name.lower(), name) for name in sorted(counts)
        ).items()
        if len(names) > 1
    ]
    assert_same_rows(result, expected)


@pytest.mark.query("reputation_by_profile_rating")
def test_rating_bands(result, data):
    ratings = {
        name: profile["average_rating"] for name, profile in data.profile_of.items()
    }
    names = data.profile_names & set(data.labelled)
    matched = ((ratings.get(name, 0) // 0.5 / 2, data.labelled[name]) for name in names)
    expected = []
    for band, authors in group_by_key(matched).items():
        scores = [score for score, n_books, _ in authors if n_books]
        labels = [label for *_, label in authors]
        expected.append(
            (
                band,
                len(authors),
                *map(labels.count, LABELS),
                fmean(scores) if scores else None,
            )
        )
    assert_same_rows(result, expected)


@pytest.mark.query("rating_sentiment_correlation")
def test_rating_correlation(result, data):
    scores = [data.labelled[name][0] for name in data.rated_and_reviewed]
    ratings = [
        data.profile_of[name]["average_rating"] for name in data.rated_and_reviewed
    ]
    has_variance = len(set(scores)) > 1 and len(set(ratings)) > 1
    coeffs = (
        correlation(scores, ratings, method=method) if has_variance else None
        for method in ("linear", "ranked")
    )
    assert_same_rows(result, [(len(scores), *coeffs)])


@pytest.mark.query("author_scorecards")
def test_scorecards(result, data):
    scores = {name: data.labelled[name][0] for name in data.rated_and_reviewed}
    ratings = {name: data.profile_of[name]["average_rating"] for name in scores}
    expected = []
    for name in scores:
        pct_ranks = [
            fmean((v < metric[name]) + (v == metric[name]) / 2 for v in metric.values())
            for metric in (ratings, scores)
        ]
        titles = sorted(set(data.titles_of[name]) & set(data.counts))
        author_fields = (
            name,
            data.profile_of[name]["author_id"],
            data.labelled[name][2],
            scores[name],
            ratings[name],
        )
        best_and_worst = max(titles, key=data.score), min(titles, key=data.score)
        expected.append(
            (*author_fields, *pct_ranks, pct_ranks[0] - pct_ranks[1], *best_and_worst)
        )
    assert_same_rows(result, expected)


@pytest.mark.query("reputation_by_category")
def test_report_by_category(result, data):
    members = {
        pair
        for b in data.books
        for pair in product(plain.names(b["categories"]), plain.names(b["authors"]))
    }
    matches = group_by_key(
        ((category, data.labelled[name][2]), name in data.profile_names)
        for category, name in members
    )
    assert_same_rows(
        result,
        [
            (*key, len(flags), sum(flags), percent(sum(flags), len(flags)))
            for key, flags in matches.items()
        ],
    )


@pytest.mark.query("reputation_by_list_rule")
def test_report_by_list_rule(result, data):
    def parse_by_quote_toggle(cell: str) -> list[str]:
        inner = (
            cell[cell.index("[") + 1 : cell.rindex("]")]
            if set("[]") <= set(cell)
            else ""
        )
        offsets = [
            i
            for i, char in enumerate(inner)
            if char == "," and inner[:i].count("'") % 2 == 0
        ]
        return [
            re.sub("['\"]", "", inner[a + 1 : b]).strip(" ")
            for a, b in pairwise([-1, *offsets, len(inner)])
        ]

    def parse_by_split(cell: str) -> list[str]:
        return [part.strip("' ") for part in cell.strip("[]'").split("','")]

    expected = []
    for rule, parse in {
        "literal": plain.names,
        "toggle": parse_by_quote_toggle,
        "split": parse_by_split,
    }.items():
        labelled = plain.classify(
            data.books,
            data.reviews,
            lambda cell: filter(None, parse(plain.repaired(cell) or "")),
        )
        expected += [
            (rule, *row[:4])
            for row in plain.match_summary(labelled, data.profile_names)
        ]
    assert_same_rows(result, expected)


@pytest.mark.query("reputation_significance")
def test_significance(result, data):
    *rows, (_, n_all, all_matched, *_) = plain.match_summary(
        data.labelled, data.profile_names
    )
    expected = []
    for label, n, matched, *_ in rows:
        n_other, z = n_all - n, None
        rate = matched / n if n else None
        other_rate = (all_matched - matched) / n_other if n_other else None
        if n and n_other and 0 < all_matched < n_all:
            z = (rate - other_rate) / math.sqrt(
                all_matched * (n_all - all_matched) / (n_all * n * n_other)
            )
        expected.append((label, n, matched, rate, other_rate, z, abs(z or 0) > 1.96))
    assert_same_rows(result, expected)


@pytest.mark.query("matched_class_share")
def test_class_share(result, data):
    *rows, total_row = plain.match_summary(data.labelled, data.profile_names)
    assert_same_rows(
        result, [(row[0], row[2], percent(row[2], total_row[2], "0.1")) for row in rows]
    )
