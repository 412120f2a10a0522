"""Tests for whitespace, number parsing, HTML stripping, tokenization and the lexicon. Malformed inputs are synthetic."""

import random
import re
from functools import partial

import pytest

from quillgauge import DEFAULT_LEXICON, Lexicon
from quillgauge.functions import text
from quillgauge.functions.lexicon import MAX_WORDS
from quillgauge.functions.tokens import tokenize
from quillgauge.operators.sentiment import with_hits
from tests import plain
from tests.helpers import evaluate, create_df, to_tuples


def random_texts(fragments: list[str], n: int = 400) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(n)]


def test_whitespace_normalization_matches_python(spark):
    values = [
        None,
        *random_texts(
            [
                *text.WHITE_SPACE,
                *" " * 10,
                *"ab" * 10,
                "é",
                "\u200b",
                "\ufeff",
                "\x00",
                "📚",
            ]
        ),
    ]
    assert evaluate(spark, text.tidy, values) == list(map(plain.tidy, values))
    assert evaluate(spark, text.strip, values) == [
        value and value.strip() for value in values
    ]
    assert evaluate(spark, text.has_text, values[1:]) == [
        bool(value.strip()) for value in values[1:]
    ]


def test_number_parsing_accepts_only_decimal_notation(spark):
    values = [
        "4.0",
        " 4.\xa0",
        ".5",
        "1e1",
        "-1",
        "five",
        "4d",
        "4,0",
        "NaN",
        "inf",
        "٣",
        "1 0",
        ".",
        "",
        None,
    ]
    assert evaluate(spark, text.to_number, values) == [
        4.0,
        4.0,
        0.5,
        10.0,
        -1.0,
        *[None] * 10,
    ]
    values = random_texts(list("0123456789+-.e "))
    assert evaluate(spark, text.to_number, values) == list(map(plain.number, values))


def test_integer_parsing_accepts_only_64_bit_integers(spark):
    values = ["+7", "007", str(-(2**63)), str(2**63), "7.0", "1e1"]
    assert evaluate(spark, text.to_whole_number, values) == [
        7,
        7,
        -(2**63),
        None,
        None,
        None,
    ]


def test_html_stripping_replaces_only_lowercase_br_tags_with_spaces(spark):
    values = ["a <br/> <i>b</i><BR>c", "x<br />y", "1 < 2", "a<b<c>d>e", "&amp;"]
    assert evaluate(spark, text.without_html, values) == [
        "a   bc",
        "x y",
        "1 < 2",
        "ad>e",
        "&amp;",
    ]


def test_keyword_match_is_literal_and_case_insensitive(spark):
    values = ["Sinbad", "A.B%", "axb%", None]
    assert evaluate(spark, partial(text.contains_keyword, keyword="BAD"), values) == [
        True,
        False,
        False,
        None,
    ]
    assert evaluate(spark, partial(text.contains_keyword, keyword="a.b%"), values) == [
        False,
        True,
        False,
        None,
    ]


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        ("ascii", plain.tokens),
        ("unicode", lambda value: re.findall(r"\w+", value.lower())),
        (
            "alpha",
            lambda value: [
                token
                for token in re.findall(r"[^\W_]{2,}", value.lower())
                if token.isalpha()
            ],
        ),
        (
            "ascii_whole",
            lambda value: [
                token for token in re.findall(r"\w+", value.lower()) if token.isascii()
            ],
        ),
    ],
)
def test_token_rules(spark, rule, expected):
    values = [
        "café_2 naïve b2b I",
        *random_texts([*"abZ_2 '", "É", "ж", "物", "²", "٣", "\u0301", "𐐀", "👍", "İ"]),
    ]
    assert evaluate(spark, partial(tokenize, rule=rule), values) == list(
        map(expected, values)
    )


def test_unknown_token_rule_is_rejected():
    with pytest.raises(ValueError, match="Unknown token rule"):
        tokenize("text", "stems")


@pytest.mark.parametrize(
    "lexicon",
    [
        DEFAULT_LEXICON,
        Lexicon((), ()),
        Lexicon(("i", "k", "good_bad", "2"), ()),
        Lexicon(("Good", "not bad", "é", "", "a|b"), ("bad",)),
        Lexicon(
            tuple(f"w{n}" for n in range(0, 9000, 2)),
            tuple(f"w{n}" for n in range(1, 9000, 2)),
        ),
    ],
    ids=["default", "empty", "short words", "words that are no tokens", "large"],
)
def test_lexicon_matches_whole_tokens_in_lowercased_text(spark, lexicon):
    fragments = [
        "good",
        "BAD",
        "love",
        "disli",
        "w1",
        *"de\N{KELVIN SIGN}İé👍_2w\n",
        *" " * 6,
    ]
    values = [
        None,
        "ébest good_bad",
        "disli\N{KELVIN SIGN}e \N{KELVIN SIGN}good goodİ İgood",
        *random_texts(fragments),
    ]
    scored_rows = to_tuples(
        with_hits(create_df(spark, "review_text string", values), lexicon)
    )
    assert scored_rows == [(value, *plain.hits(value, lexicon)) for value in values]
    matched_words = [
        [word.lower() for word in words]
        for words in evaluate(spark, lexicon.hits, values)
    ]
    lexicon_words = set(lexicon.words)
    assert matched_words == [
        [token for token in plain.tokens(value) if token in lexicon_words]
        for value in values
    ]


def test_lexicon_round_trips_through_table(spark):
    lexicon = Lexicon(("", "a b", "fine", "it's"), ("dull",), (("okay", "neutral"),))
    assert Lexicon.from_table(lexicon.to_table(spark)) == lexicon
    assert Lexicon((), ()).to_table(spark).count() == 0


def test_invalid_lexicons_are_rejected(spark):
    with pytest.raises(ValueError, match="only once"):
        Lexicon(("fine",), ("fine",))
    with pytest.raises(ValueError, match="polarity"):
        Lexicon.from_table(
            create_df(spark, "word string, polarity string", [("fine", None)])
        )
    with pytest.raises(ValueError, match="only once"):
        Lexicon.from_table(
            spark.range(2 * MAX_WORDS).selectExpr(
                "string(id div 2) AS word", "'positive' AS polarity"
            )
        )
