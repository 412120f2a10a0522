"""Clean reviews, books and profiles. No rows are dropped, and rules for missing columns are skipped."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lower

from quillgauge.functions.basics import quoted
from quillgauge.functions.lists import repair_list
from quillgauge.functions.text import (
    empty_to_null,
    single_quotes,
    squeeze,
    tidy,
    to_number,
    without_html,
)
from quillgauge.operators.relational import string_columns

Rule = Callable[[str], Column]

# Per-dataset rules for the columns that need more than whitespace normalization.
RULES: dict[str, dict[str, Rule]] = {
    "reviews": {
        "review_text": lambda text: single_quotes(tidy(text)),
        "review_score": to_number,
    },
    "books": {"authors": repair_list, "categories": repair_list},
    "profiles": {"about": lambda about: empty_to_null(without_html(squeeze(about)))},
}


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Normalize whitespace, convert double quotes to single in `review_text`, and parse `review_score` as a number."""
    return clean(reviews, RULES["reviews"])


def clean_books(books: DataFrame) -> DataFrame:
    """Normalize whitespace and rewrite `authors` and `categories` as well-formed lists."""
    return clean(books, RULES["books"])


def clean_profiles(profiles: DataFrame) -> DataFrame:
    """Normalize whitespace, then strip HTML from `about`, which can leave double spaces in that column."""
    return clean(profiles, RULES["profiles"])


def clean(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Apply each string column's cleaning rule in a single projection, defaulting to `tidy`."""
    return _apply_rules(
        df, {name: rules.get(name, tidy) for name in string_columns(df)}
    )


def normalize_whitespace(
    df: DataFrame, columns: Iterable[str] | None = None
) -> DataFrame:
    """Normalize whitespace in the given columns, or in all string columns by default."""
    return _apply_rules(
        df, dict.fromkeys(string_columns(df) if columns is None else columns, tidy)
    )


def normalize_quotes(df: DataFrame, *columns: str) -> DataFrame:
    return _apply_rules(df, dict.fromkeys(columns, single_quotes))


def coerce_numeric(df: DataFrame, *columns: str) -> DataFrame:
    return _apply_rules(df, dict.fromkeys(columns, to_number))


def strip_html(df: DataFrame, *columns: str) -> DataFrame:
    return _apply_rules(df, dict.fromkeys(columns, without_html))


def repair_list_columns(df: DataFrame, *columns: str) -> DataFrame:
    return _apply_rules(df, dict.fromkeys(columns, repair_list))


def with_match_key(df: DataFrame, column: str, ignore_case: bool = True) -> DataFrame:
    """Add the join key `match_key`: `column` with whitespace normalized, lowercased by default."""
    return df.withColumn(
        "match_key", lower(tidy(column)) if ignore_case else tidy(column)
    )


def _apply_rules(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    return df.withColumns(
        {name: rule(quoted(name)) for name, rule in rules.items() if name in df.columns}
    )
