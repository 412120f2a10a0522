"""Column expressions for handling whitespace, numbers, quotes and HTML in strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    trim,
    when,
)

from quillgauge.functions.basics import ColumnOrName, as_column

# Tabs, line breaks, the ASCII separators U+001C to U+001F, and the Unicode separators up to U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_SPACE = r"[\t\n\x0B\f\r\x1C\x1D\x1E\x1F\x85\p{Z}]"
# Matches any run of whitespace except a single plain space, which needs no replacement.
_IRREGULAR_WHITESPACE = rf"{_SPACE}(?:{_SPACE}+|(?<! ))"
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_WHOLE_NUMBER = r"[+-]?[0-9]++"

# Patterns for stripping HTML from biographies: line break tags, and any tag.
_LINE_BREAK_TAG = r"<br */?>"
_TAG = r"<[^>]*+>"


def squeeze(text: ColumnOrName) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, _IRREGULAR_WHITESPACE, " "))


def empty_to_null(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def tidy(text: ColumnOrName) -> Column:
    """Normalize whitespace and convert blank values to null. Titles and names are compared in this form."""
    return empty_to_null(squeeze(text))


def strip(text: ColumnOrName, characters: str = WHITE_SPACE) -> Column:
    """Remove any of `characters` from both ends."""
    return btrim(text, lit(characters))


def has_text(text: ColumnOrName) -> Column:
    """Return whether the value contains a non-whitespace character, or null for null input."""
    # Only trim the left side: Spark scans the whole string to trim the right.
    return ltrim(text, lit(WHITE_SPACE)) != ""


def contains_keyword(text: ColumnOrName, keyword: str) -> Column:
    """Return whether the keyword occurs as a literal, case-insensitive substring: "bad" matches "Sinbad"."""
    return lower(text).contains(keyword.lower())


def to_number(text: ColumnOrName) -> Column:
    """Parse a number such as 4, .5 or 1e1 as a double. Unlike a cast, this returns null for 4d, NaN and inf."""
    return _extract_full_match(text, _NUMBER).try_cast("double")


def to_whole_number(text: ColumnOrName) -> Column:
    """Parse an optionally signed integer as a bigint, returning null on invalid input or overflow."""
    return _extract_full_match(text, _WHOLE_NUMBER).try_cast("bigint")


def single_quotes(text: ColumnOrName) -> Column:
    return replace(text, lit('"'), lit("'"))


def without_html(text: ColumnOrName) -> Column:
    """Replace lowercase `<br>` tags with a space, then remove all other tags. HTML entities are not decoded."""
    return regexp_replace(regexp_replace(text, _LINE_BREAK_TAG, " "), _TAG, "")


def truncate_text(text: ColumnOrName, width: int) -> Column:
    """Truncate text to `width` characters for display, appending "..." if it was longer."""
    truncated = concat(substring(text, 1, width), lit("..."))
    return when(length(text) > width, truncated).otherwise(as_column(text))


def _extract_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return the match if it spans the whole value, ignoring surrounding whitespace; otherwise an empty string."""
    return regexp_extract(text, rf"\A{_SPACE}*+({pattern}){_SPACE}*+\z", 1)
