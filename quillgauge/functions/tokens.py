"""Four tokenization rules for splitting text into lowercase words.

| Rule          | `café_2 naïve b2b I` gives |
| ------------- | -------------------------- |
| `ascii`       | caf, _2, na, ve, b2b, i    |
| `unicode`     | café_2, naïve, b2b, i      |
| `alpha`       | café, naïve                |
| `ascii_whole` | b2b, i                     |

Sentiment scoring always uses `ascii`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    coalesce,
    lit,
    lower,
    regexp_replace,
)

from quillgauge.functions.basics import ColumnOrName, matches

# Rules where every maximal run of the character class is a token.
_TOKEN_CHAR_CLASSES = {
    "ascii": r"\w",
    "unicode": r"\p{L}\p{N}_",
}
# Rules where only some runs are tokens: the capture group matches a token, and the alternative consumes other runs.
_TOKEN_CAPTURE_PATTERNS = {
    "alpha": r"(\p{L}{2,}+(?!\p{N}))|[\p{L}\p{N}]+",
    "ascii_whole": r"(\w++(?![\p{L}\p{N}]))|[\p{L}\p{N}_]+",
}
TOKEN_RULES = (*_TOKEN_CHAR_CLASSES, *_TOKEN_CAPTURE_PATTERNS)

# Tokens that negate the next word; "t" comes from tokenizing contractions such as "isn't".
NEGATORS = ("not", "no", "never", "t")


def tokenize(text: ColumnOrName, rule: str = "ascii") -> Column:
    """Return the tokens in order as an array, or null for null input."""
    if rule in _TOKEN_CHAR_CLASSES:
        return matches(lower(text), f"[{_TOKEN_CHAR_CLASSES[rule]}]+")
    if rule in _TOKEN_CAPTURE_PATTERNS:
        return array_remove(matches(lower(text), _TOKEN_CAPTURE_PATTERNS[rule], 1), "")
    raise ValueError(
        f"Unknown token rule {rule!r}; choose from {', '.join(TOKEN_RULES)}"
    )


def space_delimited_tokens(text: ColumnOrName, rule: str = "ascii") -> Column:
    """Return the tokens in order, delimited by one or more spaces. This is much cheaper to build than an array."""
    if rule in _TOKEN_CHAR_CLASSES:
        return regexp_replace(lower(text), f"[^{_TOKEN_CHAR_CLASSES[rule]} ]", " ")
    return array_join(tokenize(text, rule), " ")


def token_count(text: ColumnOrName) -> Column:
    """Return the number of `ascii` tokens, or 0 for null input."""
    return coalesce(array_size(tokenize(text)), lit(0)).cast("bigint")
