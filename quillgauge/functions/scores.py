"""Column expressions for sentiment scores, labels and percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

from quillgauge.functions.basics import ColumnOrName, as_column

LABELS = ("good", "bad", "neutral")

# Means are rounded to this many decimal places, so scores that cancel out are exactly 0 and labelled neutral.
SCORE_DECIMALS = 12

# Critical z-value for a two-sided test at the 5% significance level.
CRITICAL_Z = 1.96


def sentiment_score(pos: ColumnOrName = "pos", neg: ColumnOrName = "neg") -> Column:
    """Return (pos - neg) / (pos + neg), in the range -1 to 1, or 0 if there are no lexicon hits."""
    pos, neg = as_column(pos), as_column(neg)
    return coalesce(try_divide(pos - neg, pos + neg), lit(0.0))


def exact(score: ColumnOrName, weight: ColumnOrName | None = None) -> Column:
    """Cast a score to decimal, with an optional integer weight. Unlike doubles, decimals sum the same in any order."""
    decimal_score = as_column(score).cast("decimal(19, 18)")
    return (
        decimal_score
        if weight is None
        else decimal_score * as_column(weight).cast("decimal(15, 0)")
    )


def mean_score(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the rounded mean `total` / `count`, or null if there are no scores."""
    return F.round(try_divide(as_column(total).cast("double"), count), SCORE_DECIMALS)


def sentiment_label(score: ColumnOrName, margin: float = 0.0) -> Column:
    """Label a score `good` above `margin`, `bad` below `-margin`, and `neutral` otherwise, including null."""
    score = as_column(score)
    return (
        when(score > margin, "good").when(score < -margin, "bad").otherwise("neutral")
    )


def label_counts(label_col: str = "label", prefix: str = "n_") -> list[Column]:
    """Return a count aggregate for each label, named `n_good`, `n_bad` and `n_neutral` by default."""
    return [count_if(col(label_col) == label).alias(prefix + label) for label in LABELS]


def percentage(part: ColumnOrName, total: ColumnOrName, decimals: int = 2) -> Column:
    """Return 100 * part / total, rounded half up, or 0 if `total` is 0."""
    return coalesce(
        F.round(try_divide(as_column(part) * 100, total), decimals), lit(0.0)
    )


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio rounded half up to two decimal places, or null if the denominator is 0."""
    return F.round(try_divide(numerator, denominator), 2)
