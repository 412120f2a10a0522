"""Shared helpers for building column expressions."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_format,
    date_from_unix_date,
    explode,
    floor,
    from_json,
    lit,
    regexp_extract_all,
    transform,
    unix_seconds,
    xxhash64,
    year,
)

ColumnOrName = Column | str

SECONDS_PER_DAY = 86_400


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote and escape a column name so Spark treats it literally. CSV headers may contain dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    return col(quoted(name))


def literal_array(values: Iterable, element_type: str = "string") -> Column:
    """Build a constant array from JSON, avoiding the per-element JVM calls that `lit` would make."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once regardless of how often `func` references it."""
    return transform(array(value), lambda x: func(x))[0]


def once(value: Column) -> Column:
    """Wrap `value` as a top-level column that is evaluated once per row.

    Predicate pushdown inlines a column's expression into every pushed filter, which doubles the cost of
    scanning a long text. Spark cannot inline the output of a generator.
    """
    return explode(array(value))


def matches(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Return all matches of a regular expression, from left to right."""
    return regexp_extract_all(text, lit(pattern), group)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def deterministic_uniform(*keys: ColumnOrName) -> Column:
    """Hash the keys to a pseudorandom number between 0 and 1 that is stable across runs and task retries."""
    return xxhash64(*keys) / 2.0**64 + 0.5


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_year(timestamp: ColumnOrName) -> Column:
    return year(utc_date(timestamp))


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the UTC month formatted as `yyyy-MM`, e.g. 2020-07."""
    return date_format(utc_date(timestamp), "yyyy-MM")
