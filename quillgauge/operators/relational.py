"""General DataFrame operations: column selection, row filtering, unions and skew-tolerant joins."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64

from quillgauge.functions.basics import named
from quillgauge.functions.text import has_text, strip


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(
        self, source: str, missing: Iterable[str | int], available: Iterable[str]
    ):
        missing_names = ", ".join(map(repr, missing))
        super().__init__(
            f"{source} has no column {missing_names}; its columns are: {', '.join(available) or 'none'}"
        )


def require_columns(
    df: DataFrame, columns: Iterable[str], source: str = "The input"
) -> DataFrame:
    """Return `df` unchanged, or raise `MissingColumnsError` listing all missing columns."""
    if missing := [column for column in columns if column not in df.columns]:
        raise MissingColumnsError(source, missing, df.columns)
    return df


def select_fields(
    df: DataFrame, fields: Mapping[str, str | int], source: str = "The input"
) -> DataFrame:
    """Select and rename columns. `fields` maps each alias to an exact column name or a 0-based position."""
    return df.select(
        *(
            named(name).alias(alias)
            for alias, name in resolve_fields(df, fields, source).items()
        )
    )


def resolve_fields(
    df: DataFrame, fields: Mapping[str, str | int], source: str = "The input"
) -> dict[str, str]:
    """Resolve positions in `fields` to column names, or raise `MissingColumnsError` listing all missing fields."""
    column_lookup = dict(enumerate(df.columns)) | {name: name for name in df.columns}
    if missing := [field for field in fields.values() if field not in column_lookup]:
        raise MissingColumnsError(source, missing, df.columns)
    return {alias: column_lookup[field] for alias, field in fields.items()}


def string_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def drop_header_rows(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop headers left by concatenating CSV files: rows where all columns, or the given ones, equal their names."""
    return df.where(
        ~_all_of(
            named(name).cast("string").eqNullSafe(name)
            for name in columns or df.columns
        )
    )


def drop_blank_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of the given columns is null or blank, and trim whitespace from those columns."""
    return df.where(_all_of(map(has_text, columns))).withColumns(
        {name: strip(name) for name in columns}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Apply `union_all`, prepending a column with the name of each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(source_column), "*") for name, df in dfs.items()
    )


def skew_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that tolerates arbitrary key skew on the left side.

    Adaptive query execution splits a skewed join partition across tasks, but only if both sides come
    directly from a shuffle. A side that was just aggregated by the join key reuses its partitioning instead,
    which silently leaves the hot key in a single task. Adding the key's hash to the join keys forces a new
    shuffle on both sides. A side that turns out to be small is still broadcast.
    """
    join_keys = [on] if isinstance(on, str) else on
    hash_column = make_temp_column_name(left, right)
    left, right = (
        side.withColumn(hash_column, xxhash64(*join_keys)) for side in (left, right)
    )
    return left.join(right, [*join_keys, hash_column], how).drop(hash_column)


def shuffle_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Perform a `skew_join` without broadcasting, for iterative jobs whose tables all grow with the input.

    A broadcast table would be collected to the driver again in every iteration that uses it.
    """
    return skew_join(left, right.hint("merge"), on, how)


def make_temp_column_name(*dfs: DataFrame) -> str:
    """Generate a temporary column name that is neither an existing column name nor a prefix of one."""
    existing_names = [name.lower() for df in dfs for name in df.columns]
    candidates = (f"_work{index}" for index in count())
    return next(
        name
        for name in candidates
        if not any(existing.startswith(name) for existing in existing_names)
    )


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))
