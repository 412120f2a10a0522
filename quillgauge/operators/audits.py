"""Data quality audits: input completeness, whitespace issues, and reviews that cannot be linked to an author."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    lower,
    size,
    struct,
    when,
)

from quillgauge.functions.basics import named, sum_or_zero
from quillgauge.functions.lists import list_names
from quillgauge.functions.text import has_text, squeeze
from quillgauge.operators.relational import (
    skew_join,
    union_with_source,
    string_columns,
    union_all,
)


def audit_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every string column, scanning each table once.

    Reports the maximum length and the number of values that are null, blank, multi-line or have irregular whitespace.
    """

    def audit_table(df: DataFrame) -> DataFrame:
        return df.agg(
            array(*map(_text_column_metrics, string_columns(df))).alias("columns")
        ).select(inline("columns"))

    return union_with_source(
        {name: audit_table(df) for name, df in tables.items()}, "table_name"
    )


def audit_title_coverage(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the review, catalogue row and credit counts and the link `status` for every title in either table.

    If a title only matches the catalogue case-insensitively, `case_twin` holds the catalogue's spelling.
    """
    title = squeeze("title").alias("title")
    review_titles = reviews.where(has_text("title")).select(
        title, has_text("review_text").alias("has_text")
    )
    book_titles = books.where(has_text("title")).select(
        title, size(list_names("authors")).alias("n_names")
    )
    counts = (
        union_all([review_titles, book_titles])
        .groupBy("title")
        .agg(
            count_if("has_text").alias("n_reviews"),
            count("n_names").alias("n_book_rows"),
            sum_or_zero("n_names").alias("n_credits"),
        )
    )
    status = (
        when(col("n_book_rows") == 0, "no_book")
        .when(col("n_reviews") == 0, "no_reviews")
        .when(col("n_credits") == 0, "no_authors")
        .otherwise("linked")
    )
    case_variants = book_titles.groupBy(lower("title").alias("lowered")).agg(
        F.min("title").alias("twin")
    )
    return skew_join(
        counts.withColumn("lowered", lower("title")), case_variants, "lowered", "left"
    ).select(
        *counts.columns,
        status.alias("status"),
        when(col("n_book_rows") == 0, col("twin")).alias("case_twin")
    )


def _text_column_metrics(name: str) -> Column:
    value = named(name)
    return struct(
        lit(name).alias("column_name"),
        count("*").alias("n_rows"),
        count_if(value.isNull()).alias("n_null"),
        count_if(~has_text(value)).alias("n_blank"),
        count_if(has_text(value) & (squeeze(value) != value)).alias("n_untidy"),
        count_if(value.contains("\n") | value.contains("\r")).alias("n_multiline"),
        coalesce(F.max(length(value)), lit(0)).cast("bigint").alias("max_length"),
    )
