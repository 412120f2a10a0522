"""Export review texts and name lists as plain text files, and compare name lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from quillgauge.functions.text import has_text
from quillgauge.jobs.outcome import (
    Outcome,
    write_with_counts,
    finish_job,
    format_numbered_lines,
)
from quillgauge.operators.cleaning import clean_reviews
from quillgauge.operators.matching import find_common_authors_ignoring_case
from quillgauge.operators.ranking import (
    first_n,
    with_row_number,
    preview_distinct_values,
)
from quillgauge.operators.relational import union_with_source
from quillgauge.sources.storage import checkpoint, literal_reader
from quillgauge.sources.text_files import read_name_list, write_lines, write_name_list


def export_review_text(
    reviews: DataFrame, output: str, limit: int | None = None
) -> Outcome:
    """Write cleaned, non-blank review texts to `<output>/texts`, one per line, optionally only the first `limit`."""
    path = f"{output}/texts"
    texts = clean_reviews(
        first_n(reviews.where(has_text("review_text")), limit).select("review_text")
    )
    counts = write_with_counts(
        texts, lambda df: write_lines(df, "review_text", path), n_lines=count("*")
    )
    return finish_job(
        "export texts",
        literal_reader(reviews.sparkSession).text(path).toDF("line"),
        path=path,
        **counts,
    )


def export_name_list(names: DataFrame, output: str) -> Outcome:
    """Write a column of distinct names, sorted, to `<output>/<column>_list`; return each with its rank in `place`."""
    (column,) = names.columns
    path = f"{output}/{column}_list"
    ranked = with_row_number(names, column)
    counts = write_with_counts(
        ranked, lambda df: write_name_list(df, column, path), n_names=count("*")
    )
    preview = format_numbered_lines(ranked.where(col("place") <= 10), column)
    return finish_job("export names", ranked, path=path, **counts, first=preview)


def compare_name_lists(
    spark: SparkSession, book_path: str, profile_path: str, n_examples: int = 100
) -> Outcome:
    """Return the intersection of two comma-separated lists, with the number of distinct entries in each list."""
    entries = union_with_source(
        {
            "book": read_name_list(spark, book_path),
            "profile": read_name_list(spark, profile_path),
        },
        "list",
    )
    membership = checkpoint(
        entries.groupBy("entry").agg(
            *(
                bool_or(col("list") == source).alias(source)
                for source in ("book", "profile")
            )
        )
    )
    in_both = col("book") & col("profile")
    n_book, n_profile, n_common = membership.agg(
        count_if("book"), count_if("profile"), count_if(in_both)
    ).first()
    sizes = {"n_book_entries": n_book, "n_profile_entries": n_profile}
    common = membership.where(in_both).select(
        "entry", *(lit(n).cast("bigint").alias(name) for name, n in sizes.items())
    )
    preview = format_numbered_lines(
        preview_distinct_values(common, "entry", n_examples), "entry"
    )
    return finish_job(
        "compare lists", common, **sizes, n_common=n_common, first=preview
    )


def find_common_authors(
    books: DataFrame, profiles: DataFrame, n_examples: int = 5
) -> Outcome:
    """Return the authors present in both raw tables, ignoring case, and report their count and a few examples."""
    common = checkpoint(find_common_authors_ignoring_case(books, profiles))
    preview = format_numbered_lines(
        preview_distinct_values(common, "author", n_examples), "author"
    )
    return finish_job(
        "common authors", common, n_common=common.count(), examples=preview
    )
