"""Extract author credits and categories from the book catalogue.

A *credit* is one name in one catalogue row's author list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    max_by,
    posexplode,
    struct,
)

from quillgauge.functions.lists import LIST_RULES, is_list, list_names
from quillgauge.functions.text import has_text, squeeze, tidy


def explode_credits(
    books: DataFrame, rule: str = "literal", keep: tuple[str | Column, ...] = ()
) -> DataFrame:
    """Return one row per credit with the `keep` columns, a 1-based `author_no`, the normalized `title` and `author`.

    Duplicate names, titles and rows are preserved, as are books without a title.
    """
    projected = books.select(*keep, tidy("title").alias("title"), "authors")
    keep_columns = projected.columns[: len(keep)]
    exploded = projected.select(
        *keep_columns,
        "title",
        posexplode(list_names("authors", rule)).alias("position", "author"),
    )
    return exploded.select(
        *keep_columns, (col("position") + 1).alias("author_no"), "title", "author"
    )


def count_credits(books: DataFrame, rule: str = "literal") -> DataFrame:
    """Count the credits for each (`title`, `author`) pair as `n_credits`."""
    return (
        explode_credits(books, rule)
        .groupBy("title", "author")
        .agg(count("*").alias("n_credits"))
    )


def title_authors(books: DataFrame) -> DataFrame:
    """Return the distinct (`title`, `author`) pairs."""
    return explode_credits(books).select("title", "author").distinct()


def get_credited_names(books: DataFrame, rule: str = "literal") -> DataFrame:
    """Return the `author` of every credit, including duplicates."""
    return books.select(explode(list_names("authors", rule)).alias("author"))


def get_distinct_authors(books: DataFrame, rule: str = "literal") -> DataFrame:
    return get_credited_names(books, rule).distinct()


def get_title_categories(books: DataFrame) -> DataFrame:
    """Return the distinct (`title`, `category`) pairs."""
    titled_books = books.where(has_text("title")).withColumn("title", squeeze("title"))
    return titled_books.select(
        "title", explode(list_names("categories")).alias("category")
    ).distinct()


def get_author_categories(books: DataFrame) -> DataFrame:
    """Return the distinct (`author`, `category`) pairs."""
    credits = explode_credits(
        books, keep=(list_names("categories").alias("categories"),)
    )
    return credits.select("author", explode("categories").alias("category")).distinct()


def has_title_and_authors() -> Column:
    """Check whether a row has a non-blank title and an author list other than `[]`."""
    return has_text("title") & is_list("authors") & (squeeze("authors") != "[]")


def latest_per_title(
    books: DataFrame, columns: tuple[str, ...] = ("authors", "categories")
) -> DataFrame:
    """Deduplicate by title, returning the `row_id` and whitespace-normalized `columns` of the latest row.

    Only rows that satisfy `has_title_and_authors` are considered.
    """
    row_struct = struct("row_id", *(tidy(name).alias(name) for name in columns))
    by_title = books.where(has_title_and_authors()).groupBy(
        squeeze("title").alias("title")
    )
    latest = by_title.agg(max_by(row_struct, "row_id").alias("row"))
    return latest.select("title", "row.*")


def find_list_rule_differences(books: DataFrame) -> DataFrame:
    """Return the rows where the three list parsing rules disagree on `authors`, with each rule's parsed names."""
    literal, toggle, split = (col(f"{rule}_names") for rule in LIST_RULES)
    parsed_names = struct(
        *(list_names("authors", rule).alias(f"{rule}_names") for rule in LIST_RULES)
    )
    return books.select("row_id", inline(array(parsed_names))).where(
        (literal != toggle) | (literal != split)
    )
