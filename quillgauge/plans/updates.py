"""Queries that apply incremental batch updates to stored tables."""

from pyspark.sql import DataFrame, SparkSession

from quillgauge.jobs import incremental
from quillgauge.plans import sql
from quillgauge.sources.storage import create_scratch_folder
from quillgauge.sources.tables import Tables


def merge_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all review batches into the stored word counts and return the result."""
    return incremental.merge_word_counts(
        Tables(spark, folder).reviews, create_scratch_folder(spark, "words")
    ).table


MERGE_WORD_COUNTS_SQL = sql.word_counts("unicode")


def latest_book_per_title(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all book rows into the stored catalogue and return the latest valid row for each title."""
    return incremental.upsert_books(
        Tables(spark, folder).books, create_scratch_folder(spark, "books")
    ).table


LATEST_BOOK_PER_TITLE_SQL = sql.statement("SELECT * FROM latest_books")


def merge_delivered_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivered review files into the stored title counts and return the result."""
    tables = Tables(spark, folder)
    output = create_scratch_folder(spark, "titles")
    return incremental.merge_delivered_reviews(
        tables.reviews, tables.delivery, output, tables.lexicon
    ).table


def relabel_after_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Return the authors added or relabelled after applying the delivered review and book files."""
    tables = Tables(spark, folder)
    output = create_scratch_folder(spark, "authors")
    result = incremental.relabel_after_delivery(
        tables.books, tables.reviews, tables.delivery, output, tables.lexicon
    )
    return result.table
