"""Queries that export results to CSV or plain text and read them back."""

from pyspark.sql import DataFrame, SparkSession

from quillgauge.jobs import exports
from quillgauge.jobs.outcome import Outcome
from quillgauge.operators import words
from quillgauge.operators.catalogue import explode_credits, get_distinct_authors
from quillgauge.operators.matching import profile_names
from quillgauge.plans import sql
from quillgauge.plans.common import labelled_authors
from quillgauge.sources import quoted_csv, text_files
from quillgauge.sources.storage import create_scratch_folder
from quillgauge.sources.tables import Tables


def _export_texts(spark: SparkSession, folder: str) -> Outcome:
    return exports.export_review_text(
        Tables(spark, folder).reviews, create_scratch_folder(spark, "texts")
    )


def _export_book_authors(spark: SparkSession, folder: str) -> Outcome:
    author_names = get_distinct_authors(Tables(spark, folder).books, "toggle")
    return exports.export_name_list(
        author_names, create_scratch_folder(spark, "authors")
    )


def _export_profile_names(spark: SparkSession, folder: str) -> Outcome:
    return exports.export_name_list(
        profile_names(Tables(spark, folder).profiles),
        create_scratch_folder(spark, "profiles"),
    )


def review_text_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export one line per review with non-blank text and return the exported lines."""
    return _export_texts(spark, folder).table


REVIEW_TEXT_EXPORT_SQL = f"""
    SELECT replace({sql.tidy("review_text")}, '"', '''') AS line FROM reviews WHERE line IS NOT NULL"""


def top_words_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent words in the exported text, keeping accented and non-Latin words intact."""
    lines = text_files.read_lines(
        spark, _export_texts(spark, folder).report["path"], "review_text"
    )
    return words.top_words(lines, rule="unicode")


TOP_WORDS_FROM_TEXT_SQL = sql.top(sql.word_counts("unicode"), "n DESC, word")


def book_author_list(spark: SparkSession, folder: str) -> DataFrame:
    """Export a sorted, numbered list of catalogue authors parsed with the `toggle` rule."""
    return _export_book_authors(spark, folder).table


BOOK_AUTHOR_LIST_SQL = sql.statement(f"""
    SELECT row_number() OVER (ORDER BY author) AS place, author
    FROM (SELECT DISTINCT author FROM ({sql.credits("toggle")}))""")


def profile_name_list(spark: SparkSession, folder: str) -> DataFrame:
    """Export a sorted, numbered list of profile names."""
    return _export_profile_names(spark, folder).table


PROFILE_NAME_LIST_SQL = sql.statement(
    "SELECT row_number() OVER (ORDER BY author_name) AS place, * FROM profile_names"
)


def compare_name_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the intersection of the exported book author and profile name lists."""
    list_paths = (
        export(spark, folder).report["path"]
        for export in (_export_book_authors, _export_profile_names)
    )
    return exports.compare_name_lists(spark, *list_paths).table


COMPARE_NAME_LISTS_SQL = sql.statement(
    """
    SELECT entry, (SELECT count(*) FROM book_list) AS n_book_entries,
           (SELECT count(*) FROM profile_list) AS n_profile_entries
    FROM book_list JOIN profile_list USING (entry)""",
    book_list=sql.list_entries(f"({sql.credits('toggle')})", "author"),
    profile_list=sql.list_entries("profile_names", "author_name"),
)


def name_list_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the catalogue authors as a comma-separated list and read the entries back."""
    path = f"{create_scratch_folder(spark, 'authors')}/names"
    text_files.write_name_list(
        get_distinct_authors(Tables(spark, folder).books).orderBy("author"),
        "author",
        path,
    )
    return text_files.read_name_list(spark, path)


NAME_LIST_SINK_SQL = sql.statement(sql.list_entries("credits", "author"))


def class_lists_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three label lists and read each author's label back from them."""
    path = f"{create_scratch_folder(spark, 'labels')}/lists"
    text_files.write_label_lists(labelled_authors(Tables(spark, folder)), path)
    return text_files.read_label_lists(spark, path)


CLASS_LISTS_SINK_SQL = sql.statement("SELECT author, label FROM labelled_authors")


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all author credits through quoted CSV, preserving embedded commas and quotes."""
    credits = explode_credits(Tables(spark, folder).books, keep=("row_id",))
    return quoted_csv.write_csv(
        credits, f"{create_scratch_folder(spark, 'credits')}/credits"
    )


CSV_SINK_SQL = sql.statement("SELECT * FROM credits")
