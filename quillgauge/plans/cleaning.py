"""Queries that clean the three input tables, either end to end or one step at a time."""

from pyspark.sql import DataFrame, SparkSession

from quillgauge.jobs.cleaning import write_cleaned_table
from quillgauge.operators import audits, cleaning, ranking, relational
from quillgauge.plans import sql
from quillgauge.sources.storage import create_scratch_folder
from quillgauge.sources.tables import Tables

_TEXT_COLUMNS = {
    "reviews": "book_code title user_id user_name helpfulness review_score review_summary review_text".split(),
    "books": "title description authors image preview_link publisher published_date categories".split(),
    "author_profiles": "author_name about born website".split(),
}


def _normalize_whitespace_sql(table: str) -> str:
    replacements = ", ".join(
        f"{sql.tidy(name)} AS {name}" for name in _TEXT_COLUMNS[table]
    )
    return f"SELECT * REPLACE ({replacements}) FROM {table}"


def clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return reviews with normalized text and numeric scores, round-tripped through quoted CSV."""
    return write_cleaned_table(
        Tables(spark, folder).reviews, "reviews", create_scratch_folder(spark, "clean")
    )


CLEAN_REVIEWS_SQL = f"""
    SELECT * REPLACE ({sql.number("review_score")} AS review_score, replace(review_text, '"', '''') AS review_text)
    FROM ({_normalize_whitespace_sql("reviews")})"""


def clean_books(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalogue with normalized text and repaired list columns, round-tripped through quoted CSV."""
    return write_cleaned_table(
        Tables(spark, folder).books, "books", create_scratch_folder(spark, "clean")
    )


CLEAN_BOOKS_SQL = sql.statement(
    f"""
    SELECT b.* REPLACE (r.authors AS authors, r.categories AS categories)
    FROM ({_normalize_whitespace_sql("books")}) b JOIN repaired_books r ON r.row_id = b.row_id"""
)


def clean_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return profiles with normalized names and HTML-free biographies, round-tripped through quoted CSV."""
    return write_cleaned_table(
        Tables(spark, folder).profiles,
        "profiles",
        create_scratch_folder(spark, "clean"),
    )


CLEAN_PROFILES_SQL = f"""
    SELECT * REPLACE (nullif({sql.without_html("about")}, '') AS about) FROM ({_normalize_whitespace_sql("author_profiles")})"""


def normalize_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize whitespace in every string column of the reviews table."""
    return cleaning.normalize_whitespace(Tables(spark, folder).reviews)


NORMALIZE_WHITESPACE_SQL = _normalize_whitespace_sql("reviews")


def normalize_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Replace double quotes with single quotes in the review text."""
    texts = Tables(spark, folder).read("reviews").select("row_id", "review_text")
    return cleaning.normalize_quotes(texts, "review_text")


NORMALIZE_QUOTES_SQL = (
    """SELECT row_id, replace(review_text, '"', '''') AS review_text FROM reviews"""
)


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each review score to a number, returning null for non-numeric values."""
    scores = Tables(spark, folder).read("reviews").select("row_id", "review_score")
    return cleaning.coerce_numeric(scores, "review_score")


COERCE_NUMERIC_SQL = (
    f"SELECT row_id, {sql.number('review_score')} AS review_score FROM reviews"
)


def strip_html(spark: SparkSession, folder: str) -> DataFrame:
    """Strip HTML tags from each biography."""
    return cleaning.strip_html(
        Tables(spark, folder).profiles.select("author_id", "about"), "about"
    )


STRIP_HTML_SQL = (
    f"SELECT author_id, {sql.without_html('about')} AS about FROM author_profiles"
)


def repair_list_column(spark: SparkSession, folder: str) -> DataFrame:
    """Repair malformed lists in each book's `authors` and `categories` columns."""
    list_columns = ("authors", "categories")
    return cleaning.repair_list_columns(
        Tables(spark, folder).books.select("row_id", *list_columns), *list_columns
    )


REPAIR_LIST_COLUMN_SQL = sql.statement(
    "SELECT row_id, authors, categories FROM repaired_books"
)


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each profile name with its whitespace-normalized, lowercase match key."""
    return cleaning.with_match_key(
        Tables(spark, folder).profiles.select("author_id", "author_name"), "author_name"
    )


NORMALIZE_NAMES_SQL = f"""
    SELECT author_id, author_name, lower({sql.tidy("author_name")}) AS match_key FROM author_profiles"""


def select_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Select three review columns by name or position and rename them."""
    column_mapping = {"review_id": 0, "book": "title", "text": "review_text"}
    return relational.select_fields(
        Tables(spark, folder).read("reviews"), column_mapping
    )


SELECT_FIELDS_SQL = (
    "SELECT row_id AS review_id, title AS book, review_text AS text FROM reviews"
)


def drop_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Trim each review's title and text, and drop rows where either is null or blank."""
    reviews = (
        Tables(spark, folder).read("reviews").select("row_id", "title", "review_text")
    )
    return relational.drop_blank_rows(reviews, "title", "review_text")


DROP_BLANK_SQL = f"""
    SELECT * FROM (SELECT row_id, {sql.strip("title")} AS title, {sql.strip("review_text")} AS review_text FROM reviews)
    WHERE title <> '' AND review_text <> ''"""


def first_n_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 1,000 reviews in file order. Trial runs limit their input the same way."""
    return ranking.first_n(Tables(spark, folder).read("reviews"), 1000).select(
        "row_id", "title", "review_text"
    )


FIRST_N_ROWS_SQL = (
    "SELECT row_id, title, review_text FROM reviews ORDER BY row_id LIMIT 1000"
)


def input_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each text column of the three input tables for missing values and values that need cleaning."""
    tables = Tables(spark, folder)
    inputs = {
        "reviews": tables.reviews,
        "books": tables.books,
        "author_profiles": tables.profiles,
    }
    return audits.audit_text_columns(inputs)


INPUT_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
           count({name}) - count({sql.tidy(name)}) AS n_blank,
           {sql.count_if(f"{sql.tidy(name)} <> {name}")} AS n_untidy,
           {sql.count_if(f"contains({name}, chr(10)) OR contains({name}, chr(13))")} AS n_multiline,
           coalesce(max(length({name})), 0) AS max_length
    FROM {table}"""
    for table, column_names in _TEXT_COLUMNS.items()
    for name in column_names
)


def title_join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each title's reviews join to an author, with the reason if they do not."""
    tables = Tables(spark, folder)
    return audits.audit_title_coverage(tables.books, tables.read("reviews"))


TITLE_JOIN_COVERAGE_SQL = sql.statement(
    """
    SELECT *, CASE WHEN n_book_rows = 0 THEN 'no_book' WHEN n_reviews = 0 THEN 'no_reviews'
                   WHEN n_credits = 0 THEN 'no_authors' ELSE 'linked' END AS status,
           (SELECT min(b.title) FROM book_names b
            WHERE lower(b.title) = lower(c.title) AND n_book_rows = 0) AS case_twin
    FROM counted c""",
    counted=f"""
        SELECT title, (SELECT count(*) FROM titled_reviews r WHERE r.title = t.title) AS n_reviews,
               (SELECT count(*) FROM book_names b WHERE b.title = t.title) AS n_book_rows,
               (SELECT count(*) FROM credits c WHERE c.title = t.title) AS n_credits
        FROM (SELECT {sql.tidy("title")} AS title FROM reviews UNION SELECT title FROM book_names) t
        WHERE title IS NOT NULL""",
)
