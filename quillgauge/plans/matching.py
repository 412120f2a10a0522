"""Queries that match catalogue authors to profiles and diagnose unmatched names."""

from pyspark.sql import DataFrame, SparkSession

from quillgauge.jobs.exports import find_common_authors
from quillgauge.jobs.labelling import publish_matches
from quillgauge.operators import matching, name_variants
from quillgauge.operators.catalogue import get_distinct_authors
from quillgauge.plans import sql
from quillgauge.plans.common import labelled_authors
from quillgauge.sources.storage import create_scratch_folder
from quillgauge.sources.tables import Tables
from quillgauge.sources.text_files import write_label_lists


def distinct_profile_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct profile names after whitespace normalisation."""
    return matching.profile_names(Tables(spark, folder).profiles)


DISTINCT_PROFILE_NAMES_SQL = sql.statement("SELECT * FROM profile_names")


def matched_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the score and label of every author who has a profile."""
    tables = Tables(spark, folder)
    return matching.match_authors(labelled_authors(tables), tables.profiles)


MATCHED_AUTHORS_SQL = sql.statement(
    "SELECT * EXCLUDE (matched) FROM flagged_authors WHERE matched"
)


def match_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three label lists, then publish and return the listed authors who have a profile."""
    tables = Tables(spark, folder)
    output = create_scratch_folder(spark, "matches")
    write_label_lists(labelled_authors(tables), f"{output}/lists")
    return publish_matches(f"{output}/lists", tables.profiles, output)


MATCH_AUTHORS_SQL = sql.statement(
    "SELECT author, label FROM flagged_authors WHERE matched"
)


def name_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the author names that exactly match a profile name."""
    tables = Tables(spark, folder)
    return matching.intersect_names(
        get_distinct_authors(tables.books), matching.profile_names(tables.profiles)
    )


NAME_OVERLAP_SQL = sql.statement(
    "SELECT author FROM credits INTERSECT SELECT author_name FROM profile_names"
)


def common_authors_ci(spark: SparkSession, folder: str) -> DataFrame:
    """Return the case-insensitive intersection of names in the raw catalogue and raw profiles."""
    tables = Tables(spark, folder)
    return find_common_authors(tables.books, tables.profiles).table


COMMON_AUTHORS_CI_SQL = f"""
    SELECT lower(unnest({sql.split_names("authors")})) AS author FROM books
    INTERSECT SELECT lower({sql.strip("author_name")}) FROM author_profiles"""


def name_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the names that have more than one case variant."""
    tables = Tables(spark, folder)
    return name_variants.name_spellings(tables.books, tables.profiles)


NAME_SPELLINGS_SQL = sql.statement(
    f"""
    SELECT lower(spelling) AS match_key, list(spelling ORDER BY spelling) AS spellings,
           first(spelling ORDER BY in_books + in_profiles DESC, spelling) AS usual_spelling,
           {sql.total("in_books")} AS n_credits, {sql.total("in_profiles")} AS n_profile_rows
    FROM counted GROUP BY match_key HAVING count(*) > 1""",
    counted="""
        SELECT coalesce(author, author_name) AS spelling, count(author) AS in_books, count(author_name) AS in_profiles
        FROM (SELECT author FROM credits UNION ALL BY NAME SELECT author_name FROM named_profiles) GROUP BY spelling""",
)


def author_match_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the strictest match level that finds a profile for each author."""
    tables = Tables(spark, folder)
    return name_variants.classify_match_levels(tables.books, tables.profiles)


def fuzzy_author_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the profile names that are one edit away from an unmatched author's name."""
    tables = Tables(spark, folder)
    return name_variants.find_fuzzy_matches(tables.books, tables.profiles)
