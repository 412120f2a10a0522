"""Queries on the co-authorship graph."""

from pyspark.sql import DataFrame, SparkSession

from quillgauge.operators import coauthors
from quillgauge.operators.matching import with_match_flag
from quillgauge.plans.common import labelled_authors
from quillgauge.sources.tables import Tables


def coauthor_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each author's co-author group and its labels. Scores within a group are not independent."""
    tables = Tables(spark, folder)
    return coauthors.coauthor_groups(tables.books, labelled_authors(tables))


def coauthor_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each author's centrality in the co-authorship graph and flag whether they have a profile."""
    tables = Tables(spark, folder)
    return with_match_flag(coauthors.coauthor_rank(tables.books), tables.profiles)


def coauthor_score_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate scores to unreviewed authors from their nearest reviewed co-authors."""
    tables = Tables(spark, folder)
    return coauthors.propagate_scores(tables.books, labelled_authors(tables))
