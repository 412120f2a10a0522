"""Approximate queries based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from quillgauge.jobs.incremental import track_vocabulary
from quillgauge.operators import estimates
from quillgauge.sources.storage import create_scratch_folder
from quillgauge.sources.tables import Tables


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which words account for at least 0.1% of all tokens, using bounded memory."""
    return estimates.estimate_frequent_words(Tables(spark, folder).reviews)


def approx_vocabulary_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate yearly and cumulative distinct word counts from one persisted sketch per year."""
    return track_vocabulary(
        spark,
        {"all": Tables(spark, folder).reviews},
        create_scratch_folder(spark, "vocabulary"),
    )


def approx_author_readers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct reviewers contributing to each author's label."""
    tables = Tables(spark, folder)
    return estimates.estimate_author_readers(tables.books, tables.read("reviews"))


def approx_name_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the overlap between catalogue authors and profile names without joining on name."""
    tables = Tables(spark, folder)
    return estimates.estimate_name_overlap(tables.books, tables.profiles)


def approx_sentiment_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of review length, hits per title and title score to help choose thresholds."""
    tables = Tables(spark, folder)
    return estimates.estimate_sentiment_quantiles(tables.reviews, tables.lexicon)


def sampled_title_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each title's score from a random sample of up to 200 of its reviews."""
    tables = Tables(spark, folder)
    return estimates.sampled_title_scores(tables.reviews, tables.lexicon)
