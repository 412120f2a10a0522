"""Queries that run each streaming job over a full input table and return its stored output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from quillgauge.plans import sql
from quillgauge.sources.storage import create_scratch_folder
from quillgauge.sources.tables import Tables
from quillgauge.streaming import alerts, ingest, totals
from quillgauge.streaming.feeds import read_table_stream
from quillgauge.streaming.runner import replay


def _read_review_stream(tables: Tables) -> DataFrame:
    return read_table_stream(tables.spark, tables.path("reviews"), "reviews")


def stream_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return word counts updated incrementally from the review stream."""
    return totals.word_count_job(
        _read_review_stream(Tables(spark, folder)),
        create_scratch_folder(spark, "words"),
    ).catch_up()


STREAM_WORD_COUNTS_SQL = sql.word_counts()


def stream_title_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return title scores updated incrementally from the review stream."""
    tables = Tables(spark, folder)
    return totals.title_score_job(
        _read_review_stream(tables),
        create_scratch_folder(spark, "titles"),
        tables.lexicon,
    ).catch_up()


STREAM_TITLE_SCORES_SQL = sql.statement("SELECT * FROM scored_titles")


def stream_author_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return author labels and profile matches updated incrementally from the review stream."""
    tables = Tables(spark, folder)
    output = create_scratch_folder(spark, "authors")
    job = totals.author_label_job(
        _read_review_stream(tables),
        tables.books,
        tables.profiles,
        output,
        tables.lexicon,
    )
    return job.catch_up()


STREAM_AUTHOR_LABELS_SQL = sql.statement("SELECT * FROM flagged_authors")


def stream_monthly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return sentiment totals per event-time month, including late-arriving reviews."""
    tables = Tables(spark, folder)
    output = create_scratch_folder(spark, "months")
    return totals.monthly_sentiment_job(
        _read_review_stream(tables), output, tables.lexicon
    ).catch_up()


STREAM_MONTHLY_SENTIMENT_SQL = sql.statement(
    f"""
    SELECT strftime(make_timestamp(epoch_us(review_time)), '%Y-%m') AS review_month, count(*) AS n_reviews,
           {sql.count_if("contains(lower(review_text), 'bad')")} AS n_keyword,
           {sql.count_if("(epoch_us(loaded_at) - epoch_us(review_time)) / 3600000000 > 720")} AS n_late,
           {sql.total("pos")} AS pos, {sql.total("neg")} AS neg
    FROM reviews JOIN review_hits USING (row_id) WHERE review_time IS NOT NULL GROUP BY review_month"""
)


def stream_keyword_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one alert per credited author for each incoming review that contains "bad"."""
    tables = Tables(spark, folder)
    return alerts.keyword_alert_job(
        _read_review_stream(tables),
        tables.books,
        create_scratch_folder(spark, "alerts"),
    ).catch_up()


STREAM_KEYWORD_ALERTS_SQL = sql.statement("""
    SELECT DISTINCT r.row_id, author, title FROM titled_reviews r JOIN credits USING (title)
    WHERE contains(lower(review_text), 'bad')""")


def stream_support_reached(spark: SparkSession, folder: str) -> DataFrame:
    """Replay reviews in arrival order and emit an alert when a title first reaches 50 lexicon hits."""
    tables = Tables(spark, folder)
    output = create_scratch_folder(spark, "support")
    reviews = tables.reviews.select("row_id", "title", "review_text", "loaded_at")
    job_factory = partial(
        alerts.support_reached_job, output=output, lexicon=tables.lexicon
    )
    return replay(reviews, unix_micros("loaded_at"), job_factory)


STREAM_SUPPORT_REACHED_SQL = sql.statement(
    f"""
    SELECT *, {sql.score()} AS score FROM (
        SELECT title, row_id, count(*) OVER arrived AS n_reviews,
               CAST(sum(pos) OVER arrived AS BIGINT) AS pos, CAST(sum(neg) OVER arrived AS BIGINT) AS neg
        FROM titled_reviews JOIN review_hits USING (row_id)
        WINDOW arrived AS (PARTITION BY title ORDER BY loaded_at, row_id))
    WHERE pos + neg >= 50 QUALIFY n_reviews = min(n_reviews) OVER (PARTITION BY title)"""
)


def stream_review_files(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the review files in `file_id` order and return their cleaned and scored records."""
    tables = Tables(spark, folder)
    output = create_scratch_folder(spark, "ingest")
    job_factory = partial(ingest.review_file_job, output=output, lexicon=tables.lexicon)
    return replay(tables.read("csv_files"), col("file_id"), job_factory)
