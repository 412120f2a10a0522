"""Streaming alerts triggered by incoming reviews, each appended exactly once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from quillgauge.functions.lexicon import DEFAULT_LEXICON, AnyLexicon
from quillgauge.functions.scores import sentiment_score
from quillgauge.operators.catalogue import title_authors
from quillgauge.operators.ranking import top_per_group
from quillgauge.operators.relational import skew_join
from quillgauge.operators.sentiment import (
    MIN_HITS,
    sum_by_title,
    titled_reviews,
    with_hits,
)
from quillgauge.operators.words import DEFAULT_KEYWORD, filter_by_keyword
from quillgauge.sources.storage import materialize
from quillgauge.sources.store import Batch, Store, Table, sum_by_key, upsert
from quillgauge.streaming.runner import StreamJob, create_store_job

ALERTS = Table("alerts", "row_id bigint, author string, title string")
TITLE_AUTHORS = Table("title_authors", "title string, author string")
ANNOUNCEMENTS = Table(
    "announcements",
    "title string, row_id bigint, n_reviews bigint, pos bigint, neg bigint, score double",
)
RUNNING_COUNTS = Table(
    "titles",
    "title string, n_reviews bigint, pos bigint, neg bigint",
    sum_by_key("title"),
)
LATEST_ARRIVALS = Table(
    "arrivals",
    "title string, last struct<loaded_at: timestamp, row_id: bigint>",
    upsert("title"),
)


def keyword_alert_job(
    reviews: DataFrame, books: DataFrame, output: str, keyword: str = DEFAULT_KEYWORD
) -> StreamJob:
    """Create a job that emits one alert per author of a book whenever a review of it contains the keyword.

    The catalogue is read only once, when the output folder is initialized.
    """
    store = Store(reviews.sparkSession, output)
    store.apply(
        "catalogue", lambda batch: batch.add(TITLE_AUTHORS, title_authors(books))
    )
    matching_reviews = titled_reviews(filter_by_keyword(reviews, keyword)).select(
        "row_id", "title"
    )

    def write_alerts(batch: Batch, batch_df: DataFrame) -> None:
        batch.add(
            ALERTS, skew_join(batch_df, store.read(TITLE_AUTHORS, n_batches=1), "title")
        )

    return create_store_job(matching_reviews, output, [ALERTS], write_alerts)


def support_reached_job(
    reviews: DataFrame,
    output: str,
    lexicon: AnyLexicon = DEFAULT_LEXICON,
    min_hits: int = MIN_HITS,
) -> StreamJob:
    """Create a job that emits one announcement per title, at the review where it reaches the ranking threshold.

    Reviews are ordered by `loaded_at`, then `row_id`. Each batch is sorted, so a backlog may be unordered if it
    arrives in a single batch. If a later batch contains a review older than its title's latest, the job fails before
    writing anything, because announcements can't be retracted.
    """

    def write_announcements(batch: Batch, batch_df: DataFrame) -> None:
        scored_df = materialize(
            with_hits(batch_df, lexicon)
            .drop("review_text")
            .withColumn("n_texts", lit(1))
        )
        bounds = materialize(
            scored_df.groupBy("title").agg(
                F.min("arrival").alias("first"), F.max("arrival").alias("last")
            )
        )
        titles = bounds.select("title")
        late_row = (
            bounds.drop("last")
            .join(batch.read(LATEST_ARRIVALS, titles), "title")
            .where("first < last")
            .first()
        )
        if late_row:
            raise ValueError(
                f"Review {late_row.first.row_id} of {late_row.title!r} came after review {late_row.last.row_id}, which was "
                "loaded later. Run the job into a new folder to take all reviews in order."
            )
        batch.add(
            ANNOUNCEMENTS,
            threshold_crossings(
                scored_df, batch.read(RUNNING_COUNTS, titles), min_hits
            ),
        )
        batch.add(RUNNING_COUNTS, sum_by_title(scored_df))
        batch.add(LATEST_ARRIVALS, bounds.drop("first"))

    arrivals = titled_reviews(reviews).select(
        "title", struct("loaded_at", "row_id").alias("arrival"), "review_text"
    )
    return create_store_job(
        arrivals,
        output,
        [ANNOUNCEMENTS, RUNNING_COUNTS, LATEST_ARRIVALS],
        write_announcements,
    )


def threshold_crossings(
    scored_df: DataFrame, prior_counts: DataFrame, min_hits: int
) -> DataFrame:
    """Return each title's running counts, starting from `prior_counts`, at the review that first reaches `min_hits`.

    That review must be among the title's first `min_hits` reviews with a hit. Only those are sorted,
    regardless of how many reviews the title has in the batch; the rest are just counted.
    """
    hits = col("pos") + col("neg")
    candidates = top_per_group(
        scored_df.where(hits > 0), ["title"], min_hits, "arrival"
    )
    joined = candidates.join(
        prior_counts.toDF("title", "old_reviews", "old_pos", "old_neg"), "title", "left"
    ).fillna(0)
    arrival_window = Window.partitionBy("title").orderBy("arrival")
    running_counts = joined.select(
        "title",
        "old_reviews",
        col("arrival").alias("crossing"),
        hits.alias("own_hits"),
        *(
            (col(f"old_{name}") + F.sum(name).over(arrival_window)).alias(name)
            for name in ("pos", "neg")
        ),
    )
    crossings = running_counts.where(
        (hits >= min_hits) & (hits - col("own_hits") < min_hits)
    )
    return (
        skew_join(scored_df.select("title", "arrival"), crossings, "title")
        .where(col("arrival") <= col("crossing"))
        .groupBy("title", col("crossing.row_id").alias("row_id"), "pos", "neg")
        .agg((F.max("old_reviews") + count("*")).alias("n_reviews"))
        .withColumn("score", sentiment_score())
    )
