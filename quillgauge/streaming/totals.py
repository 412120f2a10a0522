"""Streaming aggregations of reviews: counts, scores and labels.

No watermark is set because a review may arrive years late and must still be counted. The state per key is only a
few numbers, and rows for a hot key are partially aggregated before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    unix_micros,
    when,
)

from quillgauge.functions.basics import utc_month
from quillgauge.functions.lexicon import DEFAULT_LEXICON, AnyLexicon
from quillgauge.functions.scores import exact, mean_score
from quillgauge.functions.text import contains_keyword
from quillgauge.jobs.incremental import AUTHORS, CREDITS, WORD_COUNTS
from quillgauge.jobs.labelling import SUMMARY_SCHEMA
from quillgauge.operators.authors import with_label
from quillgauge.operators.catalogue import count_credits
from quillgauge.operators.matching import (
    ALL_LABELS,
    summarize_matches,
    with_match_pct,
    with_match_flag,
)
from quillgauge.operators.relational import skew_join, union_all
from quillgauge.operators.sentiment import title_scores
from quillgauge.operators.words import DEFAULT_KEYWORD, word_counts
from quillgauge.sources.storage import materialize
from quillgauge.sources.store import Batch, Store, Table, upsert
from quillgauge.streaming.runner import StreamJob, create_store_job

TITLE_SCORES = Table(
    "titles",
    "title string, n_reviews bigint, pos bigint, neg bigint, total bigint, score double",
    upsert("title"),
)
MONTHS = Table(
    "months",
    "review_month string, n_reviews bigint, n_keyword bigint, n_late bigint, pos bigint, neg bigint",
    upsert("review_month"),
)
MATCHED_AUTHORS = Table(
    "authors", f"{AUTHORS.schema}, matched boolean", upsert("author")
)
SCORE_SUMS = Table(
    "sums", "author string, total decimal(36, 18), n_books bigint", upsert("author")
)
SUMMARY = Table("summary", SUMMARY_SCHEMA, upsert("label"))

_MICROSECONDS_PER_HOUR = 3_600_000_000


def word_count_job(reviews: DataFrame, output: str, rule: str = "ascii") -> StreamJob:
    """Create a job that maintains word counts. Each batch adds its own counts, so no vocabulary state is held."""
    return create_store_job(
        reviews.select("review_text"),
        output,
        [WORD_COUNTS],
        lambda batch, batch_df: batch.add(WORD_COUNTS, word_counts(batch_df, rule)),
    )


def title_score_job(
    reviews: DataFrame, output: str, lexicon: AnyLexicon = DEFAULT_LEXICON
) -> StreamJob:
    """Create a job that maintains title scores. Each batch upserts the titles that it changed."""
    return create_store_job(title_scores(reviews, lexicon), output, [TITLE_SCORES])


def monthly_sentiment_job(
    reviews: DataFrame,
    output: str,
    lexicon: AnyLexicon = DEFAULT_LEXICON,
    keyword: str = DEFAULT_KEYWORD,
    late_after_hours: int = 720,
) -> StreamJob:
    """Create a job that maintains totals per UTC event-time month. A late review updates the month it belongs to."""
    delay_micros = unix_micros("loaded_at") - unix_micros("review_time")
    flag_columns = {
        "has_keyword": contains_keyword("review_text", keyword),
        "is_late": delay_micros > late_after_hours * _MICROSECONDS_PER_HOUR,
    }
    is_review = col("n_texts") > 0
    monthly_totals = (
        lexicon.summands(
            reviews.where(col("review_time").isNotNull()).withColumns(flag_columns),
            "review_text",
        )
        .groupBy(utc_month("review_time").alias("review_month"))
        .agg(
            count_if(is_review).alias("n_reviews"),
            count_if(is_review & col("has_keyword")).alias("n_keyword"),
            count_if(is_review & col("is_late")).alias("n_late"),
            F.sum("pos").alias("pos"),
            F.sum("neg").alias("neg"),
        )
    )
    return create_store_job(monthly_totals, output, [MONTHS])


def author_label_job(
    reviews: DataFrame,
    books: DataFrame,
    profiles: DataFrame,
    output: str,
    lexicon: AnyLexicon = DEFAULT_LEXICON,
) -> StreamJob:
    """Create a job that maintains author labels, profile matches and the match summary for a static catalogue.

    The catalogue and the profiles are read once, when the output folder is new. Each batch then applies its title
    score deltas to the per-author sums, and the resulting label changes to the summary. Only the stored rows
    affected by the batch are shuffled.
    """
    tables = [MATCHED_AUTHORS, SUMMARY, TITLE_SCORES, CREDITS, SCORE_SUMS]

    def load_catalogue(batch: Batch) -> None:
        authors = batch.add(CREDITS, count_credits(books)).select("author").distinct()
        unreviewed = with_label(
            authors.withColumns({"score": lit(0.0), "n_books": lit(0).cast("bigint")})
        )
        flagged = materialize(with_match_flag(unreviewed, profiles, "full"))
        batch.add(MATCHED_AUTHORS, flagged.where("label IS NOT NULL"))
        batch.add(SUMMARY, summarize_matches(flagged))

    def process_batch(batch: Batch, changed_titles: DataFrame) -> None:
        sums = batch.add(
            SCORE_SUMS, _update_score_sums(batch, materialize(changed_titles))
        )
        before = materialize(batch.read(MATCHED_AUTHORS, sums.select("author")))
        rescored = with_label(
            sums.select(
                "author", mean_score("total", "n_books").alias("score"), "n_books"
            )
        )
        after = batch.add(
            MATCHED_AUTHORS, rescored.join(before.select("author", "matched"), "author")
        )
        batch.add(SUMMARY, _update_summary(batch.read(SUMMARY), before, after))

    Store(reviews.sparkSession, output, *tables).apply("catalogue", load_catalogue)
    return create_store_job(
        title_scores(reviews, lexicon), output, tables, process_batch
    )


def read_current_summary(spark: SparkSession, output: str) -> DataFrame:
    """Read the match summary that `author_label_job` maintains in `output`."""
    return Store(spark, output).read(SUMMARY)


def _update_score_sums(batch: Batch, titles: DataFrame) -> DataFrame:
    """Upsert the changed title scores and return the updated score sums for their authors."""
    old_scores = batch.read(TITLE_SCORES, titles.select("title")).select(
        "title", col("score").alias("old")
    )
    score_changes = batch.add(TITLE_SCORES, titles).join(old_scores, "title", "left")
    deltas = skew_join(
        batch.read(CREDITS, titles.select("title")), score_changes, "title"
    ).select(
        "author",
        exact(exact("score") - coalesce(exact("old"), lit(0)), "n_credits").alias(
            "total"
        ),
        when(col("old").isNull(), col("n_credits")).alias("n_books"),
    )
    deltas = materialize(deltas)
    by_author = union_all(
        [deltas, batch.read(SCORE_SUMS, deltas.select("author"))]
    ).groupBy("author")
    return by_author.agg(
        F.sum("total").cast("decimal(36, 18)").alias("total"),
        F.sum("n_books").alias("n_books"),
    )


def _update_summary(
    summary: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return the match summary with the author rows in `before` subtracted and those in `after` added."""
    signed = union_all(
        [before.withColumn("n_authors", lit(-1)), after.withColumn("n_authors", lit(1))]
    )
    n_matched = when(col("matched"), col("n_authors")).alias("n_matched")
    deltas = signed.select(
        explode(array("label", lit(ALL_LABELS))).alias("label"), "n_authors", n_matched
    )
    totals = (
        F.sum(name).alias(name) for name in ("n_authors", "n_matched", "n_profiles")
    )
    return with_match_pct(union_all([summary, deltas]).groupBy("label").agg(*totals))
