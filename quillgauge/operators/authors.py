"""Author scoring and labelling. An author's score is the unweighted mean of their credits' scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from quillgauge.functions.basics import sum_or_zero
from quillgauge.functions.lexicon import DEFAULT_LEXICON, AnyLexicon
from quillgauge.functions.scores import exact, label_counts, sentiment_label, mean_score
from quillgauge.operators.catalogue import (
    explode_credits,
    get_distinct_authors,
    latest_per_title,
)
from quillgauge.operators.relational import require_columns, skew_join, union_all
from quillgauge.operators.sentiment import title_scores, filter_by_min_hits


def score_credits(
    credits: DataFrame, scored_titles: DataFrame, keep_unreviewed: bool = False
) -> DataFrame:
    """Join each credit to its title's `score`. Every co-author receives the full score.

    With `keep_unreviewed`, credits for unreviewed titles are kept with a null score.
    """
    return skew_join(
        credits,
        scored_titles.select("title", "score"),
        "title",
        "left" if keep_unreviewed else "inner",
    )


def compute_author_scores(
    credits: DataFrame, scored_titles: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each credited author's mean `score` over their `n_books` scored credits. Both are 0 if there are none.

    Rows of `credits` are weighted by `n_credits` if that column is present, and count once otherwise.
    """
    weight = col("n_credits") if "n_credits" in credits.columns else lit(1)
    totals = (
        score_credits(credits, scored_titles, keep_unreviewed=True)
        .groupBy(*by, "author")
        .agg(
            F.sum(exact("score", weight)).alias("total"),
            sum_or_zero(when(col("score").isNotNull(), weight)).alias("n_books"),
        )
    )
    return totals.select(
        *by,
        "author",
        coalesce(mean_score("total", "n_books"), lit(0.0)).alias("score"),
        "n_books",
    )


def with_label(scores: DataFrame, column: str = "score") -> DataFrame:
    """Add a sentiment `label` based on the sign of the score column."""
    return scores.withColumn("label", sentiment_label(column))


def classify_authors(
    books: DataFrame,
    reviews: DataFrame,
    lexicon: AnyLexicon = DEFAULT_LEXICON,
    list_rule: str = "literal",
    skip_hitless: bool = False,
    latest_only: bool = False,
) -> DataFrame:
    """Return `author`, `score`, `n_books` and `label` for every author in the catalogue.

    With `skip_hitless`, reviewed titles with no lexicon hits are excluded from the mean instead of counting as 0.
    With `latest_only`, only the latest row of a duplicated title is scored; the authors of the other rows
    still appear in the output.
    """
    require_columns(
        books,
        ["title", "authors", *(["row_id"] if latest_only else [])],
        "The book table",
    )
    require_columns(reviews, ["title", "review_text"], "The review table")
    scored_titles = title_scores(reviews, lexicon)
    if skip_hitless:
        scored_titles = filter_by_min_hits(scored_titles, 1)
    if latest_only:
        latest_credits = explode_credits(
            latest_per_title(books, ("authors",)), list_rule
        )
        credits = union_all([latest_credits, get_distinct_authors(books, list_rule)])
    else:
        credits = explode_credits(books, list_rule)
    return with_label(compute_author_scores(credits, scored_titles))


def relabel(
    authors: DataFrame, credits: DataFrame, scored_titles: DataFrame
) -> DataFrame:
    """Recompute scores and labels for the given authors only, using all their credits."""
    author_credits = skew_join(
        credits, authors.select("author").distinct(), "author", "left_semi"
    )
    return with_label(compute_author_scores(author_credits, scored_titles))


def find_label_changes(old_labels: DataFrame, new_labels: DataFrame) -> DataFrame:
    """Return the authors who are new or whose label changed, with their old and new labels and scores."""
    before, after = (
        df.select(
            "author",
            col("label").alias(f"{prefix}_label"),
            col("score").alias(f"{prefix}_score"),
        )
        for prefix, df in (("old", old_labels), ("new", new_labels))
    )
    changed = after.join(before, "author", "left").where(
        ~col("new_label").eqNullSafe(col("old_label"))
    )
    return changed.select("author", "old_label", "new_label", "old_score", "new_score")


def filter_authors_by_label(labelled_authors: DataFrame, label: str) -> DataFrame:
    """Return the names of the authors with the given label."""
    return labelled_authors.where(col("label") == label).select("author")


def summarize_labels(labelled_authors: DataFrame) -> DataFrame:
    """Return a single row of author counts: in total, with at least one scored book, and per label."""
    return labelled_authors.agg(
        count("*").alias("n_authors"),
        count_if(col("n_books") > 0).alias("n_with_data"),
        *label_counts(),
    )
