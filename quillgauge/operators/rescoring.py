"""Alternative ways to score the same reviews, for measuring how sensitive scores and labels are to the method."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    regexp_extract,
    sha2,
    signum,
    sqrt,
    unhex,
    when,
)

from quillgauge.functions.basics import sum_or_zero, utc_year
from quillgauge.functions.lexicon import DEFAULT_LEXICON, AnyLexicon
from quillgauge.functions.scores import (
    CRITICAL_Z,
    exact,
    sentiment_label,
    mean_score,
    sentiment_score,
)
from quillgauge.functions.text import squeeze, strip
from quillgauge.functions.tokens import NEGATORS
from quillgauge.operators.authors import with_label
from quillgauge.operators.catalogue import count_credits, get_title_categories
from quillgauge.operators.lexicon_checks import explode_tokens_with_context
from quillgauge.operators.relational import skew_join
from quillgauge.operators.sentiment import (
    MIN_HITS,
    get_best_and_worst_titles,
    titled_reviews,
    with_hits,
    filter_by_min_hits,
)

_VOTES_PATTERN = r"\A([0-9]{1,15})/([0-9]{1,15})\z"


def pooled_author_labels(books: DataFrame, title_scores: DataFrame) -> DataFrame:
    """Label each author using the pooled hits of their distinct titles, alongside the baseline `label`."""
    n_books = F.sum(when(col("score").isNotNull(), col("n_credits")))
    pooled_hits = (
        skew_join(count_credits(books), title_scores, "title", "left")
        .groupBy("author")
        .agg(
            sentiment_label(
                mean_score(F.sum(exact("score", "n_credits")), n_books)
            ).alias("label"),
            sum_or_zero("pos").alias("pos"),
            sum_or_zero("neg").alias("neg"),
        )
    )
    relabelled = pooled_hits.withColumns(
        {
            "pooled_score": sentiment_score(),
            "pooled_label": sentiment_label(sentiment_score()),
        }
    )
    return relabelled.withColumn("changed", col("pooled_label") != col("label"))


def compute_label_confidence(books: DataFrame, title_scores: DataFrame) -> DataFrame:
    """Compute each reviewed author's score and whether their label is statistically supported (`is_certain`).

    A title's share of positive hits is modelled as a beta distribution with one pseudocount per polarity.
    This gives the author's `expected_score` and its 95% `margin` of error. A label is certain if the whole
    interval is on the same side of 0 as the score. A single title needs at least four hits of the same polarity.
    """
    alpha = col("pos") + 1.0
    beta = col("neg") + 1.0
    variance = 4 * alpha * beta / ((alpha + beta) ** 2 * (alpha + beta + 1))
    n_books = F.sum("n_credits")
    margin = CRITICAL_Z * sqrt(F.sum(variance * col("n_credits") ** 2)) / n_books
    authors = (
        skew_join(count_credits(books), title_scores, "title")
        .groupBy("author")
        .agg(
            mean_score(F.sum(exact("score", "n_credits")), n_books).alias("score"),
            F.sum("total").alias("n_hits"),
            mean_score(
                F.sum(exact(sentiment_score(alpha, beta), "n_credits")), n_books
            ).alias("expected_score"),
            margin.alias("margin"),
        )
    )
    return with_label(authors).withColumn(
        "is_certain", signum("score") * col("expected_score") > col("margin")
    )


def label_history(
    books: DataFrame, reviews: DataFrame, lexicon: AnyLexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Compute each author's score and label as of the end of every year in which one of their titles was reviewed.

    Titles contribute only yearly score deltas, so they need no rows for years without reviews. Both windows
    hold one row per year.
    """
    hit_counts = lexicon.summands(
        titled_reviews(reviews).where(col("review_time").isNotNull()), "review_text"
    )
    yearly_hits = hit_counts.groupBy(
        "title", utc_year("review_time").alias("review_year")
    ).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    title_window = Window.partitionBy("title").orderBy("review_year")
    title_scores = yearly_hits.withColumn(
        "score",
        exact(
            sentiment_score(
                F.sum("pos").over(title_window), F.sum("neg").over(title_window)
            )
        ),
    )
    previous_score = lag("score").over(title_window)
    delta = col("score") - coalesce(previous_score, lit(0))
    deltas = title_scores.select(
        "title",
        "review_year",
        delta.alias("move"),
        previous_score.isNull().alias("is_new"),
    )
    author_deltas = (
        skew_join(count_credits(books), deltas, "title")
        .groupBy("author", "review_year")
        .agg(
            F.sum(exact("move", "n_credits")).alias("move"),
            F.sum(when(col("is_new"), col("n_credits"))).alias("new_books"),
        )
    )
    author_window = Window.partitionBy("author").orderBy("review_year")
    n_books = F.sum("new_books").over(author_window)
    score = mean_score(F.sum("move").over(author_window), n_books)
    history = with_label(
        author_deltas.select(
            "author", "review_year", score.alias("score"), n_books.alias("n_books")
        )
    )
    return history.withColumn("previous_label", lag("label").over(author_window))


def rank_titles_by_category(
    books: DataFrame, title_scores: DataFrame, k: int = 10, min_hits: int = MIN_HITS
) -> DataFrame:
    """Return the `k` best and worst titles per category, among those with at least `min_hits` hits."""
    candidates = skew_join(
        get_title_categories(books), filter_by_min_hits(title_scores, min_hits), "title"
    )
    return get_best_and_worst_titles(
        candidates.select("category", "title", "total", "score"),
        k,
        groups=("category",),
    )


def negation_scores(
    reviews: DataFrame, lexicon: AnyLexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Score titles, flipping the polarity of each hit that directly follows a negator."""
    is_positive = col("polarity") == "positive"
    is_negative = col("polarity") == "negative"
    tokens = lexicon.with_polarity(
        explode_tokens_with_context(titled_reviews(reviews), "title")
    )
    # Keep each review's first row even if it is not a hit, so titles without hits are not dropped.
    filtered_tokens = tokens.where(is_positive | is_negative | col("before").isNull())
    is_negated = col("before").isin(*NEGATORS)
    counts = filtered_tokens.groupBy("title").agg(
        count_if(is_positive).alias("plain_pos"),
        count_if(is_negative).alias("plain_neg"),
        count_if(is_negated).alias("n_negated"),
        (count_if(is_negative & is_negated) - count_if(is_positive & is_negated)).alias(
            "gain"
        ),
    )
    pos = col("plain_pos") + col("gain")
    neg = col("plain_neg") - col("gain")
    return counts.select(
        "title",
        "n_negated",
        pos.alias("pos"),
        neg.alias("neg"),
        sentiment_score(pos, neg).alias("score"),
        sentiment_score("plain_pos", "plain_neg").alias("plain_score"),
    )


def compute_helpfulness_weighted_scores(
    reviews: DataFrame, lexicon: AnyLexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Compute each title's `score` and its `helpful_score`, which weights reviews by their helpfulness votes.

    A review with h helpful votes out of n has weight (h + 1) / (n + 2). Missing or invalid votes count as no votes.
    """
    helpful, votes = (
        regexp_extract(strip("helpfulness"), _VOTES_PATTERN, group).try_cast("double")
        for group in (1, 2)
    )
    has_valid_votes = (votes > 0) & (helpful <= votes)
    weighted_reviews = with_hits(titled_reviews(reviews), lexicon).withColumns(
        {
            "is_voted": has_valid_votes,
            "weight": when(has_valid_votes, (helpful + 1) / (votes + 2)).otherwise(0.5),
        }
    )
    weight = col("weight")
    return weighted_reviews.groupBy("title").agg(
        count("*").alias("n_reviews"),
        count_if("is_voted").alias("n_voted"),
        sentiment_score(F.sum("pos"), F.sum("neg")).alias("score"),
        sentiment_score(F.sum(weight * col("pos")), F.sum(weight * col("neg"))).alias(
            "helpful_score"
        ),
    )


def repeated_review_effect(
    reviews: DataFrame, lexicon: AnyLexicon = DEFAULT_LEXICON
) -> DataFrame:
    """For titles with duplicate reviews from the same user, compute the score before and after deduplication.

    Reviews are compared by SHA-256 digest to avoid shuffling the full text.
    """
    digest = unhex(sha2(squeeze("review_text"), 256)).alias("digest")
    deduplicated = (
        with_hits(titled_reviews(reviews), lexicon)
        .groupBy("title", "user_id", digest, "pos", "neg")
        .count()
    )
    n_copies = col("count")
    title_scores = deduplicated.groupBy("title").agg(
        F.sum(n_copies).alias("n_reviews"),
        count("*").alias("n_distinct"),
        sentiment_score(
            F.sum(col("pos") * n_copies), F.sum(col("neg") * n_copies)
        ).alias("score"),
        sentiment_score(F.sum("pos"), F.sum("neg")).alias("distinct_score"),
    )
    return title_scores.where(col("n_reviews") > col("n_distinct"))
