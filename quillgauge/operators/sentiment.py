"""Review and title sentiment based on lexicon matches (hits) in the review text. Star ratings are not used."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    format_string,
    greatest,
    least,
    lit,
    row_number,
    when,
)

from quillgauge.functions.basics import sum_or_zero
from quillgauge.functions.lexicon import DEFAULT_LEXICON, AnyLexicon
from quillgauge.functions.scores import ratio, sentiment_score
from quillgauge.functions.text import has_text, truncate_text, squeeze, tidy
from quillgauge.functions.tokens import token_count
from quillgauge.operators.ranking import top, top_per_group
from quillgauge.operators.relational import union_all
from quillgauge.sources.storage import materialize

# Minimum number of lexicon hits required for a title to be ranked.
MIN_HITS = 50
# Maximum number of title characters displayed in reports.
TITLE_WIDTH = 57


def with_hits(reviews: DataFrame, lexicon: AnyLexicon = DEFAULT_LEXICON) -> DataFrame:
    """Add `pos` and `neg` hit counts to each review. A compiled lexicon avoids a shuffle."""
    return lexicon.with_hits(reviews, "review_text")


def review_sentiment(
    reviews: DataFrame, lexicon: AnyLexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Return the token count, hit counts and sentiment score for each review."""
    return with_hits(reviews, lexicon).select(
        "row_id",
        token_count("review_text").alias("n_tokens"),
        "pos",
        "neg",
        sentiment_score().alias("score"),
    )


def titled_reviews(reviews: DataFrame) -> DataFrame:
    """Filter to reviews with a non-blank title and text, and normalize whitespace in the title."""
    return reviews.where(has_text("title") & has_text("review_text")).withColumn(
        "title", squeeze("title")
    )


def count_hits_by_title(
    reviews: DataFrame, lexicon: AnyLexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Compute `n_reviews`, `pos` and `neg` per title, in batch or streaming. Only partial sums are shuffled."""
    return sum_by_title(lexicon.summands(titled_reviews(reviews), "review_text"))


def sum_by_title(review_counts: DataFrame) -> DataFrame:
    """Sum the review-level `n_texts`, `pos` and `neg` counts by title."""
    return review_counts.groupBy("title").agg(
        F.sum("n_texts").alias("n_reviews"),
        F.sum("pos").alias("pos"),
        F.sum("neg").alias("neg"),
    )


def with_score(counts: DataFrame) -> DataFrame:
    """Add the `total` hit count and sentiment `score`, computed from `pos` and `neg`."""
    return counts.withColumns(
        {"total": col("pos") + col("neg"), "score": sentiment_score()}
    )


def title_scores(
    reviews: DataFrame, lexicon: AnyLexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Score each reviewed title from the summed hit counts of its reviews. Titles with no hits score 0."""
    return with_score(count_hits_by_title(reviews, lexicon))


def filter_by_min_hits(titles: DataFrame, min_hits: int = MIN_HITS) -> DataFrame:
    """Return the scored titles with at least `min_hits` hits."""
    return titles.where(col("total") >= min_hits)


def get_best_titles(
    titles: DataFrame, k: int = 10, min_hits: int = MIN_HITS
) -> DataFrame:
    return top(filter_by_min_hits(titles, min_hits), k, desc("score"), "title")


def get_worst_titles(
    titles: DataFrame, k: int = 10, min_hits: int = MIN_HITS
) -> DataFrame:
    """Return the `k` lowest-scoring titles. Their scores are not necessarily negative."""
    return top(filter_by_min_hits(titles, min_hits), k, "score", "title")


def get_best_and_worst_titles(
    titles: DataFrame, k: int = 10, groups: tuple[str, ...] = ()
) -> DataFrame:
    """Return the top and bottom `k` titles by score, overall or per group, with `side` set to best or worst."""
    titles_by_side = titles.withColumn("side", explode(lit(["best", "worst"])))
    sort_key = when(col("side") == "best", col("score")).otherwise(-col("score"))
    return top_per_group(titles_by_side, [*groups, "side"], k, sort_key.desc(), "title")


def with_report_columns(titles: DataFrame) -> DataFrame:
    """Add the `short_title` and signed `score_text` display columns used in reports."""
    return titles.withColumns(
        {
            "short_title": truncate_text("title", TITLE_WIDTH),
            "score_text": format_string("%+.2f", "score"),
        }
    )


def title_rankings(
    titles: DataFrame, k: int = 10, min_hits: int = MIN_HITS
) -> DataFrame:
    """Build a report of the best and worst titles with at least `min_hits` hits."""
    return with_report_columns(
        get_best_and_worst_titles(
            filter_by_min_hits(titles, min_hits).drop("n_reviews"), k
        )
    )


def get_top_titles_by_hits(titles: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` titles with the most hits, including their positive-to-negative `ratio`."""
    counts = filter_by_min_hits(titles, 1).select("title", "pos", "neg", "total")
    return top(counts, k, desc("total"), "title").withColumn(
        "ratio", ratio("pos", "neg")
    )


def lexicon_counts(
    reviews: DataFrame, lexicon: AnyLexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Return each lexicon word with its count `n` (possibly 0) and its rank `place` within its polarity."""
    return _rank_words_by_polarity(
        lexicon.hit_rows(reviews, "review_text").groupBy("word").count(), lexicon
    )


def polarity_totals(
    reviews: DataFrame, lexicon: AnyLexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Return one row with the total hits per polarity, the `dominant` polarity and its `ratio` to the other."""
    return _compute_polarity_totals(lexicon.summands(reviews, "review_text"))


def sentiment_report(
    reviews: DataFrame, lexicon: AnyLexicon = DEFAULT_LEXICON, k: int = 10
) -> DataFrame:
    """Build a report with `lexicon_counts`, `polarity_totals` and `get_top_titles_by_hits` sections in one scan."""
    hits = lexicon.hit_rows(
        reviews.select(tidy("title").alias("title"), "review_text"), "review_text"
    )
    counts = materialize(hits.groupBy("title", "word", "polarity").count()).withColumns(
        polarity_count_columns()
    )
    ranked_words = _rank_words_by_polarity(counts, lexicon).where(
        col("polarity").isin("positive", "negative")
    )
    title_counts = (
        counts.where("title IS NOT NULL")
        .groupBy("title")
        .sum("pos", "neg")
        .toDF("title", "pos", "neg")
    )
    sections = [
        ranked_words.selectExpr(
            "polarity AS section", "place", "word AS name", "n AS total"
        ),
        _compute_polarity_totals(counts).selectExpr(
            "*",
            "'totals' AS section",
            "1 AS place",
            "dominant AS name",
            "pos + neg AS total",
        ),
        get_top_titles_by_hits(with_score(title_counts), k).selectExpr(
            "*", "'titles' AS section", "title AS name"
        ),
    ]
    return union_all(sections).select(
        "section", "place", "name", "pos", "neg", "total", "ratio"
    )


def polarity_count_columns() -> dict[str, Column]:
    """Return column expressions that assign a word's `count` to `pos` or `neg` based on its `polarity`."""
    polarities = {"pos": "positive", "neg": "negative"}
    return {
        name: when(col("polarity") == polarity, col("count")).otherwise(0)
        for name, polarity in polarities.items()
    }


def _rank_words_by_polarity(counts: DataFrame, lexicon: AnyLexicon) -> DataFrame:
    combined = union_all(
        [counts.where("word IS NOT NULL"), lexicon.to_table(counts.sparkSession)]
    )
    totals = combined.groupBy("word").agg(
        F.max("polarity").alias("polarity"), sum_or_zero("count").alias("n")
    )
    return totals.withColumn(
        "place",
        row_number().over(Window.partitionBy("polarity").orderBy(desc("n"), "word")),
    )


def _compute_polarity_totals(hits: DataFrame) -> DataFrame:
    totals = hits.agg(sum_or_zero("pos").alias("pos"), sum_or_zero("neg").alias("neg"))
    dominant_ratio = ratio(greatest("pos", "neg"), least("pos", "neg"))
    return totals.withColumns(
        {"dominant": _dominant_polarity(), "ratio": dominant_ratio}
    )


def _dominant_polarity() -> Column:
    net_hits = col("pos") - col("neg")
    return (
        when(net_hits > 0, "positive").when(net_hits < 0, "negative").otherwise("tie")
    )
