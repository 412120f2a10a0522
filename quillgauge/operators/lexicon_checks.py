"""Lexicon validation: compare lexicon words with star ratings, surrounding tokens and author labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    lower,
    min_by,
    posexplode_outer,
    struct,
    when,
)

from quillgauge.functions.basics import once
from quillgauge.functions.lexicon import DEFAULT_LEXICON, AnyLexicon
from quillgauge.functions.scores import (
    exact,
    label_counts,
    sentiment_label,
    mean_score,
    sentiment_score,
)
from quillgauge.functions.text import to_number
from quillgauge.functions.tokens import tokenize
from quillgauge.operators.catalogue import count_credits
from quillgauge.operators.ranking import top_per_group
from quillgauge.operators.relational import skew_join
from quillgauge.operators.sentiment import (
    polarity_count_columns,
    titled_reviews,
    with_hits,
)
from quillgauge.operators.words import word_counts


def sentiment_by_stars(
    reviews: DataFrame, lexicon: AnyLexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Aggregate review sentiment by `stars`. Ratings other than the integers 1 to 5 are grouped under 0."""
    stars = coalesce(
        array_position(lit([1.0, 2.0, 3.0, 4.0, 5.0]), to_number("review_score")),
        lit(0),
    )
    pos, neg = col("pos"), col("neg")
    return (
        with_hits(reviews, lexicon)
        .groupBy(stars.cast("int").alias("stars"))
        .agg(
            count("*").alias("n_reviews"),
            count_if(pos > neg).alias("n_positive"),
            count_if(neg > pos).alias("n_negative"),
            count_if((pos == neg) & (pos > 0)).alias("n_balanced"),
            count_if(pos + neg == 0).alias("n_no_hits"),
            F.sum(pos).alias("pos"),
            F.sum(neg).alias("neg"),
        )
    )


def explode_tokens_with_context(reviews: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode reviews into one row per token (`word`), with the tokens `before` and `after` it.

    A review without tokens yields one row with nulls in these columns.
    """
    tokenized = reviews.select(
        *keep_columns, once(tokenize("review_text")).alias("words")
    )
    exploded = tokenized.select(
        *keep_columns, "words", posexplode_outer("words").alias("position", "word")
    )
    position = col("position")
    return exploded.select(
        *keep_columns,
        "word",
        get("words", position - 1).alias("before"),
        get("words", position + 1).alias("after")
    )


def word_contexts(
    reviews: DataFrame, lexicon: AnyLexicon = DEFAULT_LEXICON, k: int = 10
) -> DataFrame:
    """Return the `k` most frequent adjacent tokens on each `side` of each lexicon word."""
    hits = lexicon.with_polarity(explode_tokens_with_context(reviews)).where(
        col("polarity").isNotNull()
    )
    neighbours = hits.unpivot("word", ["before", "after"], "side", "neighbour").where(
        col("neighbour").isNotNull()
    )
    counts = neighbours.groupBy("word", "side", "neighbour").agg(count("*").alias("n"))
    return top_per_group(counts, ["word", "side"], k, desc("n"), "neighbour")


def substring_vs_token_counts(
    reviews: DataFrame, lexicon: AnyLexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Count the reviews containing each lexicon word as a substring and as a whole token.

    `top_longer_word` is the most frequent longer token that contains the word.
    """
    lowercased = reviews.select(once(lower("review_text")).alias("text"))
    matches = lexicon.words_within(lowercased, "text").select(
        "word", lit(False).alias("is_token")
    )
    tokens = lowercased.select(
        explode(array_distinct(tokenize("text"))).alias("word"),
        lit(True).alias("is_token"),
    )
    matches = matches.unionByName(
        lexicon.with_polarity(tokens)
        .where(col("polarity").isNotNull())
        .drop("polarity")
    )
    counts = matches.groupBy("word").agg(
        count_if(~col("is_token")).alias("n_substring"),
        count_if("is_token").alias("n_token"),
    )
    top_longer_words = (
        lexicon.words_within(
            word_counts(reviews).withColumnRenamed("word", "token"), "token"
        )
        .where(col("token") != col("word"))
        .groupBy("word")
        .agg(min_by("token", struct(-col("n"), "token")).alias("top_longer_word"))
    )
    lexicon_words = lexicon.to_table(reviews.sparkSession).select("word")
    return (
        lexicon_words.join(counts, "word", "left")
        .fillna(0)
        .join(top_longer_words, "word", "left")
    )


def word_leverage(
    books: DataFrame, reviews: DataFrame, lexicon: AnyLexicon = DEFAULT_LEXICON
) -> DataFrame:
    """For each lexicon word, count the authors whose label would change without it, in total and by new label.

    Instead of reclassifying once per word, this computes each word's leave-one-out score delta per title and
    adds the deltas to the author totals. Each author's window holds at most one row per word plus a baseline row.
    """
    author_deltas = (
        skew_join(
            count_credits(books), _compute_title_score_deltas(reviews, lexicon), "title"
        )
        .groupBy("author", "word")
        .agg(
            F.sum(exact("amount", "n_credits")).alias("amount"),
            F.sum("n_credits").alias("n_books"),
        )
    )

    def get_baseline(column: str) -> Column:
        return F.max(when(col("word").isNull(), col(column))).over(
            Window.partitionBy("author")
        )

    baseline_total = get_baseline("amount")
    n_books = get_baseline("n_books")
    relabelled = author_deltas.select(
        "word",
        sentiment_label(mean_score(baseline_total, n_books)).alias("usual_label"),
        sentiment_label(mean_score(baseline_total + col("amount"), n_books)).alias(
            "label"
        ),
    )
    label_changes = (
        relabelled.where(col("label") != col("usual_label"))
        .groupBy("word")
        .agg(count("*").alias("n_changed"), *label_counts(prefix="n_to_"))
    )
    return (
        lexicon.to_table(reviews.sparkSession)
        .join(label_changes, "word", "left")
        .fillna(0)
    )


def _compute_title_score_deltas(reviews: DataFrame, lexicon: AnyLexicon) -> DataFrame:
    """Compute the change (`amount`) in each title's score when each `word` is excluded.

    Rows with a null `word` hold the baseline score instead.
    """
    counts = (
        lexicon.hit_rows(titled_reviews(reviews), "review_text")
        .groupBy("title", "word", "polarity")
        .count()
    )
    pos, neg = polarity_count_columns().values()
    total_pos, total_neg = (
        F.sum(column).over(Window.partitionBy("title")) for column in (pos, neg)
    )
    score = exact(sentiment_score(total_pos, total_neg))
    delta = exact(sentiment_score(total_pos - pos, total_neg - neg)) - score
    return counts.select(
        "title",
        "word",
        when(col("word").isNull(), score).otherwise(delta).alias("amount"),
    )
