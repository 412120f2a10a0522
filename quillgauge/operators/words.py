"""Word counts and keyword search on `review_text`. Includes all reviews, even duplicate and untitled ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    least,
    lit,
    posexplode,
    size,
    split,
    struct,
    when,
)

from quillgauge.functions.basics import once
from quillgauge.functions.text import contains_keyword
from quillgauge.functions.tokens import TOKEN_RULES, tokenize
from quillgauge.operators.ranking import nth_smallest, top, top_per_group
from quillgauge.operators.relational import union_all

DEFAULT_KEYWORD = "bad"


def filter_by_keyword(reviews: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Return reviews whose text contains the keyword, using a case-insensitive substring match."""
    return reviews.where(contains_keyword("review_text", keyword))


def count_keyword_matches(
    reviews: DataFrame, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Return one row with the `keyword`, the matching review count `n_matching` and the total `n_reviews`."""
    return reviews.agg(
        lit(keyword).alias("keyword"),
        count_if(contains_keyword("review_text", keyword)).alias("n_matching"),
        count("*").alias("n_reviews"),
    )


def tokens(reviews: DataFrame, rule: str = "ascii") -> DataFrame:
    """Explode reviews into one row per token, with `row_id`, 1-based `position` and `word`."""
    exploded = reviews.select(
        "row_id", posexplode(tokenize("review_text", rule)).alias("position", "word")
    )
    return exploded.withColumn("position", col("position") + 1)


def word_counts(
    reviews: DataFrame, rule: str = "ascii", by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences `n` of each `word`, optionally grouped by the low-cardinality columns in `by`."""
    words = _count_raw_tokens(reviews, by).select(
        *by, explode(tokenize("chunk", rule)).alias("word"), "n"
    )
    return words.groupBy(*by, "word").agg(F.sum("n").alias("n"))


def get_top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most frequent words in `counts`, breaking ties by word in ascending order."""
    return top(counts, k, desc("n"), "word")


def top_words(reviews: DataFrame, k: int = 10, rule: str = "ascii") -> DataFrame:
    return get_top_words(word_counts(reviews, rule), k)


def merge_counts(*counts: DataFrame) -> DataFrame:
    """Sum word counts across batches."""
    return union_all(counts).groupBy("word").agg(F.sum("n").alias("n"))


def vocabulary(reviews: DataFrame) -> DataFrame:
    """Return each `word` with its total count `n` and document frequency `n_reviews`.

    Each review's distinct words are appended to its token array and counted separately, which avoids shuffling
    every (word, review) pair.
    """
    tokenized = reviews.select(once(tokenize("review_text")).alias("words"))
    exploded = tokenized.select(
        size("words").alias("n_tokens"),
        posexplode(concat("words", array_distinct("words"))).alias("position", "word"),
    )
    is_token = col("position") < col("n_tokens")
    return exploded.groupBy("word").agg(
        count_if(is_token).alias("n"), count_if(~is_token).alias("n_reviews")
    )


def count_words_by_token_rule(reviews: DataFrame) -> DataFrame:
    """Return each word produced by any tokenization rule, with one `n_<rule>` count column per rule."""
    tokens_by_rule = array(
        *(
            struct(lit(rule).alias("rule"), tokenize("chunk", rule).alias("words"))
            for rule in TOKEN_RULES
        )
    )
    words = (
        _count_raw_tokens(reviews)
        .select(inline(tokens_by_rule), "n")
        .select("rule", explode("words").alias("word"), "n")
    )
    return words.groupBy("word").agg(
        *(
            F.sum(when(col("rule") == rule, col("n")).otherwise(0)).alias(f"n_{rule}")
            for rule in TOKEN_RULES
        )
    )


def get_top_words_by_row_limit(
    reviews: DataFrame, limits: Sequence[int], k: int = 10, rule: str = "unicode"
) -> DataFrame:
    """For each limit, return the top words in the first `row_limit` reviews, ordered by `row_id`.

    `n_rows` is the actual number of reviews included. The text is scanned once, up to the largest limit.
    """
    cutoff_ids = nth_smallest(reviews, "row_id", limits)
    matching_limits = [
        when(col("row_id") <= lit(cutoff_ids[limit]), lit(limit).cast("bigint"))
        for limit in cutoff_ids
    ]
    limited_reviews = reviews.where(col("row_id") <= lit(cutoff_ids[max(limits)]))
    # Count each review under the smallest limit that includes it, then roll the counts up into all larger limits.
    counts = word_counts(
        limited_reviews.withColumn("smallest", array_min(array(*matching_limits))),
        rule,
        by=["smallest"],
    )
    exploded_counts = counts.withColumn(
        "row_limit", explode(lit(list(cutoff_ids)).cast("array<bigint>"))
    )
    counts_within_limit = exploded_counts.where(col("row_limit") >= col("smallest"))
    totals = counts_within_limit.groupBy("row_limit", "word").agg(F.sum("n").alias("n"))
    n_rows = least("row_limit", reviews.agg(count("*")).scalar())
    return top_per_group(totals, ["row_limit"], k, desc("n"), "word").withColumn(
        "n_rows", n_rows
    )


def _count_raw_tokens(reviews: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count raw space-delimited tokens, such as `Good,` or `isn't`.

    Tokens never span a space, and splitting on spaces needs no regex. Applying the tokenizer to each distinct
    raw token afterwards, rather than to each review, halves the runtime of a word count.
    """
    raw_tokens = reviews.select(*by, explode(split("review_text", " ")).alias("chunk"))
    return raw_tokens.groupBy(*by, "chunk").agg(count("*").alias("n"))
