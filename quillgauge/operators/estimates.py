"""Approximate aggregations using bounded-size sketches and sampling, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    lower,
    map_from_arrays,
    md5,
    percentile_approx,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    unhex,
    when,
    xxhash64,
)

from quillgauge.functions.basics import sum_or_zero, deterministic_uniform, utc_year
from quillgauge.functions.lexicon import DEFAULT_LEXICON, AnyLexicon
from quillgauge.functions.scores import sentiment_score
from quillgauge.functions.tokens import token_count, tokenize
from quillgauge.operators.catalogue import get_credited_names, title_authors
from quillgauge.operators.matching import named_profiles
from quillgauge.operators.ranking import top_per_group
from quillgauge.operators.relational import skew_join, union_all
from quillgauge.operators.sentiment import title_scores, titled_reviews, with_hits
from quillgauge.sources.storage import materialize

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

# Log2 of the sketch sizes. The standard error is 0.8% for HyperLogLog and 0.4% for theta sketches.
_HLL_BITS = 14
_THETA_BITS = 16
# A quantile's rank error is at most the number of values divided by this.
_QUANTILE_ACCURACY = 10_000
# Sampling broadcasts a hash and a cutoff for at most this many titles; the remaining titles are read in full.
_MAX_CUTOFFS = 100_000


def estimate_frequent_words(
    reviews: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Return every word with a relative frequency of at least 1 / `inverse_support`, and none below half of that.

    Each task keeps a frequent-items sketch with more than 24 * `inverse_support` slots. Its count error is at most
    3.5 * tokens / slots, which is under a sixth of the threshold.
    """
    words = reviews.select(explode(tokenize("review_text")).alias("word"))
    sketch = call_function(
        "approx_top_k", col("word"), lit(2 * inverse_support), lit(24 * inverse_support)
    )
    summary = words.agg(sketch.alias("items"), count("*").alias("n_tokens"))
    estimates = summary.select(inline("items").alias("word", "n_estimate"), "n_tokens")
    return estimates.where(
        col("n_estimate") >= col("n_tokens") * 0.75 / inverse_support
    )


def build_yearly_word_sketches(reviews: DataFrame) -> DataFrame:
    """Return the exact `n_tokens` and a mergeable HyperLogLog `sketch` of the distinct words per `review_year`."""
    dated_reviews = reviews.where(col("review_time").isNotNull()).withColumn(
        "review_year", utc_year("review_time")
    )
    words = dated_reviews.select(
        "review_year", explode_outer(tokenize("review_text")).alias("word")
    )
    return words.groupBy("review_year").agg(
        count("word").alias("n_tokens"),
        hll_sketch_agg("word", _HLL_BITS).alias("sketch"),
    )


def merge_word_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the yearly sketches of separate batches of reviews."""
    by_year = sketches.groupBy("review_year")
    return by_year.agg(
        F.sum("n_tokens").alias("n_tokens"), hll_union_agg("sketch").alias("sketch")
    )


def estimate_vocabulary_growth(sketches: DataFrame) -> DataFrame:
    """Estimate the yearly and cumulative distinct word counts from one sketch per year."""
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("review_year"))
    return sketches.select(
        "review_year",
        "n_tokens",
        hll_sketch_estimate("sketch").alias("n_words"),
        hll_sketch_estimate(cumulative_sketch).alias("n_words_so_far"),
    )


def estimate_author_readers(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each author's exact `n_reviews` and approximate distinct `n_readers` by merging per-title sketches."""
    # Hash the user ID because the sketch would otherwise ignore empty strings.
    reader_hash = when(col("user_id").isNotNull(), xxhash64("user_id"))
    title_sketches = (
        titled_reviews(reviews)
        .groupBy("title")
        .agg(
            count("*").alias("n_reviews"),
            hll_sketch_agg(reader_hash, _HLL_BITS).alias("sketch"),
        )
    )
    return (
        skew_join(title_authors(books), title_sketches, "title", "left")
        .groupBy("author")
        .agg(
            sum_or_zero("n_reviews").alias("n_reviews"),
            hll_sketch_estimate(hll_union_agg("sketch", True)).alias("n_readers"),
        )
    )


def estimate_name_overlap(books: DataFrame, profiles: DataFrame) -> DataFrame:
    """Estimate distinct counts of author names, profile names, their union and intersection without shuffling names."""
    names = union_all(
        [get_credited_names(books), named_profiles(profiles).select("author_name")]
    )

    def build_sketches(
        comparison: str, author_name: Column, profile_name: Column
    ) -> Column:
        return struct(
            lit(comparison).alias("comparison"),
            theta_sketch_agg(author_name, _THETA_BITS).alias("authors"),
            theta_sketch_agg(profile_name, _THETA_BITS).alias("profiles"),
        )

    case_sensitive = build_sketches("exact", col("author"), col("author_name"))
    case_insensitive = build_sketches("lower", lower("author"), lower("author_name"))
    n_authors = theta_sketch_estimate("authors")
    n_profiles = theta_sketch_estimate("profiles")
    n_common = theta_sketch_estimate(theta_intersection("authors", "profiles"))
    return (
        names.agg(array(case_sensitive, case_insensitive).alias("rows"))
        .select(inline("rows"))
        .select(
            "comparison",
            n_authors.alias("n_authors"),
            n_profiles.alias("n_profiles"),
            theta_sketch_estimate(
                theta_union("authors", "profiles", _THETA_BITS)
            ).alias("n_union"),
            least(n_common, n_authors, n_profiles).alias("n_common"),
        )
    )


def estimate_sentiment_quantiles(
    reviews: DataFrame,
    lexicon: AnyLexicon = DEFAULT_LEXICON,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of tokens per review, lexicon hits per title, and the scores of titles with hits."""

    def summarize(df: DataFrame, **measures: Column) -> DataFrame:
        probabilities = [percentile / 100 for percentile in percentiles]
        summaries = (
            struct(
                lit(name).alias("measure"),
                count(value).alias("n"),
                percentile_approx(
                    value.cast("double"), probabilities, _QUANTILE_ACCURACY
                ).alias("estimates"),
            )
            for name, value in measures.items()
        )
        return df.agg(array(*summaries).alias("rows")).select(inline("rows"))

    review_stats = summarize(reviews, review_tokens=token_count("review_text"))
    hits = col("total")
    title_stats = summarize(
        title_scores(reviews, lexicon),
        title_hits=hits,
        title_score=when(hits > 0, col("score")),
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "estimates")).alias(
        "percent", "estimate"
    )
    quantiles = union_all([review_stats, title_stats]).select(
        "measure", "n", by_percentile
    )
    return quantiles.select("measure", "percent", "n", "estimate")


def sampled_title_scores(
    reviews: DataFrame,
    lexicon: AnyLexicon = DEFAULT_LEXICON,
    sample_size: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Score each title on a uniform sample: the `sample_size` reviews with the smallest seeded hash of `row_id`.

    A first pass counts reviews per title. For the most-reviewed titles, reviews whose hash is far too large to be
    sampled are then filtered out before scoring; the probability that too few remain is below 1e-60. No review text
    is shuffled.
    """
    candidates = titled_reviews(reviews).withColumns(
        {"key": unhex(md5("title")), "draw": deterministic_uniform(lit(seed), "row_id")}
    )
    counts = materialize(candidates.groupBy("title").agg(count("*").alias("n_reviews")))
    oversample_size = 2 * sample_size + 200
    top_titles = (
        counts.where(col("n_reviews") > oversample_size)
        .orderBy(desc("n_reviews"))
        .limit(_MAX_CUTOFFS)
    )
    cutoffs = top_titles.select(
        unhex(md5("title")).alias("key"),
        (oversample_size / col("n_reviews")).alias("cutoff"),
    )
    passes_cutoff = col("cutoff").isNull() | (col("draw") <= col("cutoff"))
    prefiltered = candidates.join(broadcast(cutoffs), "key", "left").where(
        passes_cutoff
    )
    scored = with_hits(prefiltered, lexicon).select(
        "title", "draw", "row_id", "pos", "neg"
    )
    sample = top_per_group(scored, ["title"], sample_size, "draw", "row_id")
    scores = sample.groupBy("title").agg(
        count("*").alias("n_sampled"),
        sentiment_score(F.sum("pos"), F.sum("neg")).alias("score_estimate"),
    )
    return counts.join(scores, "title")
