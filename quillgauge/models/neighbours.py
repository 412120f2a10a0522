"""Find lexicon candidates by their distributional similarity to known sentiment words in the reviews.

Each word is represented by its context words, up to two positions before and after it, weighted by positive
pointwise mutual information (Levy, Goldberg and Dagan, 2015). These sparse vectors are stored as DataFrames, so the
vocabulary never has to fit on one machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    get,
    inline,
    lit,
    ln,
    posexplode,
    sqrt,
    struct,
    when,
    xxhash64,
)

from quillgauge.functions.basics import once
from quillgauge.functions.lexicon import DEFAULT_LEXICON, AnyLexicon
from quillgauge.functions.tokens import tokenize
from quillgauge.models.stars import learn_word_weights
from quillgauge.operators.ranking import top_per_group
from quillgauge.operators.relational import skew_join
from quillgauge.sources.storage import materialize

_CONTEXT_OFFSETS = [1, 2]
# Smoothing exponent for the context distribution, which reduces PMI's bias toward rare contexts.
_CONTEXT_SMOOTHING = 0.75


def build_word_vectors(reviews: DataFrame, min_count: int) -> DataFrame:
    """Build PPMI vectors as (`word`, `context`, `value`) rows for words with about `min_count` occurrences or more."""
    tokens = reviews.select(once(tokenize("review_text")).alias("words")).select(
        "words", posexplode("words")
    )
    pairs = (
        tokens.withColumn("distance", explode(lit(_CONTEXT_OFFSETS)))
        .select(
            col("col").alias("left"),
            "distance",
            get("words", col("pos") + col("distance")).alias("right"),
        )
        .where(col("right").isNotNull())
        .groupBy("left", "distance", "right")
        .agg(count("*").alias("n"))
    )
    bidirectional_pairs = array(
        struct(
            col("left").alias("word"), xxhash64("right", "distance").alias("context")
        ),
        struct(
            col("right").alias("word"),
            xxhash64("left", -col("distance")).alias("context"),
        ),
    )
    counts = materialize(pairs.select(inline(bidirectional_pairs), "n"))
    word_counts = counts.groupBy("word").agg(F.sum("n").alias("n_word"))
    contexts = counts.groupBy("context").agg(
        F.pow(F.sum("n"), _CONTEXT_SMOOTHING).alias("mass")
    )
    frequent = skew_join(
        counts,
        word_counts.where(col("n_word") >= min_count * 2 * len(_CONTEXT_OFFSETS)),
        "word",
    )
    expected_count = col("n_word") * col("mass") / contexts.agg(F.sum("mass")).scalar()
    pmi = ln(col("n") / expected_count)
    vectors = skew_join(frequent, contexts, "context").select(
        "word", "context", pmi.alias("value")
    )
    return materialize(vectors.where(col("value") > 0))


def find_lexicon_neighbours(
    reviews: DataFrame,
    lexicon: AnyLexicon = DEFAULT_LEXICON,
    k: int = 10,
    min_count: int = 20,
) -> DataFrame:
    """Return each lexicon word's `k` nearest neighbours outside the lexicon, by cosine `similarity`.

    Antonyms such as "dull" and "vivid" occur in similar contexts, so a candidate is dropped if the sign of its
    `star_weight`, where star ratings provide one, contradicts the lexicon word's polarity.
    """
    vectors = build_word_vectors(reviews, min_count)
    norms = vectors.groupBy("word").agg(sqrt(F.sum(col("value") ** 2)).alias("length"))
    normalized = col("value") / col("length")
    unit_vectors = skew_join(vectors, norms, "word").select(
        "word", "context", normalized.alias("value")
    )
    lexicon_vectors = unit_vectors.join(lexicon.to_table(reviews.sparkSession), "word")
    non_lexicon_vectors = unit_vectors.join(
        lexicon.to_table(reviews.sparkSession), "word", "left_anti"
    )
    neighbour_vectors = non_lexicon_vectors.toDF("neighbour", "context", "other_value")
    # Join fan-out is bounded: each row matches at most one row per lexicon word.
    similarities = (
        skew_join(neighbour_vectors, lexicon_vectors, "context")
        .groupBy("word", "polarity", "neighbour")
        .agg(F.round(F.sum(col("value") * col("other_value")), 9).alias("similarity"))
    )
    star_weights = (
        learn_word_weights(reviews, lexicon, min_count)
        .select("word", "weight")
        .toDF("neighbour", "star_weight")
    )
    opposite_polarity = when(col("star_weight") > 0, "negative").when(
        col("star_weight") < 0, "positive"
    )
    candidates = similarities.join(star_weights, "neighbour", "left").where(
        ~opposite_polarity.eqNullSafe(col("polarity"))
    )
    return top_per_group(
        candidates, ["word", "polarity"], k, desc("similarity"), "neighbour"
    )
