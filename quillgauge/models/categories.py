"""Predict a book's category from its title and description.

The model is a sparse table of word-category weights. A dense classifier would need one weight per
category and feature, and rare categories keep appearing as the catalogue grows. Here a word has weights for
at most ten categories, so the model and the scoring join scale linearly with the data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    col,
    concat_ws,
    count,
    desc,
    explode,
    get,
    lit,
    ln,
    min_by,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from quillgauge.functions.basics import deterministic_uniform
from quillgauge.functions.lists import list_names
from quillgauge.functions.text import has_text, tidy
from quillgauge.functions.tokens import tokenize
from quillgauge.operators.relational import skew_join
from quillgauge.sources.storage import materialize

HOLDOUT_FRACTION = 0.2

# Minimum P(category | word) for a word to get a weight for that category.
_MIN_SHARE = 0.1
# Pseudocount added to each word's document frequency to avoid overconfident estimates for rare words.
_SMOOTHING = 2
# Added to every book as a fallback. Its only model entry is the most frequent category, with weight 0.
_BIAS_TOKEN = ""


def build_category_examples(books: DataFrame) -> DataFrame:
    """Return books that have a description, with their first `category`, distinct `words` and `held_out` flag.

    The random train/test split is grouped by title, so editions of a test book cannot leak into training. A
    title that would exceed a fifth of the test set is held out only if the smaller ones don't suffice.
    """
    examples = materialize(
        books.where(has_text("description")).select(
            "row_id",
            xxhash64(tidy("title")).alias("title_key"),
            get(list_names("categories"), 0).alias("category"),
            array_distinct(
                tokenize(concat_ws(" ", "title", "description"), "unicode")
            ).alias("words"),
        )
    )
    labelled = examples.where(col("category").isNotNull())
    n_rows = labelled.count()
    n_target = HOLDOUT_FRACTION * n_rows
    # Safe to collect: at most 25 titles can be this large.
    large_titles = dict(
        labelled.groupBy("title_key")
        .count()
        .where(col("count") > max(n_target / 5, 1))
        .collect()
    )
    n_small = n_rows - sum(large_titles.values())
    holdout_titles = _select_holdout_titles(large_titles, n_target, n_small)
    is_small = ~col("title_key").isin(*large_titles)
    random_value = deterministic_uniform("title_key")
    fraction = (n_target - sum(map(large_titles.get, holdout_titles))) / max(n_small, 1)
    cutoff = (
        labelled.where(is_small)
        .agg(percentile_approx(random_value, fraction))
        .first()[0]
        if 0 < fraction < 1
        else fraction
    )
    is_sampled = when(is_small, random_value < (cutoff or 0.0)).otherwise(
        col("title_key").isin(*holdout_titles)
    )
    held_out = col("category").isNotNull() & is_sampled
    return examples.withColumn("held_out", held_out).drop("title_key")


def _select_holdout_titles(
    title_counts: dict[int, int], n_target: float, n_small: int
) -> tuple[int, ...]:
    """Select the titles whose total row count, plus up to `n_small` other rows, is closest to `n_target`."""
    subsets = {0: ()}
    for title, size in sorted(title_counts.items()):
        subsets = {
            n + size: (*titles, title) for n, titles in subsets.items() if n < n_target
        } | subsets
    return subsets[
        min(subsets, key=lambda n: (max(n - n_target, n_target - n_small - n, 0), n))
    ]


def fit_category_model(examples: DataFrame) -> DataFrame:
    """Fit a `weight` of p * ln(p / prior) for each `word` and `category` where p = P(category | word) > prior."""
    training = examples.where(col("category").isNotNull() & ~col("held_out"))
    n_books = training.agg(count("*")).scalar()
    priors = (
        training.groupBy("category")
        .count()
        .select("category", (col("count") / n_books).alias("prior"))
    )
    words = training.select("category", explode("words").alias("word"))
    cooccurrences = (
        words.groupBy("word", "category").agg(count("*").alias("n")).where(col("n") > 1)
    )
    shares = skew_join(cooccurrences, words.groupBy("word").count(), "word").withColumn(
        "share", col("n") / (col("count") + _SMOOTHING)
    )
    share = col("share")
    predictive_words = skew_join(
        shares.where(share >= _MIN_SHARE), priors, "category"
    ).where(share > col("prior"))
    weights = predictive_words.select(
        "word", "category", (share * ln(share / col("prior"))).alias("weight")
    )
    majority_class = priors.orderBy(desc("prior"), "category").limit(1)
    return weights.union(majority_class.select(lit(_BIAS_TOKEN), "category", lit(0.0)))


def predict_categories(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Predict the category with the highest total word weight for each book; null only if the model is empty."""
    words = examples.select(
        "row_id", explode(array_append("words", _BIAS_TOKEN)).alias("word")
    )
    grouped_weights = skew_join(words, model, "word").groupBy("row_id", "category")
    predictions = (
        grouped_weights.agg(F.sum(col("weight").cast("decimal(8, 6)")).alias("weight"))
        .groupBy("row_id")
        .agg(
            min_by("category", struct(-col("weight"), "category")).alias(
                "predicted_category"
            )
        )
    )
    return examples.select("row_id", "category", "held_out").join(
        predictions, "row_id", "left"
    )


def evaluate_category_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Return the number of held-out books and the prediction accuracy on them."""
    is_correct = col("predicted_category").eqNullSafe(col("category")).cast("double")
    metrics = predictions.where("held_out").agg(
        count("*").alias("n_held_out"), avg(is_correct).alias("accuracy")
    )
    return metrics.first().asDict()
