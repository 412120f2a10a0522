"""Breakdowns of the main report by profile rating, category and list rule, plus significance tests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    floor,
    inline,
    lit,
    max_by,
    min_by,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from quillgauge.functions.lists import LIST_RULES
from quillgauge.functions.scores import (
    CRITICAL_Z,
    LABELS,
    SCORE_DECIMALS,
    exact,
    label_counts,
    mean_score,
)
from quillgauge.operators.authors import (
    compute_author_scores,
    score_credits,
    with_label,
)
from quillgauge.operators.catalogue import get_author_categories, explode_credits
from quillgauge.operators.matching import (
    ALL_LABELS,
    count_matches_by_label,
    match_count_aggregates,
    named_profiles,
    with_match_pct,
    with_match_flag,
)
from quillgauge.operators.ranking import compute_mean_ranks
from quillgauge.operators.relational import skew_join, union_with_source
from quillgauge.sources.storage import checkpoint, materialize


def get_profile_ratings(profiles: DataFrame) -> DataFrame:
    """Return one `rating` per profile name (as `author`), from its most-rated profile among those rated 1 to 5."""
    valid_rating = when(
        col("average_rating").between(1, 5), struct("rating_count", "average_rating")
    )
    by_name = named_profiles(profiles).groupBy(col("author_name").alias("author"))
    return by_name.agg(F.max(valid_rating)["average_rating"].alias("rating"))


def summarize_by_rating_band(
    labelled_authors: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute label counts and the mean score of matched authors per half-star rating band; `band` 0 is unrated."""
    band = coalesce(floor(col("rating") * 2) / 2, lit(0.0))
    reviewed_score = when(col("n_books") > 0, exact("score"))
    return (
        labelled_authors.join(get_profile_ratings(profiles), "author")
        .groupBy(band.alias("band"))
        .agg(
            count("*").alias("n_authors"),
            *label_counts(),
            mean_score(F.sum(reviewed_score), count(reviewed_score)).alias(
                "mean_score"
            ),
        )
    )


def compute_rating_correlation(
    labelled_authors: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute the Pearson and Spearman correlations between score and profile rating for authors who have both."""
    ratings = get_profile_ratings(profiles).where(col("rating").isNotNull())
    pairs = checkpoint(
        labelled_authors.where(col("n_books") > 0)
        .join(ratings, "author")
        .select("score", "rating")
    )
    ranked = pairs
    for column in pairs.columns:
        ranked = skew_join(ranked, compute_mean_ranks(pairs, column), column)
    return ranked.agg(
        count("*").alias("n_authors"),
        _safe_correlation("score", "rating").alias("pearson"),
        _safe_correlation("score_rank", "rating_rank").alias("spearman"),
    )


def build_scorecards(
    books: DataFrame, title_scores: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return rating and score standings and the best and worst titles for each reviewed author with a rated profile.

    A standing is a percentile rank: the fraction of these authors with a lower value, counting ties as half.
    A positive `gap` means the author ranks higher by profile rating than by review score.
    """
    rated_profiles = named_profiles(profiles).where(col("average_rating").between(1, 5))
    priority = struct("rating_count", "average_rating", bitwise_not("author_id"))
    primary_profiles = rated_profiles.groupBy(col("author_name").alias("author")).agg(
        max_by("author_id", priority).alias("author_id"),
        max_by("average_rating", priority).alias("rating"),
    )
    author_scores = (
        score_credits(explode_credits(books), title_scores)
        .groupBy("author")
        .agg(
            mean_score(F.sum(exact("score")), count("*")).alias("score"),
            min_by("title", struct(-col("score"), "title")).alias("best_title"),
            min_by("title", struct("score", "title")).alias("worst_title"),
        )
    )
    ranked = scorecards = materialize(
        with_label(author_scores).join(primary_profiles, "author")
    )
    for column in ("rating", "score"):
        percentile = try_divide(col(f"{column}_rank") - 0.5, lit(scorecards.count()))
        ranked = skew_join(
            ranked, compute_mean_ranks(scorecards, column), column
        ).withColumn(f"{column}_standing", percentile)
    gap = F.round(col("rating_standing") - col("score_standing"), SCORE_DECIMALS).alias(
        "gap"
    )
    rank_columns = ("rating_standing", "score_standing", gap)
    return ranked.select(
        "author",
        "author_id",
        "label",
        "score",
        "rating",
        *rank_columns,
        "best_title",
        "worst_title",
    )


def compute_match_rate_significance(
    labelled_authors: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Run a two-proportion z-test of each label's match `rate` against the `other_rate` of all other authors."""
    n_others = col("all_authors") - col("n_authors")
    rate = try_divide("n_matched", "n_authors")
    other_rate = try_divide(col("all_matched") - col("n_matched"), n_others)
    pooled = try_divide("all_matched", "all_authors")
    variance = (
        pooled
        * (1 - pooled)
        * (try_divide(lit(1), "n_authors") + try_divide(lit(1), n_others))
    )
    z = try_divide(rate - other_rate, sqrt(variance))
    z_scores = count_matches_by_label(labelled_authors, profiles).select(
        "label",
        "n_authors",
        "n_matched",
        rate.alias("rate"),
        other_rate.alias("other_rate"),
        z.alias("z"),
    )
    return z_scores.withColumn(
        "significant", coalesce(F.abs("z") > CRITICAL_Z, lit(False))
    )


def summarize_by_category(
    labelled_authors: DataFrame, books: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Build the match report per category and label. An author counts once in each category of their books."""
    author_categories = skew_join(
        get_author_categories(books),
        with_match_flag(labelled_authors, profiles),
        "author",
    )
    counts = author_categories.groupBy("category", "label").agg(
        count("*").alias("n_authors"), count_if("matched").alias("n_matched")
    )
    return with_match_pct(counts)


def summarize_by_list_rule(
    books: DataFrame, title_scores: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Build the match report for each list rule, reusing the same title scores."""
    credits = union_with_source(
        {rule: explode_credits(books, rule) for rule in LIST_RULES}, "list_rule"
    )
    labelled_authors = with_label(
        compute_author_scores(credits, title_scores, by=["list_rule"])
    )
    aggregates = [
        expr
        for rule in LIST_RULES
        for expr in match_count_aggregates(
            [*LABELS, ALL_LABELS],
            col("list_rule") == rule,
            lit(rule).alias("list_rule"),
        )
    ]
    return with_match_pct(
        with_match_flag(labelled_authors, profiles)
        .agg(array(*aggregates).alias("rows"))
        .select(inline("rows"))
    )


def _safe_correlation(x: str, y: str) -> Column:
    """Compute the Pearson correlation. Unlike `corr`, return null instead of raising if either column is constant."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(
        has_variance, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    )
