"""Queries for the author reputation report (profile match rate per label) and related analyses."""

from pyspark.sql import DataFrame, SparkSession

from quillgauge.functions.lists import LIST_RULES
from quillgauge.jobs.labelling import publish_summary
from quillgauge.operators import matching, reputation
from quillgauge.plans import sql
from quillgauge.plans.common import labelled_authors, scored_titles
from quillgauge.sources.storage import create_scratch_folder
from quillgauge.sources.tables import Tables

_RATED_AUTHORS = """
    SELECT * FROM labelled_authors JOIN (
        SELECT author_name AS author,
               first(average_rating ORDER BY rating_count DESC NULLS LAST, average_rating DESC)
                   FILTER (WHERE average_rating BETWEEN 1 AND 5) AS rating
        FROM named_profiles GROUP BY author_name) USING (author)"""
_LABEL_COUNTS = f"""
    SELECT label, n_authors, n_matched, sum(n_authors) OVER () AS all_authors, sum(n_matched) OVER () AS all_matched
    FROM ({sql.match_report()}) WHERE label <> 'all'"""


def match_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return author count, match count and match percentage per label and overall, as an unmaterialised plan."""
    tables = Tables(spark, folder)
    return matching.build_author_reputation_report(
        tables.books, tables.reviews, tables.profiles, tables.lexicon
    )


MATCH_SUMMARY_SQL = sql.statement(
    f"SELECT *, (SELECT count(*) FROM profile_names) AS n_profiles FROM ({sql.match_report()})"
)


def author_reputation(spark: SparkSession, folder: str) -> DataFrame:
    """Write and read back the reputation report: the share of good, bad and neutral authors with a profile."""
    return publish_summary(
        match_summary(spark, folder), create_scratch_folder(spark, "reputation")
    )


AUTHOR_REPUTATION_SQL = MATCH_SUMMARY_SQL


def matched_class_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of matched authors labelled good, bad and neutral."""
    tables = Tables(spark, folder)
    return matching.compute_label_shares(labelled_authors(tables), tables.profiles)


MATCHED_CLASS_SHARE_SQL = sql.statement(
    f"SELECT label, n_matched, {sql.percentage('n_matched', 'all_matched', 1)} AS share_pct FROM ({_LABEL_COUNTS})"
)


def reputation_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each label's match rate with that of all other authors using a two-proportion z-test."""
    tables = Tables(spark, folder)
    return reputation.compute_match_rate_significance(
        labelled_authors(tables), tables.profiles
    )


REPUTATION_SIGNIFICANCE_SQL = sql.statement(f"""
    SELECT label, n_authors, n_matched, n_matched / own AS rate, (all_matched - n_matched) / rest AS other_rate,
           (rate - other_rate) / nullif(sqrt(p * (1 - p) * (1 / own + 1 / rest)), 0) AS z,
           coalesce(abs(z) > 1.96, false) AS significant
    FROM (SELECT *, nullif(n_authors, 0) AS own, nullif(all_authors - n_authors, 0) AS rest,
                 all_matched / nullif(all_authors, 0) AS p
          FROM ({_LABEL_COUNTS}))""")


def reputation_by_profile_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Return the label counts and mean score of matched authors per half-star profile rating band."""
    tables = Tables(spark, folder)
    return reputation.summarize_by_rating_band(
        labelled_authors(tables), tables.profiles
    )


REPUTATION_BY_PROFILE_RATING_SQL = sql.statement(f"""
    SELECT coalesce(floor(rating * 2) / 2, 0) AS band, count(*) AS n_authors, {sql.count_if("score > 0")} AS n_good,
           {sql.count_if("score < 0")} AS n_bad, {sql.count_if("score = 0")} AS n_neutral,
           {sql.mean("CASE WHEN n_books > 0 THEN score END")} AS mean_score
    FROM ({_RATED_AUTHORS}) GROUP BY band""")


def rating_sentiment_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Pearson and Spearman correlations between profile rating and review sentiment."""
    tables = Tables(spark, folder)
    return reputation.compute_rating_correlation(
        labelled_authors(tables), tables.profiles
    )


RATING_SENTIMENT_CORRELATION_SQL = sql.statement(
    """
    SELECT count(*) AS n_authors, nullif(corr(score, rating), 'NaN') AS pearson,
           nullif(corr(score_rank, rating_rank), 'NaN') AS spearman
    FROM ranked""",
    ranked=f"""
        SELECT score, rating,
               rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS score_rank,
               rank() OVER (ORDER BY rating) + (count(*) OVER (PARTITION BY rating) - 1) / 2 AS rating_rank
        FROM ({_RATED_AUTHORS}) WHERE rating IS NOT NULL AND n_books > 0""",
)


def reputation_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reputation report for each book category."""
    tables = Tables(spark, folder)
    return reputation.summarize_by_category(
        labelled_authors(tables), tables.books, tables.profiles
    )


REPUTATION_BY_CATEGORY_SQL = sql.statement(f"""
    SELECT *, {sql.percentage("n_matched", "n_authors")} AS match_pct FROM (
        SELECT category, label, count(*) AS n_authors, {sql.count_if("matched")} AS n_matched
        FROM (SELECT DISTINCT author, category FROM credits JOIN book_categories USING (row_id))
        JOIN flagged_authors USING (author) GROUP BY category, label)""")


def reputation_by_list_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reputation report under each of the three author list parsing rules."""
    tables = Tables(spark, folder)
    return reputation.summarize_by_list_rule(
        tables.books, scored_titles(tables), tables.profiles
    )


REPUTATION_BY_LIST_RULE_SQL = sql.statement(
    " UNION ALL ".join(
        f"SELECT '{rule}' AS list_rule, * FROM ({sql.match_report(f'by_{rule}')})"
        for rule in LIST_RULES
    ),
    **{f"by_{rule}": sql.labelled(f"({sql.credits(rule)})") for rule in LIST_RULES},
)


def author_scorecards(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each author's ranking by profile rating with their ranking by review sentiment."""
    tables = Tables(spark, folder)
    return reputation.build_scorecards(
        tables.books, scored_titles(tables), tables.profiles
    )
