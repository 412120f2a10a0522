"""Sentiment scores and rankings of reviews and titles."""

from pyspark.sql import DataFrame, SparkSession

from quillgauge.operators import rescoring, sentiment
from quillgauge.operators.authors import with_label
from quillgauge.plans import sql
from quillgauge.plans.common import scored_titles
from quillgauge.sources.tables import Tables

_TITLES_WITH_MIN_HITS = "SELECT * FROM scored_titles WHERE total >= 50"
_REPORT_COLUMNS = f"""
    CASE WHEN length(title) > 57 THEN title[:57] || '...' ELSE title END AS short_title,
    CASE WHEN pos < neg THEN '-' ELSE '+' END
        || printf('%.2f', coalesce({sql.rounded_quotient("abs(pos - neg)", "total")}, 0)) AS score_text"""


def _best_and_worst_sql(titles_query: str, per: str = "") -> str:
    return f"""
        SELECT 'best' AS side, * FROM ({sql.top(titles_query, "score DESC, title", per)})
        UNION ALL SELECT 'worst', * FROM ({sql.top(titles_query, "score, title", per)})"""


def review_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the token count, lexicon hit counts and sentiment score of each review."""
    tables = Tables(spark, folder)
    return sentiment.review_sentiment(tables.reviews, tables.lexicon)


REVIEW_SENTIMENT_SQL = sql.statement(
    f"SELECT *, {sql.score()} AS score FROM review_hits"
)


def title_sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the reviews and the positive and negative lexicon hits for each title."""
    tables = Tables(spark, folder)
    return sentiment.count_hits_by_title(tables.reviews, tables.lexicon)


TITLE_SENTIMENT_COUNTS_SQL = sql.statement(
    "SELECT title, n_reviews, pos, neg FROM scored_titles"
)


def title_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each reviewed title from the lexicon hits summed across its reviews."""
    return scored_titles(Tables(spark, folder))


TITLE_SCORES_SQL = sql.statement("SELECT * FROM scored_titles")


def min_support(spark: SparkSession, folder: str) -> DataFrame:
    """Return the titles with at least 50 lexicon hits, the minimum required for ranking."""
    return sentiment.filter_by_min_hits(title_scores(spark, folder))


MIN_SUPPORT_SQL = sql.statement(_TITLES_WITH_MIN_HITS)


def classify_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Label each title good, bad or neutral by the sign of its score."""
    return with_label(title_scores(spark, folder).select("title", "score"))


CLASSIFY_SCORES_SQL = sql.statement(
    f"SELECT title, score, {sql.label()} AS label FROM scored_titles"
)


def title_report_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return title scores with the truncated title and formatted score used in reports."""
    return sentiment.with_report_columns(
        title_scores(spark, folder).select("title", "score")
    )


TITLE_REPORT_COLUMNS_SQL = sql.statement(
    f"SELECT title, score, {_REPORT_COLUMNS} FROM scored_titles"
)


def best_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-scoring titles with at least 50 lexicon hits."""
    return sentiment.get_best_titles(title_scores(spark, folder))


BEST_TITLES_SQL = sql.statement(sql.top(_TITLES_WITH_MIN_HITS, "score DESC, title"))


def worst_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten lowest-scoring titles with at least 50 lexicon hits."""
    return sentiment.get_worst_titles(title_scores(spark, folder))


WORST_TITLES_SQL = sql.statement(sql.top(_TITLES_WITH_MIN_HITS, "score, title"))


def title_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Return a report of the ten best and ten worst titles with at least 50 lexicon hits."""
    return sentiment.title_rankings(title_scores(spark, folder))


TITLE_RANKINGS_SQL = sql.statement(
    f"SELECT * EXCLUDE (n_reviews), {_REPORT_COLUMNS} FROM ({_best_and_worst_sql(_TITLES_WITH_MIN_HITS)})"
)


def top_titles_by_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten titles with the most lexicon hits and their positive-to-negative ratios."""
    return sentiment.get_top_titles_by_hits(title_scores(spark, folder))


TOP_TITLES_BY_HITS_SQL = sql.statement(
    sql.top(
        f"SELECT title, pos, neg, total, {sql.rounded_quotient('pos', 'neg')} AS ratio FROM scored_titles WHERE total > 0",
        "total DESC, title",
    )
)


def best_titles_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten best and ten worst titles in each category."""
    tables = Tables(spark, folder)
    return rescoring.rank_titles_by_category(tables.books, scored_titles(tables))


BEST_TITLES_PER_CATEGORY_SQL = sql.statement(
    f"SELECT category, side, place, title, total, score FROM ({_best_and_worst_sql('FROM candidates', per='category')})",
    candidates=f"SELECT DISTINCT category, title, total, score FROM ({_TITLES_WITH_MIN_HITS}) JOIN book_categories USING (title)",
)


def negation_title_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return negation-aware title scores ("not bad" counts as positive) alongside the baseline scores."""
    tables = Tables(spark, folder)
    return rescoring.negation_scores(tables.reviews, tables.lexicon)


NEGATION_TITLE_SCORES_SQL = sql.statement(
    f"""
    SELECT c.*, {sql.score("c.pos", "c.neg")} AS score, t.score AS plain_score
    FROM counted c JOIN scored_titles t ON t.title = c.title""",
    marked="""
        SELECT row_id, polarity = 'positive' AS positive,
               coalesce(previous IN ('not', 'no', 'never', 't'), false) AS negated
        FROM (SELECT *, lag(word) OVER (PARTITION BY row_id ORDER BY position) AS previous FROM review_tokens)
        JOIN lexicon USING (word) WHERE polarity IN ('positive', 'negative')""",
    counted=f"""
        SELECT title, {sql.count_if("negated")} AS n_negated,
               {sql.count_if("positive <> negated")} AS pos, {sql.count_if("positive = negated")} AS neg
        FROM titled_reviews LEFT JOIN marked USING (row_id) GROUP BY title""",
)


def helpful_title_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return title scores weighted by review helpfulness votes alongside the unweighted scores."""
    tables = Tables(spark, folder)
    return rescoring.compute_helpfulness_weighted_scores(tables.reviews, tables.lexicon)


HELPFUL_TITLE_SCORES_SQL = sql.statement(
    f"""
    SELECT title, count(*) AS n_reviews, count(weight) AS n_voted, {sql.score("sum(pos)", "sum(neg)")} AS score,
           {sql.score("sum(pos * coalesce(weight, 0.5))", "sum(neg * coalesce(weight, 0.5))")} AS helpful_score
    FROM titled_reviews JOIN review_hits USING (row_id) LEFT JOIN voted USING (row_id) GROUP BY title""",
    voted=f"""
        SELECT row_id, (votes[1] + 1) / (votes[2] + 2) AS weight FROM (
            SELECT row_id, TRY_CAST(string_split({sql.tidy("helpfulness")}, '/') AS BIGINT[]) AS votes FROM reviews
            WHERE regexp_full_match({sql.tidy("helpfulness")}, '[0-9]{{1,15}}/[0-9]{{1,15}}'))
        WHERE votes[2] >= greatest(votes[1], 1)""",
)


def repeated_review_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compare scores before and after deduplication for titles with duplicate reviews."""
    tables = Tables(spark, folder)
    return rescoring.repeated_review_effect(tables.reviews, tables.lexicon)


REPEATED_REVIEW_EFFECT_SQL = sql.statement(
    """
    SELECT title, n_reviews, n_distinct, score, distinct_score FROM scored_titles JOIN once_each USING (title)
    WHERE n_distinct < n_reviews""",
    once_each=f"""
        SELECT title, count(*) AS n_distinct, {sql.score("sum(pos)", "sum(neg)")} AS distinct_score FROM (
            SELECT DISTINCT title, user_id, {sql.tidy("review_text")}, pos, neg
            FROM titled_reviews JOIN review_hits USING (row_id))
        GROUP BY title""",
)
