"""Usage statistics and sensitivity analysis for the sentiment lexicon."""

from pyspark.sql import DataFrame, SparkSession

from quillgauge.operators import lexicon_checks, sentiment
from quillgauge.plans import sql
from quillgauge.sources.tables import Tables


def lexicon_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each lexicon word and rank it within its polarity."""
    tables = Tables(spark, folder)
    return sentiment.lexicon_counts(tables.reviews, tables.lexicon)


LEXICON_WORD_COUNTS_SQL = sql.statement(
    """
    SELECT *, CAST(row_number() OVER (PARTITION BY polarity ORDER BY n DESC, word) AS INT) AS place
    FROM (SELECT word, polarity, count(row_id) AS n FROM lexicon LEFT JOIN review_tokens USING (word) GROUP BY ALL)"""
)


def polarity_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total positive and negative hits, the dominant polarity and its ratio to the other."""
    tables = Tables(spark, folder)
    return sentiment.polarity_totals(tables.reviews, tables.lexicon)


POLARITY_TOTALS_SQL = sql.statement(
    f"""
    SELECT *, CASE WHEN pos > neg THEN 'positive' WHEN neg > pos THEN 'negative' ELSE 'tie' END AS dominant,
           {sql.rounded_quotient("greatest(pos, neg)", "least(pos, neg)")} AS ratio
    FROM (SELECT {sql.total("pos")} AS pos, {sql.total("neg")} AS neg FROM review_hits)"""
)


def sentiment_by_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize lexicon-based review sentiment by star rating."""
    tables = Tables(spark, folder)
    return lexicon_checks.sentiment_by_stars(tables.reviews, tables.lexicon)


SENTIMENT_BY_STARS_SQL = sql.statement(f"""
    SELECT CAST(CASE WHEN rating IN (1, 2, 3, 4, 5) THEN rating ELSE 0 END AS INT) AS stars, count(*) AS n_reviews,
           {sql.count_if("pos > neg")} AS n_positive, {sql.count_if("neg > pos")} AS n_negative,
           {sql.count_if("pos = neg AND pos > 0")} AS n_balanced, {sql.count_if("pos + neg = 0")} AS n_no_hits,
           {sql.total("pos")} AS pos, {sql.total("neg")} AS neg
    FROM (SELECT {sql.number("review_score")} AS rating, pos, neg FROM reviews JOIN review_hits USING (row_id))
    GROUP BY stars""")


def lexicon_word_contexts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent adjacent words on each side of each lexicon word."""
    tables = Tables(spark, folder)
    return lexicon_checks.word_contexts(tables.reviews, tables.lexicon)


LEXICON_WORD_CONTEXTS_SQL = sql.statement(
    f"SELECT word, side, place, neighbour, n FROM ({sql.top('FROM counted', 'n DESC, neighbour', per='word, side')})",
    counted="""
        SELECT hit.word, CASE WHEN other.position < hit.position THEN 'before' ELSE 'after' END AS side,
               other.word AS neighbour, count(*) AS n
        FROM (SELECT * FROM review_tokens JOIN lexicon USING (word)) hit
        JOIN review_tokens other ON other.row_id = hit.row_id AND abs(other.position - hit.position) = 1
        GROUP BY ALL""",
)


def keyword_vs_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare substring and token matches per lexicon word, with the most frequent longer word containing it."""
    tables = Tables(spark, folder)
    return lexicon_checks.substring_vs_token_counts(tables.reviews, tables.lexicon)


KEYWORD_VS_TOKEN_COUNTS_SQL = sql.statement(f"""
    SELECT word, (SELECT count(*) FROM reviews WHERE contains(lower(review_text), l.word)) AS n_substring,
           (SELECT count(DISTINCT row_id) FROM review_tokens t WHERE t.word = l.word) AS n_token,
           (SELECT first(v.word ORDER BY n DESC, v.word) FROM ({sql.word_counts()}) v
            WHERE contains(v.word, l.word) AND v.word <> l.word) AS top_longer_word
    FROM lexicon l""")


def lexicon_word_leverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the author labels that would change if each lexicon word were removed (leave-one-out)."""
    tables = Tables(spark, folder)
    return lexicon_checks.word_leverage(tables.books, tables.reviews, tables.lexicon)


LEXICON_WORD_LEVERAGE_SQL = sql.statement(
    f"""
    SELECT word, polarity, count(label) AS n_changed, {sql.count_if("label = 'good'")} AS n_to_good,
           {sql.count_if("label = 'bad'")} AS n_to_bad, {sql.count_if("label = 'neutral'")} AS n_to_neutral
    FROM lexicon LEFT JOIN (FROM relabelled ANTI JOIN labelled_authors USING (author, label)) USING (word)
    GROUP BY word, polarity""",
    hits="""
        SELECT title, word, polarity
        FROM titled_reviews JOIN review_tokens USING (row_id) JOIN lexicon USING (word)""",
    rescored=f"""
        SELECT t.word, t.title,
               {sql.score(sql.count_if("polarity = 'positive'"), sql.count_if("polarity = 'negative'"))} AS score
        FROM (SELECT title, unnest((SELECT list(word) FROM lexicon)) AS word FROM scored_titles) t
        LEFT JOIN hits ON hits.title = t.title AND hits.word <> t.word GROUP BY t.word, t.title""",
    relabelled=f"""
        SELECT word, author, {sql.label(sql.mean("score"))} AS label
        FROM credits JOIN rescored USING (title) GROUP BY word, author""",
)
