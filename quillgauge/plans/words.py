"""Tokenisation, word count and keyword queries over review text."""

from pyspark.sql import DataFrame, SparkSession

from quillgauge.functions.tokens import TOKEN_RULES
from quillgauge.operators import keywords, words
from quillgauge.plans import sql
from quillgauge.sources.tables import Tables

ROW_LIMITS = (1_000, 100_000, 1_000_000)


def _tokens_sql(rule: str) -> str:
    return f"""
        SELECT row_id, CAST(generate_subscripts(words, 1) AS INT) AS position, unnest(words) AS word
        FROM (SELECT row_id, {sql.tokens(rule)} AS words FROM reviews)"""


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent words."""
    return words.top_words(Tables(spark, folder).reviews)


TOP_WORDS_SQL = sql.top(sql.word_counts(), "n DESC, word")


def top_words_alpha(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent alphabetic words of at least two letters."""
    return words.top_words(Tables(spark, folder).reviews, rule="alpha")


TOP_WORDS_ALPHA_SQL = sql.top(sql.word_counts("alpha"), "n DESC, word")


def first_n_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent words in the first 1,000, 100,000 and 1,000,000 reviews."""
    return words.get_top_words_by_row_limit(Tables(spark, folder).reviews, ROW_LIMITS)


FIRST_N_TOP_WORDS_SQL = " UNION ALL ".join(
    f"""
    SELECT CAST({limit} AS BIGINT) AS row_limit, *, (SELECT least(count(*), {limit}) FROM reviews) AS n_rows
    FROM ({sql.top(sql.word_counts("unicode", f"(FROM reviews ORDER BY row_id LIMIT {limit})"), "n DESC, word")})"""
    for limit in ROW_LIMITS
)


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full vocabulary with each word's occurrence count and distinct review count."""
    return words.vocabulary(Tables(spark, folder).reviews)


WORD_COUNTS_SQL = sql.statement(
    "SELECT word, count(*) AS n, count(DISTINCT row_id) AS n_reviews FROM review_tokens GROUP BY word"
)


def word_counts_by_token_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Count each word under all four tokenisation rules to show how the rule affects word counts."""
    return words.count_words_by_token_rule(Tables(spark, folder).reviews)


WORD_COUNTS_BY_TOKEN_RULE_SQL = sql.statement(
    f"SELECT word, {', '.join(f'{sql.total(rule)} AS n_{rule}' for rule in TOKEN_RULES)} FROM stacked GROUP BY word",
    stacked=" UNION ALL BY NAME ".join(
        f"SELECT word, n AS {rule} FROM ({sql.word_counts(rule)})"
        for rule in TOKEN_RULES
    ),
)


def tokens_ascii(spark: SparkSession, folder: str) -> DataFrame:
    """Return tokens of ASCII letters, digits and underscores, with their review ID and position."""
    return words.tokens(Tables(spark, folder).reviews, "ascii")


TOKENS_ASCII_SQL = _tokens_sql("ascii")


def tokens_unicode(spark: SparkSession, folder: str) -> DataFrame:
    """Return tokens of Unicode letters, numbers and underscores, with their review ID and position."""
    return words.tokens(Tables(spark, folder).reviews, "unicode")


TOKENS_UNICODE_SQL = _tokens_sql("unicode")


def tokens_alpha(spark: SparkSession, folder: str) -> DataFrame:
    """Return alphabetic tokens of at least two letters, with their review ID and position."""
    return words.tokens(Tables(spark, folder).reviews, "alpha")


TOKENS_ALPHA_SQL = _tokens_sql("alpha")


def tokens_ascii_whole(spark: SparkSession, folder: str) -> DataFrame:
    """Return whole words that contain only ASCII characters, with their review ID and position."""
    return words.tokens(Tables(spark, folder).reviews, "ascii_whole")


TOKENS_ASCII_WHOLE_SQL = _tokens_sql("ascii_whole")


def keyword_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reviews whose text contains "bad"."""
    return words.filter_by_keyword(Tables(spark, folder).read("reviews")).select(
        "row_id", "title", "review_text"
    )


KEYWORD_FILTER_SQL = "SELECT row_id, title, review_text FROM reviews WHERE contains(lower(review_text), 'bad')"


def keyword_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of reviews that contain "bad" and the total review count."""
    return words.count_keyword_matches(Tables(spark, folder).read("reviews"))


KEYWORD_COUNT_SQL = f"""
    SELECT 'bad' AS keyword, (SELECT count(*) FROM ({KEYWORD_FILTER_SQL})) AS n_matching, count(*) AS n_reviews
    FROM reviews"""


def title_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten words in each title's reviews by TF-IDF weight."""
    return keywords.title_keywords(Tables(spark, folder).reviews)


TITLE_KEYWORDS_SQL = sql.statement(
    f"SELECT title, * EXCLUDE (title) FROM ({sql.top('FROM weighted', 'weight DESC, word', per='title')})",
    counted="SELECT title, word, count(*) AS n FROM titled_reviews JOIN review_tokens USING (row_id) GROUP BY ALL",
    weighted="""
        SELECT *, round(n * ln((SELECT count(DISTINCT title) FROM counted) / n_titles), 9) AS weight
        FROM (SELECT *, count(*) OVER (PARTITION BY word) AS n_titles FROM counted)""",
)


def class_distinctive_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-lexicon words with the highest lift in reviews of good, bad and neutral authors."""
    tables = Tables(spark, folder)
    return keywords.distinctive_words(tables.books, tables.reviews, tables.lexicon)


CLASS_DISTINCTIVE_WORDS_SQL = sql.statement(
    f"SELECT label, place, word, n, lift FROM ({sql.top('FROM lifted', 'lift DESC, word', per='label')})",
    in_label="""
        SELECT label, word, count(*) AS n, count(DISTINCT title) AS n_titles,
               count(*) / sum(count(*)) OVER (PARTITION BY label) AS share
        FROM titled_reviews JOIN review_tokens USING (row_id)
        JOIN (SELECT DISTINCT title, label FROM credits JOIN labelled_authors USING (author)) USING (title)
        GROUP BY label, word""",
    overall="SELECT word, count(*) / sum(count(*)) OVER () AS share FROM review_tokens GROUP BY word",
    lifted="""
        SELECT label, word, n, round(in_label.share / overall.share, 9) AS lift FROM in_label JOIN overall USING (word)
        WHERE n >= 50 AND n_titles >= 10 AND word NOT IN (SELECT word FROM lexicon)""",
)
