"""Queries for catalogue authors and their sentiment scores and labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quillgauge.jobs.labelling import publish_labels
from quillgauge.operators import authors, catalogue, ranking, rescoring
from quillgauge.plans import sql
from quillgauge.plans.common import labelled_authors, scored_titles
from quillgauge.sources.storage import create_scratch_folder
from quillgauge.sources.tables import Tables

_TITLES_WITH_HITS = "(FROM scored_titles WHERE total > 0)"


def _publish_author_labels(spark: SparkSession, folder: str, **options) -> DataFrame:
    return publish_labels(
        labelled_authors(Tables(spark, folder), **options),
        create_scratch_folder(spark, "labels"),
    ).table


def book_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each book's author list into one row per name."""
    return catalogue.explode_credits(Tables(spark, folder).books, keep=("row_id",))


BOOK_AUTHORS_SQL = sql.statement(sql.credits())


def book_authors_toggle(spark: SparkSession, folder: str) -> DataFrame:
    """Return author credits parsed with the `toggle` rule, which drops apostrophes."""
    return catalogue.explode_credits(
        Tables(spark, folder).books, "toggle", keep=("row_id",)
    )


BOOK_AUTHORS_TOGGLE_SQL = sql.statement(sql.credits("toggle"))


def book_authors_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return author credits parsed with the `split` rule, which leaves co-authors in a single string."""
    return catalogue.explode_credits(
        Tables(spark, folder).books, "split", keep=("row_id",)
    )


BOOK_AUTHORS_SPLIT_SQL = sql.statement(sql.credits("split"))


def book_authors_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Return catalogue rows where the three list parsing rules produce different authors."""
    return catalogue.find_list_rule_differences(Tables(spark, folder).books)


BOOK_AUTHORS_BY_RULE_SQL = sql.statement("""
    SELECT row_id, literal_names, toggle_names, split_names FROM book_names
    WHERE literal_names <> toggle_names OR toggle_names <> split_names""")


def distinct_book_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct catalogue authors, including authors of untitled books."""
    return catalogue.get_distinct_authors(Tables(spark, folder).books)


DISTINCT_BOOK_AUTHORS_SQL = sql.statement("SELECT DISTINCT author FROM credits")


def sorted_names(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each author a global row number, ordered by label and then by name in code point order."""
    return ranking.with_row_number(
        labelled_authors(Tables(spark, folder)).select("label", "author"),
        "label",
        "author",
    )


SORTED_NAMES_SQL = sql.statement(
    "SELECT row_number() OVER (ORDER BY label, author) AS place, label, author FROM labelled_authors"
)


def numbered_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten authors in code point order."""
    return ranking.preview_distinct_values(
        distinct_book_authors(spark, folder), "author"
    )


NUMBERED_PREVIEW_SQL = sql.statement(
    sql.top("SELECT DISTINCT author FROM credits", "author")
)


def author_title_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Join author credits to the scores of reviewed titles. Author labels are derived from these rows."""
    tables = Tables(spark, folder)
    scored_credits = authors.score_credits(
        catalogue.explode_credits(tables.books, keep=("row_id",)), scored_titles(tables)
    )
    return scored_credits.select("row_id", "author_no", "author", "title", "score")


AUTHOR_TITLE_SCORES_SQL = sql.statement(
    "SELECT row_id, author_no, author, title, score FROM credits JOIN scored_titles USING (title)"
)


def all_author_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each author's mean title score. `score` and `n_books` are 0 for authors with no reviews."""
    return labelled_authors(Tables(spark, folder)).drop("label")


ALL_AUTHOR_SCORES_SQL = sql.statement(
    "SELECT author, score, n_books FROM labelled_authors"
)


def author_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reviewed author's mean title score, counting titles with no lexicon hits as 0."""
    return all_author_scores(spark, folder).where(col("n_books") > 0)


AUTHOR_SCORES_SQL = f"{ALL_AUTHOR_SCORES_SQL} WHERE n_books > 0"


def author_scores_hits_only(spark: SparkSession, folder: str) -> DataFrame:
    """Return each author's mean title score, excluding titles with no lexicon hits."""
    return (
        labelled_authors(Tables(spark, folder), skip_hitless=True)
        .where(col("n_books") > 0)
        .drop("label")
    )


AUTHOR_SCORES_HITS_ONLY_SQL = sql.statement(
    f"SELECT author, score, n_books FROM ({sql.labelled(titles=_TITLES_WITH_HITS)}) WHERE n_books > 0"
)


def classify_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Label each author as good, bad or neutral, and write one name list per label."""
    return _publish_author_labels(spark, folder)


CLASSIFY_AUTHORS_SQL = sql.statement("SELECT * FROM labelled_authors")


def classify_authors_toggle(spark: SparkSession, folder: str) -> DataFrame:
    """Label authors, parsing the author lists with the `toggle` rule."""
    return _publish_author_labels(spark, folder, list_rule="toggle")


CLASSIFY_AUTHORS_TOGGLE_SQL = sql.statement(sql.labelled(f"({sql.credits('toggle')})"))


def classify_authors_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Label authors using only titles with lexicon hits and only the latest catalogue row per title."""
    return _publish_author_labels(spark, folder, skip_hitless=True, latest_only=True)


CLASSIFY_AUTHORS_LATEST_SQL = sql.statement(
    sql.labelled(
        "(SELECT author, l.title FROM credits LEFT JOIN latest_books l USING (row_id))",
        _TITLES_WITH_HITS,
    )
)


def authors_in_class(spark: SparkSession, folder: str) -> DataFrame:
    """Return the authors labelled `bad`."""
    return authors.filter_authors_by_label(
        labelled_authors(Tables(spark, folder)), "bad"
    )


AUTHORS_IN_CLASS_SQL = sql.statement(
    "SELECT author FROM labelled_authors WHERE label = 'bad'"
)


def class_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count all authors, authors with a reviewed book, and authors per label."""
    return authors.summarize_labels(labelled_authors(Tables(spark, folder)))


CLASS_SUMMARY_SQL = sql.statement(f"""
    SELECT count(*) AS n_authors, {sql.count_if("n_books > 0")} AS n_with_data, {sql.count_if("score > 0")} AS n_good,
           {sql.count_if("score < 0")} AS n_bad, {sql.count_if("score = 0")} AS n_neutral
    FROM labelled_authors""")


def pooled_author_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the default labels with labels from pooled hits, which give heavily reviewed books more weight."""
    tables = Tables(spark, folder)
    return rescoring.pooled_author_labels(tables.books, scored_titles(tables))


POOLED_AUTHOR_LABELS_SQL = sql.statement(
    f"""
    SELECT author, label, pos, neg, {sql.score()} AS pooled_score, {sql.label("pos - neg")} AS pooled_label,
           pooled_label <> label AS changed
    FROM labelled_authors JOIN pooled USING (author)""",
    pooled=f"""
        SELECT author, {sql.total("pos")} AS pos, {sql.total("neg")} AS neg
        FROM (SELECT DISTINCT author, title FROM credits) LEFT JOIN scored_titles USING (title) GROUP BY author""",
)


def author_label_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each reviewed author's margin of error and flag labels with enough lexicon hits to be reliable."""
    tables = Tables(spark, folder)
    return rescoring.compute_label_confidence(tables.books, scored_titles(tables))


AUTHOR_LABEL_CONFIDENCE_SQL = sql.statement(
    """
    SELECT author, score, n_hits, expected / n_books AS expected_score, 1.96 * sqrt(variance) / n_books AS margin,
           label, sign(score) * expected_score > margin AS is_certain
    FROM labelled_authors JOIN spread USING (author)""",
    spread=f"""
        SELECT author, {sql.total("total")} AS n_hits, sum(n * (pos - neg) / (total + 2)) AS expected,
               sum(n ** 2 * 4 * (pos + 1) * (neg + 1) / ((total + 2) ** 2 * (total + 3))) AS variance
        FROM (SELECT author, title, count(*) AS n FROM credits GROUP BY ALL) JOIN scored_titles USING (title)
        GROUP BY author""",
)


def author_label_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each author's score and label by year, based on cumulative reviews."""
    tables = Tables(spark, folder)
    return rescoring.label_history(tables.books, tables.reviews, tables.lexicon)


AUTHOR_LABEL_HISTORY_SQL = sql.statement(
    f"""
    SELECT *, {sql.label()} AS label,
           lag({sql.label()}) OVER (PARTITION BY author ORDER BY review_year) AS previous_label
    FROM (SELECT author, review_year, {sql.mean("score")} AS score, count(*) AS n_books FROM as_of GROUP BY ALL)""",
    dated="""
        SELECT title, CAST(year(make_timestamp(epoch_us(review_time))) AS INT) AS written, pos, neg
        FROM titled_reviews JOIN review_hits USING (row_id) WHERE review_time IS NOT NULL""",
    title_years=f"""
        SELECT title, review_year, {sql.score("sum(pos)", "sum(neg)")} AS score
        FROM (SELECT *, unnest((SELECT list(DISTINCT written) FROM dated)) AS review_year FROM dated)
        WHERE written <= review_year GROUP BY title, review_year""",
    as_of="""
        SELECT author, review_year, score FROM credits JOIN title_years USING (title)
        SEMI JOIN (SELECT author, written AS review_year FROM credits JOIN dated USING (title))
        USING (author, review_year)""",
)
