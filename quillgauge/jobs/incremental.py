"""Incremental jobs that update stored tables without reprocessing old data. Reruns are idempotent."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from quillgauge.functions.lexicon import DEFAULT_LEXICON, AnyLexicon
from quillgauge.functions.scores import sentiment_score
from quillgauge.jobs import arrivals
from quillgauge.jobs.arrivals import MERGED_VERSIONS
from quillgauge.jobs.cleaning import report_skipped_files
from quillgauge.jobs.outcome import Outcome, finish_job
from quillgauge.operators.authors import (
    compute_author_scores,
    find_label_changes,
    relabel,
    with_label,
)
from quillgauge.operators.catalogue import count_credits, latest_per_title
from quillgauge.operators.deliveries import get_usable_records
from quillgauge.operators.estimates import (
    merge_word_sketches,
    estimate_vocabulary_growth,
    build_yearly_word_sketches,
)
from quillgauge.operators.relational import skew_join, union_all
from quillgauge.operators.sentiment import count_hits_by_title, with_score
from quillgauge.operators.words import merge_counts, get_top_words, word_counts
from quillgauge.sources.delivery import Delivery
from quillgauge.sources.files import FileSet
from quillgauge.sources.store import Batch, Store, Table, sum_by_key, upsert

WORD_COUNTS = Table("words", "word string, n bigint", merge_counts)
LATEST_BOOKS = Table(
    "books",
    "title string, row_id bigint, authors string, categories string",
    upsert("title", version="row_id"),
)
TITLE_COUNTS = Table(
    "titles",
    "title string, n_reviews bigint, pos bigint, neg bigint, n_delivered bigint",
    sum_by_key("title"),
)
CREDITS = Table(
    "credits",
    "title string, author string, n_credits bigint",
    sum_by_key("title", "author"),
)
AUTHORS = Table(
    "authors",
    "author string, score double, n_books bigint, label string",
    upsert("author"),
)
YEAR_SKETCHES = Table(
    "years", "review_year int, n_tokens bigint, sketch binary", merge_word_sketches
)

_INITIAL_LOAD = "initial"

# Either rows identified by `row_id` and content, or append-only cleaned CSV files without a `row_id`.
IncrementalInput = DataFrame | FileSet


def merge_word_counts(
    reviews: IncrementalInput,
    output: str,
    n_batches: int = 3,
    rule: str = "unicode",
    growing: bool = False,
) -> Outcome:
    """Merge word counts from new reviews into a stored table in batches, and report the top ten words.

    Appended files contribute only their new reviews. Files modified in any other way are skipped and reported. With
    `growing`, a last review without a line terminator is deferred to a later run.
    """
    merged = _merge(
        reviews,
        ["review_text"],
        output,
        WORD_COUNTS,
        n_batches,
        partial(word_counts, rule=rule),
        growing,
    )
    top_ten = {row.word: row.n for row in sorted(get_top_words(merged.table).collect())}
    return finish_job("merge word counts", merged.table, top=top_ten, **merged.report)


def upsert_books(
    books: IncrementalInput, output: str, n_batches: int = 3, growing: bool = False
) -> Outcome:
    """Upsert new catalogue rows into a stored table in batches, keeping each title's latest usable row by `row_id`.

    Rows from files get IDs in arrival order. Appended files contribute only their new rows. Files modified in any
    other way are skipped and reported. With `growing`, a last row without a line terminator is deferred to a
    later run.
    """
    content_cols = ["title", "authors", "categories"]
    merged = _merge(
        books, content_cols, output, LATEST_BOOKS, n_batches, latest_per_title, growing
    )
    return finish_job("upsert books", merged.table, **merged.report)


def track_vocabulary(
    spark: SparkSession, batches: Mapping[str, DataFrame], output: str
) -> DataFrame:
    """Merge named batches of reviews into one stored word sketch per year, and estimate vocabulary growth."""
    store = Store(spark, output, YEAR_SKETCHES)
    for name, reviews in batches.items():
        store.apply(name, Batch.add, YEAR_SKETCHES, build_yearly_word_sketches(reviews))
    return estimate_vocabulary_growth(store.read(YEAR_SKETCHES))


def merge_delivered_reviews(
    reviews: DataFrame,
    delivery: Delivery,
    output: str,
    lexicon: AnyLexicon = DEFAULT_LEXICON,
    growing: bool = False,
) -> Outcome:
    """Merge delivered review files into stored title counts, and flag each title as inserted, updated or unchanged.

    `reviews` is read only for the initial load. Appended files contribute only their new records. With `growing`,
    a last record without a line terminator or closing quote is deferred to a later run.
    """
    store = Store(reviews.sparkSession, output, TITLE_COUNTS, MERGED_VERSIONS)
    store.apply(
        _INITIAL_LOAD,
        lambda batch: batch.add(TITLE_COUNTS, count_hits_by_title(reviews, lexicon)),
    )
    skip_report = _ingest_datasets(
        store, delivery, ["reviews"], partial(_add_reviews, lexicon=lexicon), growing
    )
    n_delivered = col("n_delivered")
    change_type = (
        when(n_delivered == col("n_reviews"), "inserted")
        .when(n_delivered > 0, "updated")
        .otherwise("unchanged")
    )
    titles = (
        store.read(TITLE_COUNTS)
        .withColumns({"score": sentiment_score(), "change": change_type})
        .drop("n_delivered")
    )
    return finish_job("merge delivery", titles, **skip_report)


def author_store(spark: SparkSession, path: str) -> Store:
    """Return the store maintained by `relabel_after_delivery`. Its `authors` table holds the current labels."""
    return Store(spark, path, TITLE_COUNTS, CREDITS, AUTHORS, MERGED_VERSIONS)


def relabel_after_delivery(
    books: DataFrame,
    reviews: DataFrame,
    delivery: Delivery,
    output: str,
    lexicon: AnyLexicon = DEFAULT_LEXICON,
    growing: bool = False,
) -> Outcome:
    """Update stored labels from delivered reviews and books; return the authors the last delivery added or relabelled.

    `books` and `reviews` are read only for the initial load. Each delivery rescores only the affected authors. With
    `growing`, a last record without a line terminator or closing quote is deferred to a later run.
    """

    def run_initial_load(batch: Batch) -> None:
        titles = with_score(
            batch.add(TITLE_COUNTS, count_hits_by_title(reviews, lexicon))
        )
        credits = batch.add(CREDITS, count_credits(books))
        batch.add(AUTHORS, with_label(compute_author_scores(credits, titles)))

    def apply_delivery(batch: Batch, files: Delivery) -> None:
        reviewed_titles = _add_reviews(batch, files, lexicon)
        new_credits = batch.add(
            CREDITS, count_credits(get_usable_records(files, "books"))
        )
        credits = batch.read(CREDITS)
        affected_credits = union_all(
            [skew_join(credits, reviewed_titles, "title", "left_semi"), new_credits]
        )
        batch.add(
            AUTHORS,
            relabel(affected_credits, credits, with_score(batch.read(TITLE_COUNTS))),
        )

    store = author_store(reviews.sparkSession, output)
    store.apply(_INITIAL_LOAD, run_initial_load)
    skip_report = _ingest_datasets(
        store, delivery, ["reviews", "books"], apply_delivery, growing
    )
    n_prior_batches = max(
        (i for i, name in enumerate(store.applied()) if name.startswith("delivery")),
        default=1,
    )
    return finish_job(
        "relabel",
        find_label_changes(store.read(AUTHORS, n_prior_batches), store.read(AUTHORS)),
        **skip_report
    )


def _add_reviews(batch: Batch, files: Delivery, lexicon: AnyLexicon) -> DataFrame:
    counts = count_hits_by_title(get_usable_records(files, "reviews"), lexicon)
    return batch.add(TITLE_COUNTS, counts.withColumn("n_delivered", col("n_reviews")))


def _ingest_datasets(
    store: Store,
    delivery: Delivery,
    datasets: list[str],
    write: arrivals.WriteFiles,
    growing: bool,
) -> dict:
    """Ingest new records for the given datasets, and report the skipped files."""
    skipped_files = arrivals.apply_new_raw_records(
        store, delivery.of(*datasets), write, growing
    )
    return report_skipped_files(union_all([skipped_files, delivery.left_out()]))


def _merge(
    source: IncrementalInput,
    content_cols: list[str],
    output: str,
    table: Table,
    n_batches: int,
    aggregate: Callable[[DataFrame], DataFrame],
    growing: bool,
) -> Outcome:
    """Aggregate new rows, merge the results into a stored table, and report the skipped files."""

    def write_batch(batch: Batch, batch_df: DataFrame) -> None:
        batch.add(table, aggregate(batch_df))

    spark = source.spark if isinstance(source, FileSet) else source.sparkSession
    store = Store(
        spark, output, table, arrivals.MERGED_ROWS, MERGED_VERSIONS, arrivals.ID_RANGES
    )
    if isinstance(source, FileSet):
        skip_report = report_skipped_files(
            arrivals.apply_new_records(
                store, source, content_cols, n_batches, write_batch, growing
            )
        )
        return Outcome(store.read(table), skip_report)
    if growing:
        raise ValueError(
            "Only CSV files without a row_id can be merged while they grow"
        )
    arrivals.apply_new_rows(store, source, content_cols, n_batches, write_batch)
    return Outcome(store.read(table))
