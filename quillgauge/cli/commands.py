"""CLI commands. Each reads its inputs and passes them to a job or an operator."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from quillgauge import plans
from quillgauge.cli.inputs import (
    read_incremental_input,
    read_dataset,
    read_raw_files,
    read_lexicon,
    read_parquet,
    read_raw_column,
    read_table,
)
from quillgauge.jobs import (
    chain,
    cleaning,
    counting,
    exports,
    incremental,
    labelling,
    learning,
    reports,
    syncing,
)
from quillgauge.jobs.outcome import Outcome
from quillgauge.operators import (
    authors,
    catalogue,
    deliveries,
    matching,
    sentiment,
    words,
)
from quillgauge.sources.delivery import Delivery
from quillgauge.sources.files import FileSet
from quillgauge.sources.schemas import DATASETS
from quillgauge.sources.storage import save
from quillgauge.sources.tables import Tables
from quillgauge.sources.text_files import read_lines
from quillgauge.streaming import alerts, ingest, totals
from quillgauge.streaming.feeds import FILES_PER_BATCH, read_table_stream
from quillgauge.streaming.runner import StreamJob

Dataset = Literal["reviews", "books", "profiles"]
ListRule = Literal["literal", "toggle", "split"]
TokenRule = Literal["ascii", "unicode", "alpha", "ascii_whole"]

OPTION_HELP = {
    "files": "raw CSV file, or folder of them",
    "folders": "raw CSV files, or folders of them",
    "dataset": "what the input holds; for raw files by default the first of these words in each file's path",
    "table": "Parquet table",
    "tables": "folder with reviews.parquet, books.parquet, author_profiles.parquet and lexicon.parquet",
    "reviews": "reviews as cleaned CSV, or as Parquet if the path ends in .parquet",
    "books": "books as cleaned CSV, or as Parquet if the path ends in .parquet",
    "profiles": "author profiles as cleaned CSV, or as Parquet if the path ends in .parquet",
    "raw_reviews": "reviews as a raw CSV file, or a folder of them, under any names",
    "raw_books": "books as a raw CSV file, or a folder of them, under any names",
    "raw_profiles": "author profiles as a raw CSV file, or a folder of them, under any names",
    "per_file": "report each file under its path as given, with the records that cleaning keeps",
    "growing": "the files are still being written: leave a last record that may be half written for a later run",
    "reread": "also read the files whose size and time haven't changed",
    "texts": "text file, or folder of them, with one review per line",
    "lists": "folder with the three label lists that classify writes",
    "book_list": "comma-separated list of book authors",
    "profile_list": "comma-separated list of profile names",
    "lexicon": "CSV or Parquet table of word and polarity, in place of the built-in forty words",
    "output": "folder for the results",
    "column": "header name of the text column, or its position from 0",
    "authors_column": "header name of the author lists, or their position from 0",
    "name_column": "header name of the profile names, or their position from 0",
    "raw": "the reviews are raw CSV, in which texts may span lines",
    "keep_order": "keep the records in order, which --max-reviews, --max-books and --latest-only go by; costs a sort",
    "no_header": "the files have no header",
    "token_rule": "what counts as a word",
    "list_rule": "how author lists are read",
    "skip_hitless": "leave titles without sentiment words out of an author's mean",
    "latest_only": "let only the last catalogue row of a title count",
    "max_reviews": "use only this many reviews, in file order",
    "max_books": "use only this many books, in file order",
    "top": "length of the list",
    "min_hits": "sentiment words that a title needs",
    "keyword": "text to look for, taken literally and in any case",
    "batches": "number of batches",
    "name": "which one",
    "every": "keep running and look for new input at this interval, such as '5 minutes'; else stop when caught up",
}

COMMANDS: list[Callable] = []


def command(function: Callable) -> Callable:
    """Register a function as a CLI command, with one option for each parameter after the Spark session."""
    COMMANDS.append(function)
    return function


@command
def clean_files(
    spark: SparkSession,
    files: str,
    output: str,
    dataset: Dataset | None = None,
    keep_order: bool = False,
) -> Outcome:
    """Clean raw CSV files and write one fully quoted CSV per dataset."""
    delivery = Delivery.read_once(FileSet.at(spark, files), dataset)
    return cleaning.clean_files(
        delivery, output, [dataset] if dataset else DATASETS, keep_order
    )


@command
def clean_table(
    spark: SparkSession, table: str, dataset: Dataset, output: str
) -> DataFrame:
    """Clean a Parquet table and write it as quoted CSV."""
    return cleaning.write_cleaned_table(read_parquet(spark, table), dataset, output)


@command
def check_files(
    spark: SparkSession, files: str, dataset: Dataset | None = None
) -> DataFrame:
    """Show each raw file's encoding and missing columns, listing rejected files first."""
    return deliveries.validate_files(read_raw_files(spark, files, dataset)).orderBy(
        "accepted", "file_name"
    )


@command
def quarantine(spark: SparkSession, files: str, output: str) -> Outcome:
    """Quarantine raw records that have too many fields or repeat the header."""
    return cleaning.quarantine_bad_records(read_raw_files(spark, files), output)


@command
def column_types(
    spark: SparkSession, files: str, dataset: Dataset | None = None
) -> DataFrame:
    """Infer the column types of raw files from all their records."""
    return deliveries.infer_column_types(read_raw_files(spark, files, dataset)).orderBy(
        "dataset", "column_name"
    )


@command
def count_records(
    spark: SparkSession,
    folders: list[str],
    dataset: Dataset | None = None,
    per_file: bool = False,
    no_header: bool = False,
    output: str | None = None,
) -> Outcome:
    """Count CSV records (not lines) per dataset or per file, and optionally save the counts."""
    count_fn = counting.count_by_file if per_file else counting.count_by_dataset
    result = count_fn(FileSet.of(spark, *folders), dataset, has_header=not no_header)
    counts_df = save(result.table, f"{output}/counts") if output else result.table
    return Outcome(counts_df.orderBy("path" if per_file else "dataset"), result.report)


@command
def sync_files(
    spark: SparkSession, folders: list[str], output: str, reread: bool = False
) -> Outcome:
    """Ingest records added to CSV files since the last run, and report on every file."""
    result = syncing.sync_files(FileSet.of(spark, *folders), output, reread)
    return Outcome(result.table.orderBy("path"), result.report)


@command
def classify(
    spark: SparkSession,
    books: str,
    reviews: str,
    output: str,
    lexicon: str | None = None,
    list_rule: ListRule = "literal",
    skip_hitless: bool = False,
    latest_only: bool = False,
    max_books: int | None = None,
    max_reviews: int | None = None,
) -> Outcome:
    """Label every author good, bad or neutral, and write one name list per label."""
    labelled_df = authors.classify_authors(
        read_dataset(spark, books, "books", limit=max_books, ordered=latest_only),
        read_dataset(spark, reviews, "reviews", limit=max_reviews),
        read_lexicon(spark, lexicon),
        list_rule,
        skip_hitless,
        latest_only,
    )
    return labelling.publish_labels(labelled_df, output)


@command
def match(spark: SparkSession, lists: str, profiles: str, output: str) -> DataFrame:
    """Match each label list against author profiles, and write the matched authors and a summary."""
    return labelling.publish_match_report(
        lists, read_dataset(spark, profiles, "profiles"), output
    )


@command
def reputation(
    spark: SparkSession,
    books: str,
    reviews: str,
    profiles: str,
    output: str,
    lexicon: str | None = None,
    list_rule: ListRule = "literal",
) -> DataFrame:
    """Write the main report: the share of good, bad and neutral authors who have a profile."""
    summary_df = matching.build_author_reputation_report(
        read_dataset(spark, books, "books"),
        read_dataset(spark, reviews, "reviews"),
        read_dataset(spark, profiles, "profiles"),
        read_lexicon(spark, lexicon),
        list_rule=list_rule,
    )
    return labelling.publish_summary(summary_df, output)


@command
def run_all(
    spark: SparkSession,
    output: str,
    raw_reviews: str | None = None,
    raw_books: str | None = None,
    raw_profiles: str | None = None,
    files: str | None = None,
    lexicon: str | None = None,
) -> Outcome:
    """Clean, classify, match and report from three raw inputs or one folder, resuming an interrupted run."""
    paths = {
        dataset: path
        for dataset, path in zip(DATASETS, (raw_reviews, raw_books, raw_profiles))
        if path
    }
    if len(paths) != (0 if files else len(DATASETS)):
        raise ValueError(
            "Give either --raw-reviews, --raw-books and --raw-profiles, or --files"
        )
    return chain.run_pipeline(
        spark, files or paths, output, read_lexicon(spark, lexicon)
    )


@command
def lexicon_counts(
    spark: SparkSession, reviews: str, lexicon: str | None = None
) -> DataFrame:
    """Show how often each sentiment word occurs."""
    texts_df = read_table(spark, reviews, {"review_text": "review_text"})
    return sentiment.lexicon_counts(texts_df, read_lexicon(spark, lexicon)).orderBy(
        "polarity", "place"
    )


@command
def polarity_totals(
    spark: SparkSession, reviews: str, lexicon: str | None = None
) -> DataFrame:
    """Show the total positive and negative word counts and the dominant polarity."""
    texts_df = read_table(spark, reviews, {"review_text": "review_text"})
    return sentiment.polarity_totals(texts_df, read_lexicon(spark, lexicon))


@command
def top_titles(
    spark: SparkSession, reviews: str, top: int = 10, lexicon: str | None = None
) -> DataFrame:
    """Show the titles with the most sentiment words."""
    scores_df = sentiment.title_scores(
        read_dataset(spark, reviews, "reviews"), read_lexicon(spark, lexicon)
    )
    return sentiment.get_top_titles_by_hits(scores_df, top)


@command
def sentiment_report(
    spark: SparkSession, raw_reviews: str, output: str, lexicon: str | None = None
) -> Outcome:
    """Write the sentiment word counts, polarity totals and top titles from one pass over raw or cleaned CSV."""
    delivery = Delivery.from_folder(spark, raw_reviews, "reviews")
    return reports.publish_sentiment_report(
        delivery, output, read_lexicon(spark, lexicon)
    )


@command
def rank_titles(
    spark: SparkSession,
    reviews: str,
    top: int = 10,
    min_hits: int = sentiment.MIN_HITS,
    lexicon: str | None = None,
) -> DataFrame:
    """Show the best and the worst reviewed titles."""
    scores_df = sentiment.title_scores(
        read_dataset(spark, reviews, "reviews"), read_lexicon(spark, lexicon)
    )
    ranking_df = sentiment.title_rankings(scores_df, top, min_hits).orderBy(
        "side", "place"
    )
    return ranking_df.select(
        "side", "place", "short_title", "pos", "neg", "total", "score_text"
    )


@command
def top_words(
    spark: SparkSession,
    reviews: str,
    column: str | int = "review_text",
    raw: bool = False,
    token_rule: TokenRule = "ascii",
    max_reviews: int | None = None,
    top: int = 10,
) -> DataFrame:
    """Show the most frequent words in the reviews."""
    if raw:
        texts_df = read_raw_column(spark, reviews, "review_text", column, max_reviews)
    else:
        texts_df = read_table(spark, reviews, {"review_text": column}, max_reviews)
    return words.top_words(texts_df, top, token_rule)


@command
def top_words_in_text(
    spark: SparkSession, texts: str, token_rule: TokenRule = "unicode", top: int = 10
) -> DataFrame:
    """Show the most frequent words in plain text files."""
    return words.top_words(read_lines(spark, texts, "review_text"), top, token_rule)


@command
def count_keyword(
    spark: SparkSession,
    files: str,
    keyword: str = words.DEFAULT_KEYWORD,
    column: str | int = "review_text",
) -> DataFrame:
    """Count the reviews in raw CSV whose text contains a keyword."""
    return words.count_keyword_matches(
        read_raw_column(spark, files, "review_text", column), keyword
    )


@command
def export_text(
    spark: SparkSession, reviews: str, output: str, max_reviews: int | None = None
) -> Outcome:
    """Export non-blank review texts as plain text, one per line."""
    texts_df = read_table(
        spark, reviews, {"review_text": "review_text"}, ordered=max_reviews is not None
    )
    return exports.export_review_text(texts_df, output, max_reviews)


@command
def list_authors(
    spark: SparkSession, books: str, output: str, list_rule: ListRule = "toggle"
) -> Outcome:
    """Write a sorted, comma-separated list of the catalogue's authors."""
    names_df = catalogue.get_distinct_authors(
        read_table(spark, books, {"authors": "authors"}), list_rule
    )
    return exports.export_name_list(names_df, output)


@command
def list_profiles(spark: SparkSession, profiles: str, output: str) -> Outcome:
    """Write a sorted, comma-separated list of the profile names."""
    return exports.export_name_list(
        matching.profile_names(read_dataset(spark, profiles, "profiles")), output
    )


@command
def compare_lists(spark: SparkSession, book_list: str, profile_list: str) -> Outcome:
    """Show the names present in both comma-separated lists."""
    return exports.compare_name_lists(spark, book_list, profile_list)


@command
def common_authors(
    spark: SparkSession,
    raw_books: str,
    raw_profiles: str,
    authors_column: str | int = 2,
    name_column: str | int = 1,
) -> Outcome:
    """Show the authors present in both the raw book and profile files, ignoring case."""
    return exports.find_common_authors(
        read_raw_column(spark, raw_books, "authors", authors_column),
        read_raw_column(spark, raw_profiles, "author_name", name_column),
    )


@command
def merge_word_counts(
    spark: SparkSession,
    reviews: str,
    output: str,
    batches: int = 3,
    growing: bool = False,
) -> Outcome:
    """Merge word counts from reviews added since the last run into a stored count table."""
    source = read_incremental_input(spark, reviews, "review_text")
    return incremental.merge_word_counts(source, output, batches, growing=growing)


@command
def upsert_books(
    spark: SparkSession,
    books: str,
    output: str,
    batches: int = 3,
    growing: bool = False,
) -> Outcome:
    """Upsert catalogue rows added since the last run into a stored table keyed by title."""
    source = read_incremental_input(spark, books, "title", "authors", "categories")
    return incremental.upsert_books(source, output, batches, growing)


@command
def merge_delivery(
    spark: SparkSession,
    reviews: str,
    files: str,
    output: str,
    lexicon: str | None = None,
    growing: bool = False,
) -> Outcome:
    """Merge raw review files into stored title counts, counting each record exactly once."""
    baseline_df = read_dataset(spark, reviews, "reviews")
    delivery = Delivery.read_once(FileSet.at(spark, files))
    return incremental.merge_delivered_reviews(
        baseline_df, delivery, output, read_lexicon(spark, lexicon), growing
    )


@command
def relabel(
    spark: SparkSession,
    books: str,
    reviews: str,
    files: str,
    output: str,
    lexicon: str | None = None,
    growing: bool = False,
) -> Outcome:
    """Update stored author labels from raw review and book files, and show new or changed authors."""
    baseline_dfs = read_dataset(spark, books, "books"), read_dataset(
        spark, reviews, "reviews"
    )
    delivery = Delivery.read_once(FileSet.at(spark, files))
    return incremental.relabel_after_delivery(
        *baseline_dfs, delivery, output, read_lexicon(spark, lexicon), growing
    )


@command
def stream_files(
    spark: SparkSession,
    files: str,
    output: str,
    lexicon: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Clean and score raw review files as they arrive in a folder."""
    return _run_job(
        ingest.review_folder_job(spark, files, output, read_lexicon(spark, lexicon)),
        every,
    )


@command
def stream(
    spark: SparkSession,
    name: Literal["words", "titles", "authors", "months", "alerts", "support"],
    tables: str,
    output: str,
    keyword: str = words.DEFAULT_KEYWORD,
    min_hits: int = sentiment.MIN_HITS,
    every: str | None = None,
) -> DataFrame:
    """Run a streaming job that updates its result as Parquet files arrive in the review table."""
    data = Tables(spark, tables)
    # Support alerts depend on review order, so a backlog must be sorted within a single micro-batch.
    df = read_table_stream(
        spark,
        data.path("reviews"),
        "reviews",
        None if name == "support" else FILES_PER_BATCH,
    )
    job_factories = {
        "words": lambda: totals.word_count_job(df, output),
        "titles": lambda: totals.title_score_job(df, output, data.lexicon),
        "authors": lambda: totals.author_label_job(
            df, data.books, data.profiles, output, data.lexicon
        ),
        "months": lambda: totals.monthly_sentiment_job(
            df, output, data.lexicon, keyword
        ),
        "alerts": lambda: alerts.keyword_alert_job(df, data.books, output, keyword),
        "support": lambda: alerts.support_reached_job(
            df, output, data.lexicon, min_hits
        ),
    }
    return _run_job(job_factories[name](), every)


@command
def train(
    spark: SparkSession,
    name: Literal["lexicon", "polarity", "stars", "categories"],
    tables: str,
    output: str,
) -> Outcome | DataFrame:
    """Train a model, save it with its predictions, and report evaluation metrics."""
    data = Tables(spark, tables)
    jobs = {
        "lexicon": lambda: learning.train_lexicon(data.reviews, output, data.lexicon),
        "polarity": lambda: learning.train_review_polarity_model(data.reviews, output),
        "stars": lambda: learning.train_author_rating_model(
            data.books, data.reviews, output
        ),
        "categories": lambda: learning.train_book_category_model(data.books, output),
    }
    return jobs[name]()


@command
def query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> DataFrame:
    """Run a named query on a folder of Parquet tables, and optionally save its result as Parquet."""
    queries = plans.all_queries()
    if name not in queries:
        raise ValueError(
            f"There is no query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, tables)
    return save(result_df, f"{output}/{name}") if output else result_df


def _run_job(job: StreamJob, every: str | None) -> DataFrame:
    if every is None:
        return job.catch_up()
    job.start(every).awaitTermination()
    return job.result()
