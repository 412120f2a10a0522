"""Streaming ingestion jobs that clean and score raw review files."""

import time
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from quillgauge.functions.lexicon import DEFAULT_LEXICON, AnyLexicon
from quillgauge.operators.deliveries import find_bad_records, clean_records
from quillgauge.operators.relational import union_all
from quillgauge.operators.sentiment import with_hits
from quillgauge.sources.delivery import Delivery, list_source_files
from quillgauge.sources.files import FileSet, is_hidden
from quillgauge.sources.listing import File
from quillgauge.sources.storage import Location, materialize
from quillgauge.sources.store import Batch, Store, Table
from quillgauge.streaming.feeds import FILES_PER_BATCH, read_file_stream
from quillgauge.streaming.runner import StreamJob, create_store_job

RECORDS = Table(
    "records",
    "file_id bigint, record_no bigint, title string, review_score double, review_text string, pos bigint, neg bigint",
)
QUARANTINE = Table(
    "quarantine",
    "file_id bigint, file_name string, record_no bigint, reason string, record string",
)


def review_file_job(
    files: DataFrame, output: str, lexicon: AnyLexicon = DEFAULT_LEXICON
) -> StreamJob:
    """Create a job that cleans and scores review files from a `csv_files` stream and appends their records to a table.

    Files missing the title or text column are rejected. Rejected files and skipped records are written to the
    quarantine table in the same commit as the batch's valid records.
    """

    def ingest_batch(batch: Batch, batch_df: DataFrame) -> None:
        _ingest(batch, Delivery.from_table(batch_df), lexicon)

    return create_store_job(
        files.where(col("dataset") == "reviews"),
        output,
        [RECORDS, QUARANTINE],
        ingest_batch,
    )


def review_folder_job(
    spark: SparkSession,
    folder: str,
    output: str,
    lexicon: AnyLexicon = DEFAULT_LEXICON,
    files_per_batch: int = FILES_PER_BATCH,
    sweep_seconds: float = 3600,
) -> StreamJob:
    """Create a job like `review_file_job` for fully written raw files of any size arriving under a folder.

    Only the file listing is streamed; each batch reads its own files as a regular delivery. Files that match no
    dataset or are unreadable are also quarantined.

    The stream skips empty files and names starting with `_` or `.`, such as in-progress uploads. A separate sweep
    scans the folder for these once the job has caught up, and otherwise at most every `sweep_seconds`. They are
    quarantined as `empty` or `hidden_name`, and a hidden file is ingested once renamed to a visible name.
    """
    base_path, is_relevant = f"{Location(spark, folder).absolute().rstrip('/')}/", col(
        "dataset"
    ).isin("reviews", "other")
    store, next_sweep = Store(spark, output, RECORDS, QUARANTINE), time.monotonic()

    def find_ignored_files(quarantined_df: DataFrame) -> DataFrame:
        ignored_files = FileSet.at(spark, folder).where(
            lambda file: not file.size or is_hidden(file.name)
        )
        reason = coalesce(
            "problem", when(col("size") == 0, "empty").otherwise("hidden_name")
        ).alias("reason")
        ignored_df = (
            list_source_files(ignored_files, None)
            .where(is_relevant)
            .select("file_id", "file_name", reason)
        )
        return ignored_df.join(quarantined_df, "file_id", "left_anti")

    def ingest_batch(batch: Batch, batch_df: DataFrame) -> None:
        nonlocal next_sweep
        files = (
            File(path, path, path.removeprefix(base_path), size, is_in_folder=True)
            for path, size in batch_df.collect()
        )
        ignored_dfs = []
        if time.monotonic() >= next_sweep:
            ignored_dfs, next_sweep = [
                find_ignored_files(batch.read(QUARANTINE))
            ], time.monotonic() + sweep_seconds
        _ingest(
            batch,
            Delivery.read_once(FileSet(spark, tuple(files))).where(is_relevant),
            lexicon,
            *ignored_dfs,
        )

    def quarantine_ignored_files() -> None:
        if not (
            ignored_df := materialize(find_ignored_files(store.read(QUARANTINE)))
        ).isEmpty():
            store.append("sweep", Batch.add, QUARANTINE, ignored_df)

    job = create_store_job(
        read_file_stream(spark, folder, files_per_batch),
        output,
        [RECORDS, QUARANTINE],
        ingest_batch,
    )
    return replace(job, wind_up=quarantine_ignored_files)


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the quarantine table that `review_file_job` wrote to `output`. Rejected files have a null `record_no`."""
    return Store(spark, output).read(QUARANTINE)


def _ingest(
    batch: Batch,
    delivery: Delivery,
    lexicon: AnyLexicon,
    *extra_rejected_dfs: DataFrame,
) -> None:
    delivery = delivery.stored()
    accepted_files = delivery.of("reviews").accepted()
    records = clean_records(accepted_files, ("title", "review_score", "review_text"))
    batch.add(RECORDS, with_hits(records, lexicon).drop("dataset"))
    skipped_records = (
        find_bad_records(accepted_files)
        .where(~col("kept"))
        .drop("n_fields", "n_expected", "kept")
    )
    batch.add(
        QUARANTINE,
        union_all(
            [skipped_records, delivery.left_out().drop("dataset"), *extra_rejected_dfs]
        ),
    )
