"""Incremental ingestion of raw CSV records from new and appended files.

The store tracks the count and digest of each file's committed records. A trailing record without a line terminator
may be only partially written. It is kept in the file's state rather than with the committed records, so that the
next run can replace it with the complete record.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bit_xor,
    coalesce,
    col,
    count,
    length,
    lit,
    struct,
    transform,
    when,
)

from quillgauge.functions import csv_text
from quillgauge.jobs.cleaning import report_skipped_files
from quillgauge.jobs.outcome import Outcome, finish_job
from quillgauge.operators.relational import skew_join
from quillgauge.sources.delivery import (
    Delivery,
    is_incomplete_record,
    raw_bytes,
    record_hash,
)
from quillgauge.sources.files import FileSet
from quillgauge.sources.storage import Location, materialize, save, scratch_scope
from quillgauge.sources.store import Batch, Store, Table, upsert
from quillgauge.sources.versions import CHANGED, record_digest

RECORDS = Table(
    "records", "location string, path string, record_no bigint, fields array<string>"
)
FILES = Table(
    "files",
    "location string, path string, size bigint, modified bigint, header array<string>, n_settled bigint, "
    "digest bigint, unfinished struct<bytes: binary, fields: array<string>>, problem string",
    upsert("location"),
)
# Input bytes committed per batch. This bounds the work lost when a run is interrupted.
BATCH_BYTES = 2**40

_SYNCED_STATUSES = ("new", "grown", "unchanged")
_STATE_FIELDS = ("header", "n_settled", "digest", "unfinished")


def sync_files(
    files: FileSet, output: str, reread: bool = False, batch_bytes: int = BATCH_BYTES
) -> Outcome:
    """Ingest all new records, including malformed and duplicate ones, and report the status of every file.

    The report is also written to `<output>/report`. It has each file's `path` as given, the number of records added by
    this run (`n_added`), the total stored (`n_stored`), and a `status`: `new` on first ingestion, otherwise `grown` or
    `unchanged`. A file is skipped if it is `missing`, `unreadable` or `being_copied`, or has `changed` other than by
    appending. Ingestion resumes once its stored records are a prefix of the file again.

    Files with unchanged size and modification time aren't opened unless `reread` is set. Records are retained when
    their source file is deleted. Batches are atomic, so an interrupted run resumes after the last committed batch.
    """
    store = Store(files.spark, output, RECORDS, FILES)
    store_prefix = f"{Location(files.spark, output).absolute()}/"
    files = files.where(lambda file: not file.location.startswith(store_prefix))
    previous_state = store.read(FILES)
    pending = (files if reread else files.unseen(previous_state)).where(
        lambda file: not file.problem
    )
    for batch_files in pending.in_batches(batch_bytes):
        with scratch_scope(files.spark):
            store.append(
                "sync", _ingest_batch, Delivery.read_once(batch_files, dataset="any")
            )
    report_df = save(
        _build_sync_report(files.table(), previous_state, store.read(FILES)),
        f"{output}/report",
    )
    totals = sorted(
        report_df.groupBy("status").agg(count("*"), F.sum("n_added")).collect()
    )
    skipped_files = (
        report_df.where(~col("status").isin(*_SYNCED_STATUSES))
        .select("path", "status")
        .toDF("file_name", "reason")
    )
    metrics = {
        "files": {status: n for status, n, _ in totals},
        "n_added": sum(n_added for *_, n_added in totals),
    }
    return finish_job(
        "sync files", report_df, **metrics, **report_skipped_files(skipped_files)
    )


def read_synced_records(spark: SparkSession, output: str) -> DataFrame:
    """Return all stored records with their file's `location` and `path`, their `record_no` and their `fields`."""
    store = Store(spark, output)
    n_batches = len(store.applied())
    incomplete_files = store.read(FILES, n_batches).where("unfinished IS NOT NULL")
    partial_records = incomplete_files.selectExpr(
        "location", "path", "n_settled + 1", "unfinished.fields"
    )
    return store.read(RECORDS, n_batches).union(partial_records)


def read_synced_headers(spark: SparkSession, output: str) -> DataFrame:
    """Return the `location`, `path` and CSV `header` of every synced file."""
    return (
        Store(spark, output)
        .read(FILES)
        .where("n_settled IS NOT NULL")
        .select("location", "path", "header")
    )


def _ingest_batch(batch: Batch, delivery: Delivery) -> None:
    previous_state = batch.read(FILES, delivery.origins.select("location")).select(
        "location", struct(*_STATE_FIELDS).alias("old")
    )
    incoming_files = delivery.origins.drop("dataset", "file_name").join(
        previous_state, "location", "left"
    )
    incoming_files = materialize(
        incoming_files.withColumn("n_old", coalesce("old.n_settled", lit(0)))
    )
    files = materialize(_validate_files(delivery, incoming_files))

    appended_files = files.where("problem IS NULL AND n_settled > n_old")
    ranges = materialize(
        appended_files.select(
            "file_id", "location", "path", "n_old", "n_settled", "is_cut_utf8"
        )
    )
    new_records = skew_join(delivery.records, ranges, "file_id").where(
        "record_no > n_old AND record_no <= n_settled"
    )
    batch.add(
        RECORDS,
        new_records.select(
            "location", "path", "record_no", _fix_encoding("fields").alias("fields")
        ),
    )

    # Save a changed file's size and modification time so it isn't reread until it changes again.
    # An unreadable file gets a null size so it is retried.
    state = (
        when(col("problem").isNull(), struct(*_STATE_FIELDS))
        .otherwise(col("old"))
        .alias("state")
    )
    size = when(
        col("problem").isNull() | (col("problem") == CHANGED), col("size")
    ).alias("size")
    state_updates = files.select("location", "path", size, "modified", state, "problem")
    batch.add(
        FILES,
        state_updates.select(
            "location", "path", "size", "modified", "state.*", "problem"
        ),
    )


def _summarize_files(delivery: Delivery, incoming_files: DataFrame) -> DataFrame:
    """Return each file's full digest, the digest of its first `n_old` records, and its `next` and `last` records."""
    record_no = col("record_no")
    record_bytes = raw_bytes("record")
    records = delivery.records.withColumn("digest", record_digest(record_hash()))
    by_file = skew_join(
        records, incoming_files.select("file_id", "n_old"), "file_id"
    ).groupBy("file_id", "n_old")
    file_stats = materialize(
        by_file.agg(
            F.max(record_no).alias("n_records"),
            bit_xor("digest").alias("whole_digest"),
            bit_xor(when(record_no <= col("n_old"), col("digest"))).alias("old_digest"),
            F.min(when(~csv_text.is_utf8(record_bytes), record_no)).alias(
                "first_not_utf8"
            ),
        )
    )
    boundary_keys = file_stats.selectExpr(
        "file_id", "stack(2, 'next', n_old + 1, 'last', n_records) AS (edge, record_no)"
    )
    record = struct(record_bytes.alias("bytes"), "fields", "record", "digest")
    boundary_aggs = (
        any_value(when(col("edge") == name, record), True).alias(name)
        for name in ("next", "last")
    )
    boundary_records = (
        records.join(boundary_keys, ["file_id", "record_no"])
        .groupBy("file_id")
        .agg(*boundary_aggs)
    )
    return file_stats.drop("n_old").join(boundary_records, "file_id")


def _validate_files(delivery: Delivery, incoming_files: DataFrame) -> DataFrame:
    """Return each incoming file with its previous state (`old`), its current state, and any `problem`."""
    files = incoming_files
    for metadata_df in (
        delivery.files.dropDuplicates(["file_id"]),
        delivery.unread,
        _summarize_files(delivery, incoming_files),
    ):
        files = files.join(metadata_df.drop("dataset", "file_name"), "file_id", "left")
    files = files.fillna(0, ["n_records", "whole_digest", "old_digest"])

    last_record = col("last")
    partial_bytes = col("old.unfinished.bytes")
    is_incomplete = last_record.isNotNull() & is_incomplete_record(last_record.record)
    extends_partial = partial_bytes.isNull() | col("next.bytes").substr(
        lit(1), length(partial_bytes)
    ).eqNullSafe(partial_bytes)
    is_append_only = (
        col("old_digest") == coalesce("old.digest", lit(0))
    ) & extends_partial
    files = files.withColumn(
        "is_cut_utf8",
        is_incomplete & col("first_not_utf8").eqNullSafe(col("n_records")),
    )
    current_state = {
        "n_settled": col("n_records") - is_incomplete.cast("long"),
        "digest": col("whole_digest").bitwiseXOR(
            when(is_incomplete, last_record.digest).otherwise(0)
        ),
        "unfinished": when(is_incomplete, last_record.dropFields("record", "digest")),
        "problem": coalesce("reason", when(~is_append_only, CHANGED)),
    }
    return files.withColumns(current_state).select(
        *incoming_files.columns, *_STATE_FIELDS, "is_cut_utf8", "problem"
    )


def _fix_encoding(fields_col: str) -> Column:
    """Re-decode committed records as UTF-8 when a file truncated mid-character was misdetected as Latin-1."""
    as_utf8 = transform(fields_col, lambda field: raw_bytes(field).cast("string"))
    return when(col("is_cut_utf8"), as_utf8).otherwise(col(fields_col))


def _build_sync_report(
    listed_files: DataFrame, previous_state: DataFrame, current_state: DataFrame
) -> DataFrame:
    n_stored = col("n_settled") + col("unfinished").isNotNull().cast("long")
    previous_counts = previous_state.select("location", n_stored.alias("n_before"))
    current_counts = current_state.select(
        "location", n_stored.alias("n_after"), col("problem").alias("found")
    )
    n_after, n_before = (coalesce(name, lit(0)) for name in ("n_after", "n_before"))
    synced_status = (
        when(col("n_before").isNull(), "new")
        .when(n_after > n_before, "grown")
        .otherwise("unchanged")
    )
    status = coalesce("problem", "found", synced_status).alias("status")
    joined_df = listed_files.join(previous_counts, "location", "left").join(
        current_counts, "location", "left"
    )
    return joined_df.select(
        "path", status, (n_after - n_before).alias("n_added"), n_after.alias("n_stored")
    )
