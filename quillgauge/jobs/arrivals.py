"""Exactly-once ingestion into a store, even when rows are replayed or source files are appended to."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    max_by,
    struct,
    substring_index,
    xxhash64,
)

from quillgauge.operators.ranking import split_by_range, with_running_total
from quillgauge.operators.relational import skew_join
from quillgauge.sources.delivery import Delivery, is_record
from quillgauge.sources.files import LOCATION, FileSet
from quillgauge.sources.listing import BEING_COPIED
from quillgauge.sources.quoted_csv import read_records
from quillgauge.sources.storage import materialize
from quillgauge.sources.store import Batch, Store, Table
from quillgauge.sources.versions import (
    CHANGED,
    VERSION,
    compare_with_versions,
    prefix_digests,
    find_unrecorded_versions,
)

MERGED_ROWS = Table("rows", "row_key struct<high: bigint, low: bigint>")
MERGED_VERSIONS = Table("versions", VERSION)
ID_RANGES = Table("ids", "last_id bigint")

WriteRows = Callable[[Batch, DataFrame], object]
WriteFiles = Callable[[Batch, Delivery], object]

_IS_NEW = "record_no > n_known AND record_no <= n_records"


def apply_new_rows(
    store: Store,
    df: DataFrame,
    content_cols: list[str],
    n_batches: int,
    write: WriteRows,
) -> None:
    """Write new rows in batches and record their keys. Rows are keyed by a hash of `row_id` and `content_cols`."""

    def write_and_record(batch: Batch, batch_df: DataFrame, last_id: int) -> None:
        write(batch, batch_df)
        batch.add(MERGED_ROWS, batch_df.select("row_key"))
        _record_last_id(batch, last_id)

    hashes = (
        xxhash64(lit(salt), "row_id", *content_cols).alias(salt)
        for salt in ("high", "low")
    )
    keyed = df.select("row_id", *content_cols, struct(*hashes).alias("row_key"))
    seen_keys = store.read(MERGED_ROWS)
    # Materialize the matching keys so their size is known. If small enough to broadcast, no text is shuffled.
    new_rows = keyed.join(
        materialize(keyed.select("row_key").join(seen_keys, "row_key", "left_semi")),
        "row_key",
        "left_anti",
    )
    for last_id, batch_df in split_by_range(new_rows, col("row_id"), n_batches).items():
        store.append("rows", write_and_record, batch_df, last_id)


def apply_new_records(
    store: Store,
    files: FileSet,
    content_cols: list[str],
    n_batches: int,
    write: WriteRows,
    growing: bool = False,
) -> DataFrame:
    """Write new records from cleaned CSV files in batches, and return the skipped files.

    New records get a `row_id` above all existing ones, ordered by file basename. Ingested records are never passed
    to `write` again, so appending to an old file can't restore values that later files overwrote. Files with an
    unchanged size and modification time aren't opened.

    With `growing`, files may be appended to during the read, so a possibly incomplete last record is deferred to a
    later run. A file that ends within its header is also deferred, and is reported as being copied.
    """

    def write_and_record(batch: Batch, batch_df: DataFrame, last_id: int) -> None:
        write(batch, batch_df)
        offsets = batch_df.groupBy("file_id").agg(F.max("record_no").alias("record_no"))
        progress = offsets.join(digests, ["file_id", "record_no"]).join(
            file_status.drop("digest"), "file_id"
        )
        progress = progress.withColumns(
            {"is_whole": expr("record_no = n_records"), "n_records": col("record_no")}
        )
        batch.add(MERGED_VERSIONS, progress.select(*versions.columns))
        _record_last_id(batch, last_id)

    versions = store.read(MERGED_VERSIONS)
    files = files.unseen(versions.where("is_whole"))
    if growing:
        incomplete_files = files.unfinished()
        files = files.set_aside(_find_header_only_files(incomplete_files), BEING_COPIED)
    listing = files.table().withColumns(
        {"file_id": xxhash64("location"), "kin": substring_index("name", "/", -1)}
    )
    skipped_files = (
        listing.where("problem IS NOT NULL")
        .select("name", "problem")
        .toDF("file_name", "reason")
    )
    if not files.readable:
        return skipped_files
    records = read_records(files, content_cols)
    digests = prefix_digests(records)
    if growing:
        incomplete_ids = incomplete_files.table().select(
            xxhash64("location").alias("file_id")
        )
        listing, digests = _defer_incomplete_records(
            listing, digests, incomplete_ids, versions
        )
    file_status = compare_with_versions(
        listing.where("problem IS NULL"), digests, versions
    )
    new_records = _assign_row_ids(
        records,
        file_status,
        store.read(ID_RANGES).agg(F.max("last_id")).first()[0] or 0,
    )
    for last_id, batch_df in split_by_range(
        new_records, col("row_id"), n_batches
    ).items():
        store.append("records", write_and_record, batch_df, last_id)
    _record_duplicate_files(store, file_status)
    return skipped_files.union(
        file_status.where("is_changed").select("name", lit(CHANGED))
    )


def apply_new_raw_records(
    store: Store, delivery: Delivery, write: WriteFiles, growing: bool = False
) -> DataFrame:
    """Write new records from raw files in a single batch, and return the skipped files with reasons.

    Files modified other than by appending are skipped. With `growing`, files may be appended to during the read, so
    a possibly incomplete last record is deferred to a later run. A file that may end mid-character is deferred
    entirely, since its encoding can't be detected yet.
    """

    def write_and_record(batch: Batch) -> None:
        joined = skew_join(delivery.rows, appended_files, "file_id")
        rows = joined.where(~is_record() | expr(_IS_NEW)).drop("n_known", "n_records")
        write(
            batch,
            replace(
                delivery,
                files=delivery.files.join(appended_files, "file_id", "left_semi"),
                rows=rows,
            ),
        )
        batch.add(MERGED_VERSIONS, find_unrecorded_versions(file_status, versions))

    delivery, versions = delivery.stored(), store.read(MERGED_VERSIONS)
    origins = delivery.origins.drop("file_name").join(
        delivery.files.select("file_id", "file_name"), "file_id"
    )
    digests = prefix_digests(delivery.hashed_records())
    deferred_files = origins.limit(0)
    if growing:
        incomplete_files = materialize(delivery.unfinished())
        truncated_utf8 = incomplete_files.where("is_cut_utf8")
        deferred_files, origins = (
            origins.join(truncated_utf8, "file_id", how)
            for how in ("left_semi", "left_anti")
        )
        origins, digests = _defer_incomplete_records(
            origins, digests, incomplete_files, versions
        )
    file_status = compare_with_versions(origins, digests, versions)
    appended_files = materialize(
        _filter_appended_files(file_status).select("file_id", "n_known", "n_records")
    )
    if appended_files.isEmpty():
        _record_duplicate_files(store, file_status)
    else:
        store.append("delivery", write_and_record)
    changed_files = file_status.where("is_changed").select(
        "file_name", lit(CHANGED).alias("reason")
    )
    return changed_files.union(deferred_files.select("file_name", lit(BEING_COPIED)))


def _find_header_only_files(files: FileSet) -> set[str]:
    """Return the locations of files that contain only a header line."""
    line_counts = files.scan("text").groupBy(col(LOCATION).alias("location")).count()
    return set(line_counts.where("count = 1").toArrow()["location"].to_pylist())


def _defer_incomplete_records(
    listing: DataFrame,
    digests: DataFrame,
    incomplete_files: DataFrame,
    versions: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the listing and digests, excluding each incomplete file's last record unless it is already merged.

    An incomplete file's size is set to null, so the next run reopens it even if nothing was appended.
    """
    flagged = incomplete_files.select("file_id", lit(True).alias("waits"))
    merged_digests = versions.join(
        listing.select("location", "file_id"), "location"
    ).select("file_id", "digest")
    last_digests = digests.groupBy("file_id").agg(
        max_by("digest", "record_no").alias("digest")
    )
    deferred_digests = last_digests.join(flagged, "file_id", "left_semi").subtract(
        merged_digests
    )
    updated = (
        listing.join(flagged, "file_id", "left")
        .withColumn("size", expr("IF(waits, NULL, size)"))
        .drop("waits")
    )
    return updated, digests.join(
        materialize(deferred_digests), ["file_id", "digest"], "left_anti"
    )


def _record_last_id(batch: Batch, last_id: int) -> None:
    """Record the `row_id` high-water mark, so records from later files get higher IDs."""
    batch.add(
        ID_RANGES,
        batch.store.spark.sql("SELECT CAST(:id AS bigint) AS last_id", {"id": last_id}),
    )


def _filter_appended_files(file_status: DataFrame) -> DataFrame:
    return file_status.where("NOT is_changed AND n_records > n_known")


def _assign_row_ids(
    records: DataFrame, file_status: DataFrame, last_id: int
) -> DataFrame:
    """Assign each new record a `row_id` greater than `last_id`, and materialize the result."""
    sort_key = struct("kin", "n_known", "location").alias("order")
    appended = _filter_appended_files(file_status).select(
        "file_id",
        "n_known",
        "n_records",
        sort_key,
        expr("n_records - n_known AS n_new"),
    )
    id_offset = (last_id + col("total") - col("n_records")).alias("shift")
    ranges = materialize(
        with_running_total(appended, "order", "n_new").select(
            "file_id", "n_known", "n_records", id_offset
        )
    )
    new_records = skew_join(records, ranges, "file_id").where(_IS_NEW)
    return materialize(
        new_records.select(
            *records.drop("hash").columns, expr("record_no + shift AS row_id")
        )
    )


def _record_duplicate_files(store: Store, file_status: DataFrame) -> None:
    """Record the versions of files with no new records, to avoid rereading them and to detect later changes."""
    unrecorded = materialize(
        find_unrecorded_versions(file_status, store.read(MERGED_VERSIONS))
    )
    if not unrecorded.isEmpty():
        store.append("versions", Batch.add, MERGED_VERSIONS, unrecorded)
