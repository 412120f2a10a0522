"""Count records in a list of files and directories. Every file is either counted or reported as skipped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from quillgauge.jobs.cleaning import report_skipped_files
from quillgauge.jobs.outcome import Outcome, finish_job
from quillgauge.operators.deliveries import file_record_counts
from quillgauge.sources.delivery import Delivery
from quillgauge.sources.files import FileSet
from quillgauge.sources.listing import MISSING
from quillgauge.sources.storage import materialize


def count_by_file(
    files: FileSet, dataset: str | None = None, has_header: bool = True
) -> Outcome:
    """Return one row per file with its input `path`, `dataset`, and either `n_records` and `n_kept` or a `problem`."""

    def count_records(readable_files: FileSet) -> DataFrame:
        delivery = Delivery.from_files(readable_files, dataset)
        counts = file_record_counts(delivery, has_header)
        reasons = delivery.unread.select("file_id", "reason")
        listing = delivery.origins.select("file_id", "path", "dataset").join(
            reasons, "file_id", "left"
        )
        problem = coalesce("reason", when(col("n_records").isNull(), MISSING)).alias(
            "problem"
        )
        joined = listing.join(counts, "file_id", "left")
        return materialize(
            joined.select("dataset", "path", "n_records", "n_kept", problem)
        )

    file_counts = files.despite_faults(count_records)
    skipped_files = (
        file_counts.where("problem IS NOT NULL")
        .select("path", "problem")
        .toDF("file_name", "reason")
    )
    return finish_job(
        "count records", file_counts, **report_skipped_files(skipped_files)
    )


def count_by_dataset(
    files: FileSet, dataset: str | None = None, has_header: bool = True
) -> Outcome:
    """Return `n_files` and `n_records` per `dataset`, and report the skipped files."""
    by_file = count_by_file(files, dataset, has_header)
    aggregates = count("*").alias("n_files"), F.sum("n_records").alias("n_records")
    return Outcome(
        by_file.table.where("problem IS NULL").groupBy("dataset").agg(*aggregates),
        by_file.report,
    )
