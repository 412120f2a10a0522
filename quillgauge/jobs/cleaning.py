"""Write cleaned datasets as quoted CSV, and quarantine bad records."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, format_string, when

from quillgauge.jobs.outcome import Outcome, write_with_counts, finish_job
from quillgauge.operators import deliveries
from quillgauge.operators.cleaning import RULES, clean
from quillgauge.sources.delivery import Delivery, is_accepted_record
from quillgauge.sources.quoted_csv import write_csv
from quillgauge.sources.schemas import DATASETS
from quillgauge.sources.storage import Location, overwrite_writer, save

# Maximum records per part file when a source file is written with its own header.
RECORDS_PER_PIECE = 100_000


def write_cleaned_table(rows: DataFrame, dataset: str, output: str) -> DataFrame:
    """Clean a reviews, books or profiles table, write it to `<output>/<dataset>`, and read it back."""
    return write_csv(clean(rows, RULES[dataset]), f"{output}/{dataset}")


def clean_files(
    delivery: Delivery,
    output: str,
    datasets: Iterable[str] = DATASETS,
    keep_order: bool = False,
) -> Outcome:
    """Clean raw files, write each dataset to `<output>/<dataset>`, and report kept and skipped record counts.

    Files are read and parsed once. Those that match no dataset are listed in `<output>/left_out` and reported.
    All columns are preserved: see `write_cleaned_dataset`.

    `keep_order` sorts by file name and record number, for downstream jobs that take the first or last rows.
    """
    delivery = delivery.stored()
    headers = deliveries.collect_header_names(delivery)
    skip_reason = when(~col("dataset").isin(*DATASETS), "unassigned")
    skip_report = report_skipped_files(
        save(delivery.left_out(skip_reason), f"{output}/left_out")
    )
    assigned = delivery.where(skip_reason.isNull())
    if keep_order:
        assigned = replace(
            assigned, rows=assigned.rows.orderBy("file_name", "record_no")
        )
    counts = {
        name: write_cleaned_dataset(assigned, name, headers[name], output)
        for name in datasets
    }
    return finish_job(
        "clean files", deliveries.clean_records(delivery), **counts, **skip_report
    )


def report_skipped_files(skipped_files: DataFrame) -> dict:
    """Return the number of skipped files and the reasons for the first ten, or an empty dict if there are none."""
    examples = dict(
        skipped_files.select("file_name", "reason").orderBy("file_name").take(10)
    )
    return (
        {"n_files_left_out": skipped_files.count(), "left_out_for": examples}
        if examples
        else {}
    )


def write_cleaned_dataset(
    delivery: Delivery, dataset: str, headers: list[str], output: str
) -> dict[str, int]:
    """Write one dataset's cleaned records to `<output>/<dataset>`, and return the kept and skipped counts.

    The output uses `headers` as column names and includes records from every file with a core column. A file with no
    core column, duplicate column names or extra columns is written in full to
    `<output>/own_header/<dataset>/file_id=<id>`. `<output>/own_header/<dataset>_files` maps those IDs to file names.
    """

    def write(records: DataFrame) -> None:
        write_csv(
            deliveries.clean_dataset(replace(delivery, rows=records), dataset, headers),
            f"{output}/{dataset}",
        )

    subset = delivery.of(dataset)
    counts = write_with_counts(
        subset.records,
        write,
        kept=count_if(is_accepted_record()),
        skipped=count_if(~is_accepted_record()),
    )
    unmapped = subset.where(deliveries.has_unmapped_columns(headers))
    path = f"{output}/own_header/{dataset}"
    if (n_unmapped := unmapped.files.count()) or Location(
        unmapped.files.sparkSession, path
    ).exists():
        write_csv(unmapped.files.select("file_id", "file_name"), f"{path}_files")
        _write_by_file(deliveries.clean_lines(unmapped, dataset), path)
    return counts | ({"files_under_own_header": n_unmapped} if n_unmapped else {})


def _write_by_file(lines: DataFrame, path: str) -> None:
    """Write each file's lines in order, split into chunks. Each starts with the header and is written by one task."""
    chunks = lines.withColumn(
        "piece", format_string("%08d", expr(f"record_no div {RECORDS_PER_PIECE}"))
    )
    headers = lines.where("record_no = 0").join(
        chunks.select("file_id", "piece").distinct(), "file_id"
    )
    with_headers = (
        chunks.where("record_no > 0")
        .unionByName(headers)
        .repartition("file_id", "piece")
    )
    sorted_lines = with_headers.sortWithinPartitions(
        "file_id", "piece", "record_no"
    ).drop("record_no")
    overwrite_writer(sorted_lines, path).partitionBy("file_id", "piece").option(
        "maxRecordsPerFile", 0
    ).text(path)


def quarantine_bad_records(delivery: Delivery, output: str) -> Outcome:
    """Write all bad records to `<output>/faults`, and copy those that readers skip to `<output>/quarantine`."""
    bad_records = save(deliveries.find_bad_records(delivery), f"{output}/faults")
    skipped = bad_records.where(~col("kept")).select(
        "file_id", "file_name", "record_no", "reason", "record"
    )
    save(skipped, f"{output}/quarantine")
    return finish_job(
        "quarantine",
        bad_records,
        **dict(bad_records.groupBy("reason").count().collect()),
    )
