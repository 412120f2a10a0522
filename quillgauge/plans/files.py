"""Queries that validate, count, read and clean raw CSV input files."""

from pyspark.sql import DataFrame, SparkSession

from quillgauge.jobs import chain, cleaning, reports
from quillgauge.jobs.outcome import Outcome
from quillgauge.operators import deliveries, relational
from quillgauge.sources.delivery import cell, padded_fields
from quillgauge.sources.files import FileSet
from quillgauge.sources.quoted_csv import read_csv
from quillgauge.sources.schemas import REQUIRED_COLUMNS, header_name
from quillgauge.sources.storage import create_scratch_folder
from quillgauge.sources.tables import Tables


def clean_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Clean all raw files, write one quoted CSV per dataset and return the cleaned records."""
    return cleaning.clean_files(
        Tables(spark, folder).delivery, create_scratch_folder(spark, "clean")
    ).table


def reputation_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Build the main report from the raw files alone, persisting the intermediate stages."""
    return _run_delivery_pipeline(
        Tables(spark, folder), create_scratch_folder(spark, "chain")
    ).table


def chain_record_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main report pipeline and count input records by outcome: used, or dropped with a reason."""
    output = create_scratch_folder(spark, "chain")
    _run_delivery_pipeline(Tables(spark, folder), output)
    return read_csv(
        spark,
        f"{output}/outcomes",
        "dataset string, outcome string, n_records bigint, n_files bigint",
    )


def sentiment_report_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report lexicon word counts, polarity totals and top titles from the raw review files."""
    tables = Tables(spark, folder)
    return reports.publish_sentiment_report(
        tables.delivery, create_scratch_folder(spark, "report"), tables.lexicon
    ).table


def file_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records in each file before and after cleaning."""
    return deliveries.file_record_counts(Tables(spark, folder).delivery)


def record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the files and CSV records (not physical lines) in each dataset."""
    return deliveries.record_counts(Tables(spark, folder).delivery)


def csv_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report each file's encoding and the presence and position of its dataset's required columns."""
    return deliveries.validate_files(Tables(spark, folder).delivery).drop("file_name")


def csv_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return repeated headers and records with the wrong field count. Skipped records are quarantined."""
    result = cleaning.quarantine_bad_records(
        Tables(spark, folder).delivery, create_scratch_folder(spark, "quarantine")
    )
    return result.table.drop("file_name", "record")


def csv_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the type of each column in each dataset from all of its values."""
    return deliveries.infer_column_types(Tables(spark, folder).delivery)


def csv_scan_multiline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw fields of every record in every file, preserving embedded line breaks."""
    return Tables(spark, folder).delivery.records.select(
        "file_id", "record_no", "fields"
    )


def csv_scan_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw titles, review text and names from all files, whether encoded as UTF-8 or Latin-1."""
    return Tables(spark, folder).delivery.table(
        ["title", "review_text", "authors", "author_name"]
    )


def csv_scan_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Align records with their file's header, skipping those with extra fields and null-padding short ones."""
    return (
        Tables(spark, folder)
        .delivery.kept_records()
        .select("file_id", "record_no", padded_fields().alias("fields"))
    )


def drop_header_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the title and text of each record in the valid review files, excluding header rows."""
    records = Tables(spark, folder).delivery.of("reviews").accepted().records
    columns = REQUIRED_COLUMNS["reviews"]
    raw_reviews = records.select(
        *(cell(name).alias(name) for name in map(header_name, columns))
    )
    return relational.drop_header_rows(raw_reviews).toDF(*columns)


def _run_delivery_pipeline(tables: Tables, output: str) -> Outcome:
    input_fingerprint = FileSet.at(tables.spark, tables.path("csv_files")).fingerprint()
    return chain.process_raw_files(
        tables.spark, tables.delivery.stored, input_fingerprint, output, tables.lexicon
    )
