"""Readers for the input paths passed to CLI commands."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quillgauge.functions.lexicon import DEFAULT_LEXICON, AnyLexicon, Lexicon
from quillgauge.jobs.cleaning import report_skipped_files
from quillgauge.jobs.outcome import log
from quillgauge.operators.ranking import first_n, with_row_number
from quillgauge.operators.relational import select_fields
from quillgauge.sources.delivery import Delivery, cell
from quillgauge.sources.files import FileSet
from quillgauge.sources.quoted_csv import read_columns, read_header
from quillgauge.sources.schemas import REQUIRED_COLUMNS, header_name
from quillgauge.sources.storage import Location, literal_reader


def read_table(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str | int],
    limit: int | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Read the given columns, optionally limited to the first `limit` rows.

    Paths ending in `.parquet` are read as Parquet, and all others as cleaned CSV.
    """
    ordered = ordered or limit is not None
    if _is_parquet(path):
        df = select_fields(
            read_parquet(spark, path),
            {"row_id": "row_id", **columns} if ordered else columns,
            path,
        )
    else:
        df = read_columns(spark, path, columns, ordered)
    return first_n(df, limit)


def read_dataset(
    spark: SparkSession,
    path: str,
    dataset: str,
    *extra_cols: str,
    limit: int | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Read a dataset's required columns and any `extra_cols` using `read_table`."""
    return read_table(
        spark,
        path,
        {name: name for name in (*REQUIRED_COLUMNS[dataset], *extra_cols)},
        limit,
        ordered,
    )


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet directory with partition discovery, or a single Parquet file regardless of its name."""
    location = Location(spark, path)
    if location.exists() and location.is_folder():
        return literal_reader(spark).parquet(location.absolute())
    return FileSet.at(spark, path).read("parquet")


def read_incremental_input(
    spark: SparkSession, path: str, *columns: str
) -> DataFrame | FileSet:
    """Return rows with their `row_id`, or the source files for CSV input without that column.

    Either form lets an incremental job detect input it has already processed.
    """
    if not _is_parquet(path) and "row_id" not in read_header(
        files := FileSet.at(spark, path)
    ):
        return files
    return read_table(spark, path, {name: name for name in columns}, ordered=True)


def read_raw_files(
    spark: SparkSession, path: str, dataset: str | None = None
) -> Delivery:
    """Read the raw files under a path, logging a warning if any are skipped."""
    delivery = Delivery.from_folder(spark, path, dataset)
    if skipped_files := report_skipped_files(delivery.unread):
        log.warning("Some files of %s are not read: %s", path, skipped_files)
    return delivery


def read_raw_column(
    spark: SparkSession,
    path: str,
    output_col: str,
    source_col: str | int,
    limit: int | None = None,
) -> DataFrame:
    """Read one column from raw CSV files by header name or position, skipping repeated header rows."""
    delivery = read_raw_files(spark, path)
    source_col = header_name(source_col)
    delivery.require(source_col, path)
    df = delivery.data_records().select(
        "file_name", "record_no", cell(source_col).alias(output_col)
    )
    if limit is not None:
        df = with_row_number(df, "file_name", "record_no").where(col("place") <= limit)
    return df.select(output_col)


def read_lexicon(spark: SparkSession, path: str | None) -> AnyLexicon:
    if path is None:
        return DEFAULT_LEXICON
    return Lexicon.from_table(
        read_table(spark, path, {"word": "word", "polarity": "polarity"})
    )


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
