"""Read a delivery of raw CSV files into two DataFrames: file metadata and records.

Encoding and header are detected per file. A file is decoded as UTF-8 if all its bytes are valid UTF-8, and as Latin-1
otherwise. A malformed record never changes the detected encoding or fails the file.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    encode,
    get,
    left,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    regexp_substr,
    size,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

from quillgauge.functions import csv_text
from quillgauge.functions.basics import ColumnOrName, as_column, once
from quillgauge.operators.relational import MissingColumnsError, union_all
from quillgauge.sources import large_csv
from quillgauge.sources.files import (
    COMPRESSED,
    LOCATION,
    SIZE,
    FileSet,
    is_compressed,
    with_scan_position,
)
from quillgauge.sources.listing import BEING_COPIED
from quillgauge.sources.schemas import DATASETS, REQUIRED_COLUMNS, header_name
from quillgauge.sources.storage import materialize

# Files up to this size are read whole. Larger files are split across tasks (see `large_csv`).
# Both readers produce the same files and records.
MAX_WHOLE_FILE_BYTES = 4 * 2**20

_FILE_COLUMNS = ("file_id", "dataset", "file_name")
_CSV_NAME_PATTERN = re.compile(rf"\.(?i:csv)(?:{COMPRESSED})?\Z")


@dataclass(frozen=True)
class Delivery:
    """The file metadata and parsed records of a set of raw CSV files.

    `files` and `rows` share `file_id`, `dataset`, `file_name`, `encoding` and the `header` array. `files` has one row
    per file. `rows` has a metadata row per file (`record_no` 0), plus one row per record after the header with the
    unparsed `record` and its `fields`. This lets a job that needs both read the data only once.

    `ends_line` flags files with a trailing newline. `unread` lists non-CSV and unreadable files with a `reason`.
    `origins` maps the `file_id` of every file, read or not, to its stable `location`, its `path` as given, its `size`,
    its `modified` time, and `kin`, a key shared by copies of the same file.
    """

    files: DataFrame
    rows: DataFrame
    unread: DataFrame
    origins: DataFrame
    is_stored: bool = False

    @classmethod
    def from_table(cls, csv_files: DataFrame) -> Delivery:
        """Parse a DataFrame with one whole file per row in `file_bytes` and a stable `file_id`, without a shuffle."""
        decoded = _decode_files(csv_files)
        exploded_records = posexplode_outer(csv_text.records("text")).alias(
            "record_no", "record"
        )
        rows = (
            decoded.select("*", exploded_records).drop("text").fillna({"record_no": 0})
        )
        origin_exprs = [
            "string(file_id) AS location",
            "string(file_id) AS kin",
            "file_name AS path",
        ]
        origins = csv_files.selectExpr(
            *_FILE_COLUMNS, *origin_exprs, "0L AS size", "0L AS modified"
        )
        unread = csv_files.select(*_FILE_COLUMNS, lit("").alias("reason")).limit(0)
        return cls(decoded.drop("text"), _parse_records(rows), unread, origins)

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        path: str,
        dataset: str | None = None,
        whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    ) -> Delivery:
        """Read a CSV file, or all CSV files under a folder. The path must exist and is not treated as a glob."""
        return cls.from_files(FileSet.at(spark, path), dataset, whole_file_bytes)

    @classmethod
    def from_datasets(cls, files: Mapping[str | None, FileSet]) -> Delivery:
        """Read each dataset's files with `read_once`, regardless of file name, and union the results."""
        return reduce(
            cls.union,
            (cls.read_once(file_set, dataset) for dataset, file_set in files.items()),
        )

    @classmethod
    def read_once(cls, files: FileSet, dataset: str | None = None) -> Delivery:
        """Read and materialize in one step, so that every listed file is either read or reported in `unread`."""
        delivery = files.despite_faults(
            lambda readable: cls.from_files(readable, dataset).stored()
        )
        # A file that grows past the size threshold after listing is skipped if the large-file reader wasn't set up.
        skipped = delivery.origins.join(
            union_all([delivery.files, delivery.unread]), "file_id", "left_anti"
        )
        return replace(
            delivery,
            unread=delivery.unread.union(
                skipped.select(*_FILE_COLUMNS, lit(BEING_COPIED))
            ),
        )

    @classmethod
    def from_files(
        cls,
        files: FileSet,
        dataset: str | None = None,
        whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    ) -> Delivery:
        """Read plain or compressed CSV files.

        A file is read regardless of its name if it was listed explicitly or `dataset` is given. Otherwise, only a
        folder's `*.csv` files (case-insensitive) are read, and `file_metadata_columns` infers their datasets. Small
        files are read lazily; if one fails at that point, Spark raises an error naming the file.
        """
        discovered = (
            file for file in files.readable if dataset is None and file.is_in_folder
        )
        files = files.set_aside(
            {
                file.location
                for file in discovered
                if not _CSV_NAME_PATTERN.search(file.name)
            },
            "not_csv",
        )
        return files.despite_faults(
            lambda readable: cls._from_readable(readable, dataset, whole_file_bytes)
        )

    @classmethod
    def _from_readable(
        cls, files: FileSet, dataset: str | None, whole_file_bytes: int
    ) -> Delivery:
        base_paths = {file.base for file in files.files}
        name = substr(
            LOCATION, lit(len(base_paths.pop()) + 1 if len(base_paths) == 1 else 1)
        )
        metadata_cols = file_metadata_columns(col(LOCATION), name, dataset)
        listing = list_source_files(files, dataset)
        is_large = (col(SIZE) > whole_file_bytes) | col(LOCATION).rlike(
            rf"{COMPRESSED}\z"
        )
        content = col("content").alias("file_bytes")
        small_delivery = cls.from_table(
            files.scan("binaryFile").where(~is_large).select(*metadata_cols, content)
        )

        # Spark skips zero-byte files, and a compressed file may contain no lines.
        is_unscanned = ~col("size").between(1, whole_file_bytes) | col(
            "location"
        ).rlike(rf"{COMPRESSED}\z")
        defaults = {
            "encoding": lit(csv_text.UTF_8),
            "ends_line": lit(True),
            "header": array(),
        }
        other_files = (
            listing.where(col("problem").isNull() & is_unscanned)
            .select(*_FILE_COLUMNS)
            .withColumns(defaults)
        )
        row_dfs = [small_delivery.rows]
        if any(
            file.size > whole_file_bytes or is_compressed(file.name)
            for file in files.readable
        ):
            lines = with_scan_position(files.lines().where(is_large)).select(
                *metadata_cols, SIZE, "_split", "_position", "value"
            )
            large_files, records = large_csv.read_lines(
                lines.toDF(*_FILE_COLUMNS, "size", "split", "position", "line")
            )
            other_files = other_files.join(
                large_files, "file_id", "left_anti"
            ).unionByName(large_files)
            row_dfs.append(_parse_records(records))
        return cls(
            small_delivery.files.unionByName(other_files),
            union_all([*row_dfs, other_files.withColumn("record_no", lit(0))]),
            listing.where("problem IS NOT NULL").select(
                *_FILE_COLUMNS, col("problem").alias("reason")
            ),
            listing.select(*small_delivery.origins.columns),
        )

    @property
    def records(self) -> DataFrame:
        """One row per record after the header, numbered from 1 within each file."""
        return self.rows.where(is_record())

    def hashed_records(self) -> DataFrame:
        """Return the `file_id`, `record_no` and `hash` of every record."""
        return self.records.select("file_id", "record_no", record_hash().alias("hash"))

    def unfinished(self) -> DataFrame:
        """Return the `file_id` of each file whose last record may be truncated (no trailing newline or closing quote).

        `is_cut_utf8` is true if only the last record is invalid UTF-8, meaning the file may end mid-character.
        """
        non_utf8_record_no = when(
            ~csv_text.is_utf8(raw_bytes("record")), col("record_no")
        )
        file_stats = self.records.groupBy("file_id").agg(
            F.max("record_no"), F.min(non_utf8_record_no).eqNullSafe(F.max("record_no"))
        )
        # Materialize so Spark knows the size and, with few files, can broadcast instead of shuffling the records.
        file_stats = materialize(file_stats.toDF("file_id", "record_no", "is_cut_utf8"))
        last_records = self.records.select("file_id", "record_no", "record").join(
            file_stats, ["file_id", "record_no"]
        )
        last_records = last_records.join(
            self.files.select("file_id", "ends_line"), "file_id"
        )
        return last_records.where(is_incomplete_record("record")).select(
            "file_id", "is_cut_utf8"
        )

    def stored(self) -> Delivery:
        """Materialize the delivery so that its files are read and parsed only once."""
        if self.is_stored:
            return self
        rows = materialize(self.rows)
        files = materialize(rows.where(~is_record()).select(*self.files.columns))
        return replace(self, files=files, rows=rows, is_stored=True)

    def union(self, other: Delivery) -> Delivery:
        names = ("files", "rows", "unread", "origins")
        tables = (
            getattr(self, name).unionByName(getattr(other, name)) for name in names
        )
        return Delivery(*tables, self.is_stored and other.is_stored)

    def where(self, condition: Column) -> Delivery:
        """Filter `files` and `rows` by a condition on their shared columns."""
        return replace(
            self, files=self.files.where(condition), rows=self.rows.where(condition)
        )

    def of(self, *datasets: str) -> Delivery:
        return self.where(col("dataset").isin(*datasets))

    def accepted(self) -> Delivery:
        """Keep the files whose header has all the columns required by their dataset."""
        return self.where(size(missing_columns()) == 0)

    def left_out(self, reason: Column | None = None) -> DataFrame:
        """Return the `unread` files and those with a non-null `reason` (by default, `file_rejection_reason`)."""
        with_reason = self.files.select(
            *_FILE_COLUMNS,
            (file_rejection_reason() if reason is None else reason).alias("reason"),
        )
        return with_reason.where(col("reason").isNotNull()).union(self.unread)

    def require(self, column: str | int, source: str) -> None:
        """Raise `MissingColumnsError` if no file has the column, given as a header name or zero-based index."""
        has_column = (
            size("header") > column
            if isinstance(column, int)
            else array_contains("header", column)
        )
        if self.files.where(has_column).isEmpty():
            example = self.files.where(size("header") > 0).select("header").first()
            raise MissingColumnsError(
                source, [column], example.header if example else []
            )

    def data_records(self) -> DataFrame:
        """Return all records except repeated headers, regardless of field count."""
        return self.records.where(col("fields") != col("header"))

    def kept_records(self) -> DataFrame:
        return self.records.where(is_accepted_record())

    def table(self, columns: Iterable[str] | Mapping[str, str | int]) -> DataFrame:
        """Return the accepted records with `file_id`, `record_no`, `dataset` and the given columns as raw strings.

        Pass a mapping to specify each column's header name or zero-based index. Columns missing from a file or a
        short record are null.
        """
        column_mapping = (
            columns
            if isinstance(columns, Mapping)
            else {name: header_name(name) for name in columns}
        )
        value_cols = (
            cell(source).alias(name) for name, source in column_mapping.items()
        )
        return self.kept_records().select(
            "file_id", "record_no", "dataset", *value_cols
        )


def list_source_files(files: FileSet, dataset: str | None) -> DataFrame:
    """Return the file listing with `file_metadata_columns` and `kin`, the file's base name."""
    metadata_cols = file_metadata_columns(col("location"), col("name"), dataset)
    return files.table().select(
        "*", *metadata_cols, substring_index("name", "/", -1).alias("kin")
    )


def file_metadata_columns(
    location: Column, name: Column, dataset: str | None
) -> list[Column]:
    """Derive `file_id`, `dataset` and `file_name` from a file's location and its name relative to the listed path.

    The ID is unique within a delivery. Unless given, the dataset is the first case-insensitive match of reviews, books
    or profiles in the relative name, falling back to the name of the base folder.
    """
    folder = substring_index(
        left(location, length(location) - length(name) - 1), "/", -1
    )
    inferred_dataset = regexp_substr(
        lower(concat_ws(" ", name, folder)), lit("|".join(DATASETS))
    )
    return [
        xxhash64(location, lit(dataset or "")).alias("file_id"),
        (lit(dataset) if dataset else coalesce(inferred_dataset, lit("other"))).alias(
            "dataset"
        ),
        name.alias("file_name"),
    ]


def raw_bytes(text: ColumnOrName) -> Column:
    """Re-encode text with its file's encoding to recover the original bytes."""
    is_utf8 = col("encoding") == csv_text.UTF_8
    return when(is_utf8, as_column(text).cast("binary")).otherwise(
        encode(text, "ISO-8859-1")
    )


def record_hash() -> Column:
    """Hash a record's raw bytes, including the header for the first record.

    The hash is stable even if appended bytes switch the file to Latin-1, where a BOM becomes part of a column name.
    """
    normalized_header = regexp_replace(
        array_join("header", ","), r'\A\xEF\xBB\xBF|"', ""
    )
    return xxhash64(
        raw_bytes("record"), when(col("record_no") == 1, raw_bytes(normalized_header))
    )


def is_incomplete_record(last_record: ColumnOrName) -> Column:
    """Check whether a file's last record lacks a trailing newline or a closing quote."""
    return ~col("ends_line") | csv_text.ends_inside_quotes(last_record, False)


def header_index(name: Column | str) -> Column:
    """Return the zero-based index of the first exact match in the header, or -1 if there is none."""
    return (array_position("header", name) - 1).cast("int")


def cell(source: Column | str | int) -> Column:
    """Return a record's field by header name or zero-based index."""
    return get("fields", source if isinstance(source, int) else header_index(source))


def padded_fields() -> Column:
    """Return a record's fields, null-padded or truncated to the length of the header."""
    return transform("header", lambda _, index: get("fields", index))


def required_columns() -> Column:
    """Return the header names required by a file's dataset, or an empty array for an unknown dataset."""
    cases = (
        when(
            col("dataset") == dataset, lit([header_name(column) for column in columns])
        )
        for dataset, columns in REQUIRED_COLUMNS.items()
    )
    return coalesce(*cases, array())


@cache
def missing_columns() -> Column:
    return array_except(required_columns(), "header")


def file_rejection_reason() -> Column:
    """Return the reason a file is excluded from the analysis, or null if it is usable."""
    missing = missing_columns()
    return (
        when(~col("dataset").isin(*DATASETS), "unassigned")
        .when(size("header") == 0, "empty")
        .when(
            size(missing) > 0,
            concat(lit("missing_columns: "), array_join(missing, ", ")),
        )
    )


def is_record() -> Column:
    """Check whether a row of `rows` is a record rather than a file metadata row."""
    return col("record_no") > 0


def record_error() -> Column:
    """Return a record's error code, or null if the record is valid."""
    field_count_diff = size("fields") - size("header")
    return (
        when(field_count_diff > 0, "too_many_fields")
        .when(field_count_diff < 0, "too_few_fields")
        .when(col("fields") == col("header"), "repeated_header")
    )


def is_accepted_record() -> Column:
    """Check that a record has no extra fields and isn't a repeated header. Short records pass and are null-padded."""
    return (
        is_record()
        & (size("fields") <= size("header"))
        & (col("fields") != col("header"))
    )


def _decode_files(csv_files: DataFrame) -> DataFrame:
    """Detect each file's `encoding`, decode its `text` and parse its `header` (empty if it has no records)."""
    with_encoding = csv_files.withColumn(
        "encoding", csv_text.encoding_name(csv_text.is_utf8("file_bytes"))
    )
    decoded = with_encoding.select(
        *_FILE_COLUMNS,
        "encoding",
        csv_text.decode_file("file_bytes", "encoding").alias("text"),
    )
    with_newline_flag = decoded.withColumn("ends_line", col("text").endswith("\n"))
    return with_newline_flag.withColumn("header", once(csv_text.header("text")))


def _parse_records(df: DataFrame) -> DataFrame:
    normalized_cols = {
        "record_no": col("record_no").cast("bigint"),
        "record": csv_text.strip_carriage_return("record"),
    }
    return df.withColumns(normalized_cols).withColumn(
        "fields", once(csv_text.fields("record"))
    )
