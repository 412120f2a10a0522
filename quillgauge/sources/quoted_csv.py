"""Read and write cleaned CSV: UTF-8 with a header, all fields quoted, and one record per line so files are splittable."""

import csv
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, trim, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from quillgauge.functions.basics import named
from quillgauge.operators.ranking import with_running_total
from quillgauge.operators.relational import drop_header_rows, resolve_fields
from quillgauge.sources.files import FileSet, add_file_row_numbers, with_scan_position
from quillgauge.sources.schemas import CLEANED_TYPES, LONG_TEXT_COLUMNS, header_name
from quillgauge.sources.storage import literal_reader, materialize, overwrite_writer

_CSV_OPTIONS = {
    "header": True,
    # Standard CSV escapes a quote by doubling it. Spark's defaults would corrupt text containing backslashes or NULs.
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Headroom for `maxColumns`: Spark's parser must fit every field of a record, even if it has more than the header.
_SURPLUS_FIELDS = 20_480


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write CSV, overwriting any previous output, and return the data read back. Empty strings become null."""
    overwrite_writer(df, path).options(**_CSV_OPTIONS, quoteAll=True).csv(path)
    return literal_reader(df.sparkSession).options(**_CSV_OPTIONS).csv(path, df.schema)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read UTF-8 CSV files that share a header. Without a schema, all columns are read as strings.

    A mismatched header raises an error instead of loading data into the wrong columns.
    `multiline` allows line breaks in quoted fields, but limits parallelism to one task per file. `Delivery` reads
    such files in parallel, and also handles mixed headers and encodings.
    """
    return FileSet.at(spark, path).read(
        "csv", schema, **_CSV_OPTIONS, multiLine=multiline, enforceSchema=False
    )


def read_columns(
    spark: SparkSession,
    path: str,
    columns: Iterable[str] | Mapping[str, str | int],
    ordered: bool = False,
) -> DataFrame:
    """Read the requested columns with their declared types, raising an error if any is missing.

    Columns are matched by name or by raw header name, such as `review/text`; pass a mapping to specify
    another source name or position. Header rows are dropped wherever they occur, and short records are padded
    with nulls. `ordered` adds a `row_id`, read from the files if present and otherwise set to the record number.
    """
    df = _scan(FileSet.at(spark, path).require_all(), path, columns, ordered).drop(
        "_hash"
    )
    if "_file" not in df.columns:
        return df
    totals = with_running_total(df.groupBy("_file").count(), "_file", "count")
    file_offsets = materialize(
        totals.select("_file", (col("total") - col("count")).alias("_earlier"))
    )
    row_id = (col("_earlier") + col("record_no")).alias("row_id")
    return (
        df.join(file_offsets, "_file")
        .select(row_id, "*")
        .drop("_file", "_earlier", "record_no")
    )


def read_records(files: FileSet, columns: list[str]) -> DataFrame:
    """Read columns from files without a `row_id`, adding `file_id`, `record_no` and a `hash` of the full record."""
    if not read_header(files):
        schema = [
            "file_id long, record_no long, hash long",
            *(f"{name} string" for name in columns),
        ]
        return files.spark.createDataFrame([], ", ".join(schema))
    df = _scan(files, files.readable[0].path, columns, ordered=True)
    return df.select(
        xxhash64("_file").alias("file_id"),
        "record_no",
        col("_hash").alias("hash"),
        *columns,
    )


def read_header(files: FileSet) -> list[str]:
    """Return the column names from the first non-blank line. Empty or duplicate names become `_c<position>`."""
    first_row = files.scan("text").select("value").where(trim("value") != "").first()
    names = next(csv.reader([first_row.value])) if first_row else []
    first_index = {name.lower(): i for i, name in reversed(list(enumerate(names)))}
    return [
        name if name and first_index[name.lower()] == i else f"_c{i}"
        for i, name in enumerate(names)
    ]


def _scan(
    files: FileSet,
    path: str,
    columns: Iterable[str] | Mapping[str, str | int],
    ordered: bool,
) -> DataFrame:
    """Read the requested columns. If `ordered`, include `row_id` if present, or else `_file`, `record_no` and `_hash`."""
    header = read_header(files) or ["_c0"]
    schema = StructType([StructField(name, StringType()) for name in header])
    df = files.scan(
        "csv",
        schema,
        **_CSV_OPTIONS,
        enforceSchema=False,
        maxColumns=len(header) + _SURPLUS_FIELDS,
    )
    requested = (
        dict(columns)
        if isinstance(columns, Mapping)
        else {name: name for name in columns}
    )
    requested |= {
        name: header_name(source)
        for name, source in requested.items()
        if header_name(source) in header
    }
    has_row_id = "row_id" in header
    requested = (
        {"row_id": "row_id", **requested} if ordered and has_row_id else requested
    )
    sources = resolve_fields(df.drop("_metadata"), requested, path)
    # Check one extra short column to distinguish header rows from records whose values equal their column names.
    excluded_cols = (
        *sources.values(),
        *LONG_TEXT_COLUMNS,
        *map(header_name, LONG_TEXT_COLUMNS),
    )
    extra_cols = [
        name for i, name in enumerate(header) if name not in (*excluded_cols, f"_c{i}")
    ]
    df = drop_header_rows(df, [*sources.values(), *extra_cols[:1]])
    exprs = [
        named(source).try_cast(CLEANED_TYPES.get(name, "string")).alias(name)
        for name, source in sources.items()
    ]
    if has_row_id or not ordered:
        return df.select(*exprs)
    row_hash = xxhash64(*(coalesce(named(name), lit("")) for name in header)).alias(
        "_hash"
    )
    return add_file_row_numbers(
        with_scan_position(df).select(*exprs, row_hash, "_file", "_split", "_position"),
        "record_no",
    )
