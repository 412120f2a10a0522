"""Streaming sources: folders of Parquet or raw CSV files, read with a declared schema."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from quillgauge.sources.files import LOCATION, SIZE, decode_file_uri
from quillgauge.sources.schemas import SCHEMAS
from quillgauge.sources.storage import Location

# Prevents a backlog from being processed as one oversized micro-batch.
FILES_PER_BATCH = 10_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_table_stream(
    spark: SparkSession,
    path: str,
    table: str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the rows of an input table, such as `reviews`, as its Parquet files arrive in a folder."""
    pattern = _escape_glob(path)
    if not Location(spark, path).is_folder():
        # File streams require a folder or glob, so build a glob that matches only this file.
        folder, _, name = pattern.rpartition("/")
        pattern = f"{folder or '.'}/{{{name}}}"
    return _stream_reader(spark, SCHEMAS[table], files_per_batch).parquet(pattern)


def read_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the `location` and `size` of non-empty files arriving under a folder, without opening them."""
    reader = _stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch).format(
        "binaryFile"
    )
    files = reader.load(_escape_glob(folder), recursiveFileLookup=True)
    return files.select(decode_file_uri(col(LOCATION)), SIZE).toDF("location", "size")


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark ignores files over a week older than the newest one, which could skip late-arriving copies.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
