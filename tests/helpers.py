"""Test helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quillgauge.sources.schemas import SCHEMAS


def create_df(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples, or from bare values for a single-column schema."""
    struct_type = StructType.fromDDL(schema)
    records = [
        dict(zip(struct_type.names, row if isinstance(row, tuple) else (row,)))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def to_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def evaluate(spark: SparkSession, column_fn, values: list[str | None]) -> list:
    """Evaluate a column function on each string, exercising Spark code generation as a real table would."""
    df = create_df(spark, "n int, value string", enumerate(values)).repartition(2)
    return [
        value
        for _, value in sorted(
            to_tuples(df.select("n", column_fn("value").alias("result")))
        )
    ]


def assert_same_rows(actual, expected, tolerance: float = 1e-11) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a relative tolerance."""

    def sort_key(row: tuple) -> tuple:
        floats = [round(value, 6) for value in row if isinstance(value, float)]
        return [str(value) for value in row if not isinstance(value, float)], floats

    def values_equal(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=2e-12)
        return left == right

    actual = sorted(to_tuples(actual), key=sort_key)
    expected = sorted(to_tuples(expected), key=sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the folder's tables registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def read_output_text(folder: Path) -> str:
    """Read and concatenate the part files of an output folder in filename order."""
    return "".join(part.read_bytes().decode() for part in sorted(folder.glob("part-*")))
