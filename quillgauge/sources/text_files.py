"""Read and write plain text files: one value per line, per-label name lists, and comma-separated name lists.

Each output is a folder of part files written by the executors, and overwrites any previous output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quillgauge.functions.scores import LABELS
from quillgauge.functions.text import strip
from quillgauge.operators.relational import drop_blank_rows, union_with_source
from quillgauge.sources.files import FileSet
from quillgauge.sources.storage import Location, overwrite_writer

NAME_SEPARATOR = ", "
_SPACE_AND_CONTROLS = "".join(map(chr, range(0x21)))


def write_lines(df: DataFrame, column: str, path: str) -> None:
    overwrite_writer(df.select(column), path).text(path)


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Read one row per non-blank line, trimming leading and trailing whitespace."""
    return drop_blank_rows(FileSet.at(spark, path).read("text").toDF(column), column)


def write_label_lists(authors: DataFrame, path: str) -> None:
    """Write one author per line to the `label=good`, `label=bad` and `label=neutral` partitions, even if empty."""
    overwrite_writer(authors.select("label", "author"), path).partitionBy("label").text(
        path
    )
    for label in LABELS:
        folder = Location(authors.sparkSession, path) / f"label={label}"
        if not folder.exists():
            (folder / "part-00000.txt").touch()


def read_label_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read `author` and `label` from the three label partitions. A missing partition raises an error."""
    dfs_by_label = {
        label: read_lines(spark, f"{path}/label={label}", "author") for label in LABELS
    }
    return union_with_source(dfs_by_label, "label").select("author", "label")


def write_name_list(names: DataFrame, column: str, path: str) -> None:
    """Write the names in row order, each followed by a comma and a space.

    Concatenating the part files in file name order yields the full list.
    """
    overwrite_writer(names.select(column), path).text(path, lineSep=NAME_SEPARATOR)


def read_name_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct `entry` values of a comma-separated list, using the comma as Spark's line separator.

    The format is lossy: `Ana Qel, Jr.` is read back as `Ana Qel` and `Jr.`
    """
    raw_df = FileSet.at(spark, path).read("text", lineSep=",")
    return (
        raw_df.select(strip("value", _SPACE_AND_CONTROLS).alias("entry"))
        .where(col("entry") != "")
        .distinct()
    )
