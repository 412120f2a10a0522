"""Shared Spark helpers for running text kernels, adding result columns and materializing intermediate results."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import pairwise
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from quillgauge.functions.basics import ColumnOrName, as_column, named, once
from quillgauge.llm.arrays import lengths_to_offsets, run_start_mask
from quillgauge.operators.relational import make_temp_column_name
from quillgauge.sources.storage import materialize

# A kernel's working memory is tens of times the size of its input chunk.
CHUNK_BYTES = 2 * 2**20

# Cap on the task count. Beyond it, each task processes more groups sequentially.
_MAX_TASKS = 2**18
_SETTINGS_LOCK = Lock()


def utf8(text_col: ColumnOrName = "text") -> Column:
    """Cast a text column to the UTF-8 bytes that kernels expect, replacing null with empty bytes."""
    return coalesce(as_column(text_col).cast("binary"), lit(b""))


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of about `CHUNK_BYTES` each, without splitting any text."""
    return chunk_slices_by_size(pc.binary_length(texts).to_numpy())


def chunk_slices_by_size(
    sizes: np.ndarray | list[int], target_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split rows with the given sizes into contiguous slices of about `target_size` each."""
    boundaries = [
        *np.flatnonzero(run_start_mask(lengths_to_offsets(sizes)[:-1] // target_size)),
        len(sizes),
    ]
    return (slice(start, end) for start, end in pairwise(boundaries))


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[bytes]]:
    """Iterate over a partition's `text` column in chunks."""
    return (
        batch["text"][chunk].to_pylist()
        for batch in batches
        for chunk in chunk_slices(batch["text"])
    )


def apply_text_kernel(
    kernel: Callable[[list[bytes]], pa.Array],
    return_type: str,
    text_col: ColumnOrName = "text",
) -> Column:
    """Apply a kernel to chunks of whole texts in an Arrow UDF. All other columns stay in the JVM."""

    @arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[chunk].to_pylist()) for chunk in chunk_slices(texts)]
        )

    return apply_in_chunks(utf8(text_col))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, evaluating it once. Existing columns with the same names are replaced."""
    fields = df.select(struct_col).schema[0].dataType.names
    other_cols = [name for name in df.columns if name.lower() not in fields]
    temp_col = make_temp_column_name(df)
    return df.select(*map(named, other_cols), once(struct_col).alias(temp_col)).select(
        *map(named, other_cols), f"{temp_col}.*"
    )


def repartition_and_group(df: DataFrame, n_partitions: int, *keys: str) -> GroupedData:
    """Group by `keys` with an explicit partition count, regardless of `spark.sql.shuffle.partitions`."""
    return df.repartition(min(n_partitions, _MAX_TASKS), *keys).groupBy(*keys)


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to the shared scratch directory and let Spark clean up its upstream shuffle files."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete a query's shuffle files as soon as it finishes instead of waiting for garbage collection."""
    return _override_conf(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def prefer_hash_join(spark: SparkSession) -> AbstractContextManager[None]:
    """Let AQE choose a shuffled hash join over a sort-merge join when all partitions on one side are small."""
    return _override_conf(
        spark, "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64MB"
    )


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to a few chunks to avoid buffering 64 MB in both the JVM and the Python worker."""
    return _override_conf(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", f"{4 * CHUNK_BYTES}b"
    )


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    with _SETTINGS_LOCK:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            with _SETTINGS_LOCK:
                spark.conf.set(name, previous_value)
