"""Compute `lead` over a global ordering without moving the table into a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    desc,
    get,
    lead,
    lit,
    posexplode,
    when,
    xxhash64,
)

from quillgauge.functions.basics import literal_array

_RANGES_PER_PARTITION = 8


def with_next_text(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and the `next_text` by descending id, wrapping from the last document to the first.

    Null ids sort last, duplicate ids are ordered by text hash, and null texts stay null. Texts are shuffled once,
    regardless of length. Empty input gives empty output, and no other column is read.

    Ids are range-partitioned on sampled boundaries, and each range gets a copy of the next range's first document.
    """
    n_ranges = _RANGES_PER_PARTITION * int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sort_key = coalesce(col("doc_id").cast("long"), lit(-(2**63)))
    # Sample the boundaries instead of using a quantile sketch, which rounds large ids to doubles.
    sampled_keys = (
        documents.select(sort_key).orderBy(xxhash64(sort_key)).limit(n_ranges)
    )
    upper_bounds = sorted(
        {
            bound
            for (bound,) in sampled_keys.union(documents.agg(F.max(sort_key))).collect()
            if bound is not None
        }
    )
    with_ranges = documents.select(
        "doc_id",
        "text",
        xxhash64("text").alias("tie"),
        _bisect_left(upper_bounds, sort_key).alias("own"),
    )
    is_boundary = get(literal_array(upper_bounds, "bigint"), "own") == sort_key
    target_ranges = when(
        is_boundary, array("own", (col("own") + 1) % max(len(upper_bounds), 1))
    ).otherwise(array("own"))
    replicated = with_ranges.select(
        "doc_id", "text", "tie", posexplode(target_ranges).alias("copy", "range")
    )
    range_window = Window.partitionBy("range").orderBy(
        "copy", desc("doc_id"), desc("tie")
    )
    paired = replicated.withColumn("next_text", lead("text").over(range_window))
    return paired.where("copy = 0").select("doc_id", "text", "next_text")


def _bisect_left(sorted_values: list[int], key: Column) -> Column:
    """Count the values less than `key` using binary search."""
    values = literal_array(sorted_values, "bigint")
    steps = literal_array(
        (2**power for power in reversed(range(len(sorted_values).bit_length()))), "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return when(get(values, index + step - 1) < key, index + step).otherwise(index)

    return aggregate(steps, lit(0), advance)
