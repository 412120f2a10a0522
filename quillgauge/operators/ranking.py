"""Top-k queries, row numbering and ordered limits that avoid moving a whole table into a single partition."""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    shiftright,
    spark_partition_id,
)

from quillgauge.functions.basics import ColumnOrName, literal_array
from quillgauge.sources.storage import checkpoint

# Each pass of the search for the n-th id divides the remaining range into at most 2 ** 12 buckets.
_HISTOGRAM_BITS = 12
# The lower 33 bits of `monotonically_increasing_id` hold the row index within a partition.
_IDS_PER_PARTITION = 2**33


def top(df: DataFrame, k: int, *order_by: ColumnOrName) -> DataFrame:
    """Return the first `k` rows in the given order, with a 1-based `place`. Each task emits at most `k` rows."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*")
    )


def top_per_group(
    df: DataFrame, group_columns: Sequence[str], k: int, *order_by: ColumnOrName
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `place`.

    Spark also applies the limit before the shuffle, so a skewed group sends at most `k` rows from each task. For `k`
    above 1000, this requires raising `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_columns).orderBy(*order_by)
    )
    other_columns = [name for name in df.columns if name not in group_columns]
    return df.select(*group_columns, row_number.alias("place"), *other_columns).where(
        col("place") <= k
    )


def preview_distinct_values(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """Return the first `k` distinct values of a column, sorted and numbered."""
    return top(df.select(column).distinct(), k, column)


def with_row_number(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Sort the rows and add a global 1-based row number, `place`. Each range partition is numbered by its own task."""
    position = monotonically_increasing_id() % _IDS_PER_PARTITION + 1
    with_offsets = _with_partition_offsets(
        df.orderBy(*order_by).withColumn("_position", position), weight=lit(1)
    )
    return with_offsets.select(
        (col("_offset") + col("_position")).alias("place"), *df.columns
    )


def compute_mean_ranks(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct value of a non-null column with `<column>_rank`, its rank averaged over ties."""
    counts = with_running_total(df.groupBy(column).count(), column, "count")
    return counts.select(
        column, (col("total") - (col("count") - 1) / 2).alias(f"{column}_rank")
    )


def with_running_total(df: DataFrame, key: str, weight: str) -> DataFrame:
    """Add `total`, the cumulative sum of a positive weight ordered by a unique key."""
    with_offsets = _with_partition_offsets(
        df.repartitionByRange(key), weight=col(weight)
    )
    total = col("_offset") + F.sum(weight).over(
        Window.partitionBy("_offset").orderBy(key)
    )
    return with_offsets.select(*df.columns, total.alias("total"))


def _with_partition_offsets(df: DataFrame, weight: Column) -> DataFrame:
    """Add `_offset`, the total weight of all preceding partitions. Only one number per partition is collected.

    Range boundaries come from a random sample; checkpointing ensures the totals and the rows use the same ones.
    """
    checkpointed = checkpoint(df.withColumn("_range", spark_partition_id()))
    totals = dict(checkpointed.groupBy("_range").agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    return checkpointed.withColumn(
        "_offset", get(literal_array(offsets, "bigint"), "_range")
    )


def first_n(df: DataFrame, n: int | None, order_by: str = "row_id") -> DataFrame:
    """Return the `n` rows with the smallest values of a unique integer column, or all rows if `n` is None.

    The limit becomes a filter that is pushed down to the scan, so the rows stay distributed across partitions.
    """
    if n is None:
        return df
    cutoff = nth_smallest(df, order_by, [n])[n]
    return df.where(col(order_by) <= lit(cutoff))


def nth_smallest(
    df: DataFrame, column: str, ranks: Iterable[int]
) -> dict[int, int | None]:
    """Map each n in `ranks` to the largest of the n smallest values of an integer column, or None if there is none.

    The search narrows the range using histograms, so it scans one column a few times and avoids sorting the data.
    """
    value = col(column)
    count, min_value, max_value = df.agg(
        F.count(value), F.min(value), F.max(value)
    ).first()

    def search_by_histogram(n: int, low: int, high: int) -> int:
        while low < high:
            shift = max((high - low).bit_length() - _HISTOGRAM_BITS, 0)
            histogram = (
                df.where(value.between(low, high))
                .groupBy(shiftright(value, shift))
                .count()
            )
            for bucket, size in sorted(histogram.collect()):
                if n <= size:
                    low = max(low, bucket << shift)
                    high = min(high, ((bucket + 1) << shift) - 1)
                    break
                n -= size
        return low

    def find_nth(n: int) -> int | None:
        if n <= 0 or n >= count:
            return max_value if n > 0 else None
        return search_by_histogram(n, min_value, max_value)

    return {n: find_nth(n) for n in ranks}


def split_by_range(df: DataFrame, key: Column, n_ranges: int) -> dict[int, DataFrame]:
    """Split the rows into up to `n_ranges` similarly sized ranges of a non-null integer key.

    The splits are keyed by upper bound, in ascending order. Range filters on a stored column are pushed down to
    the scan, so reading all splits of a table stored in key order costs one pass.
    """
    fractions = [step / n_ranges for step in range(1, n_ranges + 1)]
    quantiles, max_key = df.agg(
        percentile_approx(key, fractions, 100), F.max(key)
    ).first()
    if max_key is None:
        return {}
    bounds = sorted({min(quantile, max_key) for quantile in quantiles[:-1]} | {max_key})
    lower_filters = [lit(True), *(key > bound for bound in bounds)]
    return {
        bound: df.where(lower_filter & (key <= bound))
        for bound, lower_filter in zip(bounds, lower_filters)
    }
