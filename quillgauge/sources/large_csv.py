"""Parallel reader for raw CSV files that are too large for one task.

A newline inside quotes doesn't end a record, so a task that starts mid-file can't determine record boundaries
on its own. However, a split has only two possible initial states: outside or inside a quoted field. Each split
is parsed speculatively for both. A pass over one summary row per split, in file order, then resolves the actual
initial state and the number of preceding records.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    count_if,
    lag,
    last,
    lit,
    max_by,
    octet_length,
    sort_array,
    struct,
    when,
)

from quillgauge.functions import csv_text
from quillgauge.operators.relational import skew_join
from quillgauge.sources.storage import materialize

# Each record becomes one row, and Spark's row size limit is twice this value.
MAX_RECORD_BYTES = 2**30

_STARTS = ("outside", "inside")
_FILE_COLUMNS = ("file_id", "dataset", "file_name", "encoding")


def read_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assemble lines into a DataFrame of files and a DataFrame of the unparsed records after their headers.

    `lines` must come directly from a scan, with `file_id`, `dataset`, `file_name`, the file `size`, the `split` byte
    offset, a `position` that increases within the split, and the undecoded `line`. Files are read once, and text is
    shuffled only for multiline records that a task couldn't assemble locally.
    """
    traced = materialize(_trace_quote_states(lines))
    splits = materialize(_resolve_split_states(traced))
    resolved = traced.join(splits.drop("dataset", "file_name"), ["file_id", "split"])
    numbered = resolved.withColumn(
        "record_no", col("records_before") + _select_by_quote_state("ended")
    )
    _check_unclosed_quotes(numbered)
    # Redundant with `record_no == 0`, but lets predicate pushdown skip most lines using Parquet statistics.
    starts_split = (col("ended_outside") == 0) | (col("ended_inside") == 0)
    header_lines = numbered.where(starts_split & (col("record_no") == 0))
    header = csv_text.fields(csv_text.strip_carriage_return("record")).alias("header")
    headers = _assemble_records(header_lines).select("file_id", header)
    with_headers = (
        splits.select(*_FILE_COLUMNS, "ends_line")
        .distinct()
        .join(headers, "file_id", "left")
    )
    files = materialize(with_headers.withColumn("header", coalesce("header", array())))
    records = _assemble_records(numbered.where(col("record_no") > 0))
    return files, skew_join(records, files.select("file_id", "header"), "file_id")


def _trace_quote_states(lines: DataFrame) -> DataFrame:
    """Track each split's quote state for both initial states, within the task that reads it.

    Each batch of lines is treated as a split. Consecutive lines are merged if the newline between them is quoted in
    both cases. For each initial state, an output row records whether a quoted field is open before it (`was_open`)
    and after it (`open`), whether it `ends` a record, and how many records in the split `ended` before it.
    """

    def trace_split(split: pa.RecordBatch) -> pa.RecordBatch:
        outside, inside, is_blank = (
            split[name].to_numpy(zero_copy_only=False)
            for name in (*_STARTS, "is_blank")
        )
        # Same state transition logic as `_accumulate_quote_states`.
        flips = np.cumsum(outside & ~inside)
        last_reset = np.maximum.accumulate(
            np.where(outside == inside, np.arange(len(split)), -1)
        )
        states = [
            (np.where(last_reset < 0, bit, (outside + flips)[last_reset]) + flips) % 2
            == 1
            for bit in (0, 1)
        ]
        offsets = np.concatenate(
            [[0], np.flatnonzero(~(states[0] & states[1])[:-1]) + 1, [len(split)]]
        )
        first_idx = offsets[:-1]
        last_idx = offsets[1:] - 1
        merged = pc.binary_join(pa.ListArray.from_arrays(offsets, split["line"]), b"\n")
        columns = [
            *split.select(metadata_cols).take(first_idx).columns,
            pa.repeat(split["position"][0], len(last_idx)),
            merged,
        ]
        for starts_inside, is_open in zip((False, True), states):
            ends = (~is_blank & ~is_open)[last_idx].astype(np.int64)
            columns += [
                np.append(starts_inside, is_open)[first_idx],
                is_open[last_idx],
                ends,
                np.cumsum(ends) - ends,
            ]
        return pa.record_batch(columns, list(output_types))

    def trace_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = (
                np.flatnonzero(np.diff(batch["file_id"]) | np.diff(batch["split"])) + 1
            )
            yield from (
                trace_split(batch[start:end])
                for start, end in zip([0, *boundaries], [*boundaries, len(batch)])
            )

    metadata_cols = lines.drop("line").columns
    output_types = dict(lines.drop("line").dtypes) | {
        "first_position": "bigint",
        "line": "binary",
    }
    for start in _STARTS:
        output_types |= {f"was_open_{start}": "boolean", f"open_{start}": "boolean"}
        output_types |= {f"ends_{start}": "bigint", f"ended_{start}": "bigint"}
    transitions = {
        start: csv_text.ends_inside_quotes("line", start == "inside")
        for start in _STARTS
    }
    line = col("line")
    flagged = lines.withColumns(
        transitions | {"is_blank": line.isin("", "\r"), "line": line.cast("binary")}
    )
    traced = flagged.mapInArrow(
        trace_partition, ", ".join(map(" ".join, output_types.items()))
    )
    return traced.withColumns(
        {
            "split": struct("split", "first_position"),
            "line": line.cast("string"),
            "is_utf8": csv_text.is_utf8(line),
        }
    ).drop("first_position")


def _accumulate_quote_states(steps: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert the per-step transitions in `open_outside` and `open_inside` into cumulative states.

    Each step preserves the state, flips it, or resets it to a fixed value. The cumulative state is therefore the
    value of the last reset (or the initial state), with all subsequent flips applied.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    outside = col("open_outside")
    inside = col("open_inside")
    flips = col("flips")
    with_flips = steps.withColumn(
        "flips", count_if(outside & ~inside).over(running_window)
    )
    last_reset = last(
        when(outside == inside, outside.cast("int") + flips), ignorenulls=True
    ).over(running_window)
    states = {
        f"open_{start}": (coalesce(last_reset, lit(bit)) + flips) % 2 == 1
        for bit, start in enumerate(_STARTS)
    }
    return with_flips.withColumns(states).drop("flips")


def _resolve_split_states(traced: DataFrame) -> DataFrame:
    """Return each split's initial quote state (`starts_inside`), record offset (`records_before`) and file encoding."""
    splits = traced.groupBy("file_id", "dataset", "file_name", "size", "split").agg(
        F.sum(octet_length("line") + 1).alias("n_bytes"),
        *(
            max_by(f"open_{start}", "position").alias(f"open_{start}")
            for start in _STARTS
        ),
        *(F.sum(f"ends_{start}").alias(f"ends_{start}") for start in _STARTS),
        bool_and("is_utf8").alias("is_utf8"),
    )
    file_window = Window.partitionBy("file_id")
    ordered_window = file_window.orderBy("split")
    resolved = _accumulate_quote_states(splits, ordered_window).withColumn(
        "starts_inside", lag("open_outside", 1, False).over(ordered_window)
    )
    return resolved.select(
        "file_id",
        "dataset",
        "file_name",
        "split",
        "starts_inside",
        (
            F.sum(_select_by_quote_state("ends")).over(ordered_window)
            - _select_by_quote_state("ends")
        ).alias("records_before"),
        csv_text.encoding_name(bool_and("is_utf8").over(file_window)).alias("encoding"),
        # If every line ends with a newline, the line sizes add up to the file size, excluding any 3-byte BOM.
        (col("size") - F.sum("n_bytes").over(file_window))
        .isin(0, 3)
        .alias("ends_line"),
    )


def _check_unclosed_quotes(lines: DataFrame) -> None:
    """Fail fast on an oversized record (likely an unclosed quote) instead of running out of memory assembling it."""
    fragments = lines.where(
        _select_by_quote_state("was_open") | _select_by_quote_state("open")
    ).groupBy("file_id", "file_name", "record_no")
    oversized = (
        fragments.agg(F.sum(octet_length("line")).alias("size"))
        .where(col("size") > MAX_RECORD_BYTES)
        .first()
    )
    if oversized:
        raise ValueError(
            f"Record {oversized.record_no} of {oversized.file_name} is too long; is a quote left open?"
        )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Concatenate and decode the lines of each record, dropping empty lines between records."""
    keys = [*_FILE_COLUMNS, "record_no"]
    is_fragment = _select_by_quote_state("was_open") | _select_by_quote_state("open")
    fragments = sort_array(collect_list(struct("split", "position", "line")))
    merged = (
        lines.where(is_fragment)
        .groupBy(*keys)
        .agg(array_join(fragments["line"], "\n").alias("line"))
    )
    records = (
        lines.where(~is_fragment & (_select_by_quote_state("ends") == 1))
        .select(*keys, "line")
        .union(merged)
    )
    return records.select(
        *keys, csv_text.decode(col("line").cast("binary"), "encoding").alias("record")
    )


def _select_by_quote_state(name: str) -> Column:
    return when(col("starts_inside"), col(f"{name}_inside")).otherwise(
        col(f"{name}_outside")
    )
