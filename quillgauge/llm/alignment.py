"""Token alignment between two tokenizers, A and B, on the same text, for cross-vocabulary distillation.

Each tokenization is an ascending list of token end offsets in bytes. For each text, the offsets of the shorter list
are looked up in the longer one by galloping search (Bentley and Yao, 1976): the stride doubles until it overshoots,
then a binary search narrows the range. Shared end offsets split both lists into groups that cover the same bytes, and
the ranks from the search determine which tokens overlap. The last A and B tokens of a group end at the same offset
and form a link.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    when,
)

from quillgauge.functions.basics import named, sum_or_zero
from quillgauge.llm.arrays import (
    segment_positions,
    lists,
    lengths_to_offsets,
    records,
    run_start_mask,
    concat_ranges,
    segment_sums,
)
from quillgauge.llm.frames import chunk_slices, stored, utf8
from quillgauge.llm.vocabularies import Vocabulary
from quillgauge.operators.relational import skew_join, make_temp_column_name

COLUMNS = {
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "group_ends": "array<struct<a: int, b: int>>",
    "overlaps": "array<struct<start: int, end: int>>",
    "groups": "string",
    "links": "array<struct<a_id: int, b_id: int, n: int>>",
}
# Maximum number of id pairs to broadcast (about 100 MB). Larger tables use a shuffle join.
MAX_BROADCAST_PAIRS = 1_000_000

# Offsets per search lane. All lanes advance in lockstep, so long texts don't need more iterations.
_LANE = 64


def align_tokens(
    documents: DataFrame,
    a: Vocabulary,
    b: Vocabulary,
    columns: Sequence[str] = (*COLUMNS,),
) -> DataFrame:
    """Return each row's `doc_id` and the requested alignment columns, without a shuffle.

    - `a_ids` and `b_ids` are the token ids of the full, untruncated `text`, and `n_a` and `n_b` are the token counts.
    - `group_ends` holds the cumulative A and B token counts at the end of each of the `n_groups` groups.
    - `overlaps` holds, for each B token, the zero-based range of A tokens that share a byte with it.
    - `groups` serializes the groups as `a1,a2|b1;a3|b2,b3`.
    - `links` counts how often each id pair is linked in the text.

    A text has no tokens if it is null or empty, or if either tokenization doesn't decode to A's prefix plus the text.
    There is exactly one output row per input row, even for null or duplicate ids. Only `doc_id` and `text` are read.
    """

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_strings = _numerals(max(len(a), len(b)))
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_slices(batch["text"])
        ):
            alignment = _Alignment(chunk["text"].to_pylist(), a, b, id_strings)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"]}
                | {name: getattr(alignment, name) for name in columns}
            )

    schema = ", ".join(
        ["doc_id long", *(f"{name} {COLUMNS[name]}" for name in columns)]
    )
    return documents.select(
        col("doc_id").cast("long"), utf8().alias("text")
    ).mapInArrow(align_batches, schema)


def link_counts(aligned_df: DataFrame) -> DataFrame:
    """Return each linked (`a_id`, `b_id`) pair with its total `count` and an `is_best` flag.

    `is_best` marks the most frequent pairs for each B id, including ties. When two tokens end at the same offset, one
    is a suffix of the other, so the number of suffixes in the two vocabularies bounds the result for any corpus size.
    """
    pair_counts = (
        aligned_df.select(inline("links"))
        .groupBy("a_id", "b_id")
        .agg(F.sum("n").alias("count"))
    )
    return pair_counts.withColumn(
        "is_best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def with_link_support(
    aligned_df: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Add corpus-wide frequency statistics for each row's `links`, replacing existing columns of the same names.

    `n_links` counts the links, `n_best` counts those that are best for their B id, and `count_sum` sums their pair
    counts. All are 0 for a row without links. Duplicate rows are counted separately. The input is materialized once.
    With a broadcast join no links are shuffled, because each task aggregates its own rows.
    """
    row_id_col = make_temp_column_name(aligned_df)
    indexed_df = stored(
        aligned_df.withColumn(row_id_col, monotonically_increasing_id())
    )
    pair_counts = stored(link_counts(indexed_df))
    links = indexed_df.select(row_id_col, inline("links"))
    if pair_counts.count() <= max_broadcast_pairs:
        links_with_counts = links.join(broadcast(pair_counts), ["a_id", "b_id"])
    else:
        links_with_counts = skew_join(
            links, pair_counts.hint("merge"), ["a_id", "b_id"]
        )
    n = col("n")
    sum_exprs = {
        "n_links": n,
        "n_best": when(col("is_best"), n),
        "count_sum": n * col("count"),
    }
    support_df = links_with_counts.groupBy(row_id_col).agg(
        *(sum_or_zero(expr).alias(name) for name, expr in sum_exprs.items())
    )
    passthrough_cols = [
        named(name) for name in aligned_df.columns if name.lower() not in sum_exprs
    ]
    joined_df = indexed_df.select(row_id_col, *passthrough_cols).join(
        support_df, row_id_col, "left"
    )
    return joined_df.select(
        *passthrough_cols, *(coalesce(name, lit(0)).alias(name) for name in sum_exprs)
    )


def galloping_search(
    queries: np.ndarray, lengths: np.ndarray, values: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return, for each query, the index of the first element >= it in the sorted `values`. That element must exist.

    `queries` concatenates strictly ascending lists of the given `lengths`. The search for each list begins at the
    corresponding index in `starts`.
    """
    list_ids, lane_indices = segment_positions(-(-lengths // _LANE))
    positions = lengths_to_offsets(lengths)[list_ids] + _LANE * lane_indices
    lane_ends = np.minimum(positions + _LANE, lengths_to_offsets(lengths)[list_ids + 1])
    result = np.empty(len(queries), np.int64)
    low = starts[list_ids]
    while len(positions):
        targets, high = queries[positions], low.copy()
        bisect_lanes = gallop_lanes = np.flatnonzero(values[high] < targets)
        stride = 1
        while len(gallop_lanes):
            low[gallop_lanes] = high[gallop_lanes] + 1
            high[gallop_lanes] = np.minimum(
                high[gallop_lanes] + stride, len(values) - 1
            )
            gallop_lanes = gallop_lanes[
                values[high[gallop_lanes]] < targets[gallop_lanes]
            ]
            stride = 2 * stride
        while len(bisect_lanes := bisect_lanes[low[bisect_lanes] < high[bisect_lanes]]):
            mid = (low[bisect_lanes] + high[bisect_lanes]) // 2
            is_below = values[mid] < targets[bisect_lanes]
            low[bisect_lanes[is_below]], high[bisect_lanes[~is_below]] = (
                mid[is_below] + 1,
                mid[~is_below],
            )
        result[positions] = high
        has_next = positions + 1 < lane_ends
        positions = positions[has_next] + 1
        lane_ends = lane_ends[has_next]
        low = high[has_next]
    return result


def _numerals(n_ids: int) -> pa.Array:
    """Build a lookup table of decimal id strings in four blocks, suffixed with `,`, `|`, `;` and nothing."""
    return pa.array(
        [
            f"{token_id}{delimiter}"
            for delimiter in (",", "|", ";", "")
            for token_id in range(n_ids)
        ]
    )


class _Alignment:
    """Computes the `COLUMNS` for a batch of texts. Byte offsets and token indices are cumulative across the batch."""

    def __init__(
        self, texts: list[bytes], a: Vocabulary, b: Vocabulary, id_strings: pa.Array
    ):
        a_tokens = a.encode(texts)
        b_tokens = b.encode(texts)
        expected = pa.array([a.prefix + text for text in texts], pa.binary())
        is_lossless = pc.and_(
            pc.equal(a.spell(a_tokens), expected), pc.equal(b.spell(b_tokens), expected)
        )
        self._a, self._b = (
            tokens.only(is_lossless.to_numpy(zero_copy_only=False))
            for tokens in (a_tokens, b_tokens)
        )
        self._sizes = (len(a), len(b))
        self._numerals = id_strings
        self.n_a, self.n_b = self._a.counts, self._b.counts
        self.a_ids, self.b_ids = self._a.as_lists(), self._b.as_lists()

        a_ends = np.cumsum(a.lengths[self._a.ids])
        b_ends = np.cumsum(b.lengths[self._b.ids])
        self._ranks = self._rank(a_ends, b_ends)
        self._is_common = a_ends[self._ranks] == b_ends
        self._b_lasts = np.flatnonzero(self._is_common)
        self._a_lasts = self._ranks[self._b_lasts]
        self.n_groups = segment_sums(self._is_common, self._b.offsets)

    def _rank(self, a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
        """Return, for each B token, the number of A tokens that end before it does."""
        a_counts = self.n_a * (self.n_a <= self.n_b)
        b_counts = self.n_b * (self.n_a > self.n_b)
        a_starts = self._a.offsets[:-1]
        b_starts = self._b.offsets[:-1]
        a_query_idx = concat_ranges(a_starts, a_counts)
        b_query_idx = concat_ranges(b_starts, b_counts)
        ranks = np.zeros(len(b_ends) + 1, np.int64)
        # Where A supplies the queries, an A token counts toward the first B token ending after it and all later ones.
        lower_bounds = galloping_search(a_ends[a_query_idx], a_counts, b_ends, b_starts)
        np.maximum.at(
            ranks,
            lower_bounds + (b_ends[lower_bounds] == a_ends[a_query_idx]),
            a_query_idx + 1,
        )
        np.maximum.at(ranks, b_starts, a_starts)
        ranks[b_query_idx] = galloping_search(
            b_ends[b_query_idx], b_counts, a_ends, a_starts
        )
        return np.maximum.accumulate(ranks[:-1])

    @cached_property
    def group_ends(self) -> pa.Array:
        a, b = (
            (last_indices + 1 - np.repeat(tokens.offsets[:-1], self.n_groups)).astype(
                np.int32
            )
            for last_indices, tokens in (
                (self._a_lasts, self._a),
                (self._b_lasts, self._b),
            )
        )
        return lists(records(a=a, b=b), lengths_to_offsets(self.n_groups))

    @cached_property
    def overlaps(self) -> pa.Array:
        text_offsets = np.repeat(self._a.offsets[:-1], self.n_b)
        starts = np.append(0, self._ranks + self._is_common)[:-1] - text_offsets
        ends = self._ranks + 1 - text_offsets
        return lists(
            records(start=starts.astype(np.int32), end=ends.astype(np.int32)),
            self._b.offsets,
        )

    @cached_property
    def groups(self) -> pa.Array:
        a_codes = self._a.ids.copy()
        b_codes = self._b.ids.copy()
        n_ids = max(self._sizes)
        a_codes[self._a_lasts] += n_ids
        b_codes[self._b_lasts] += 2 * n_ids
        b_codes[self._b.offsets[1:][self.n_b > 0] - 1] += n_ids
        run_lengths = np.diff(
            np.column_stack([self._a_lasts, self._b_lasts]), axis=0, prepend=-1
        ).ravel()
        is_b = np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)
        codes = np.empty(len(is_b), np.int32)
        codes[~is_b], codes[is_b] = a_codes, b_codes
        return pc.binary_join(
            lists(self._numerals.take(codes), self._a.offsets + self._b.offsets), ""
        )

    @cached_property
    def links(self) -> pa.Array:
        shape = (len(self.n_groups), *self._sizes)
        text_indices = np.repeat(np.arange(len(self.n_groups)), self.n_groups)
        keys = np.sort(
            np.ravel_multi_index(
                (text_indices, self._a.ids[self._a_lasts], self._b.ids[self._b_lasts]),
                shape,
            )
        )
        run_starts = np.flatnonzero(run_start_mask(keys))
        text_indices, a_ids, b_ids = (
            index.astype(np.int32)
            for index in np.unravel_index(keys[run_starts], shape)
        )
        pairs = records(
            a_id=a_ids,
            b_id=b_ids,
            n=np.diff(run_starts, append=len(keys)).astype(np.int32),
        )
        return lists(
            pairs, np.searchsorted(text_indices, np.arange(len(self.n_groups) + 1))
        )
