"""Exact hard negative mining for contrastive training: find rows with a different label scoring just below a positive.

Each positive of an anchor defines a score window, and these windows overlap. Their upper bounds split the score range
into disjoint slots, so each candidate falls into only one slot. Each task keeps the top k per slot, as does each step
that merges task results. A window's negatives are then the top k of its own slot and the slots below it, which a
single pass of suffix merges computes for all windows.

Anchors are hash-partitioned into blocks and all rows into stripes, both of bounded size. Each task scores one tile (a
block and a stripe) by matrix multiplication. Nothing is broadcast and row pairs are never materialized as rows, so a
frequent label or a large group of identical vectors does not cause skew.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    floor,
    forall,
    inline,
    lit,
    pmod,
    posexplode,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from quillgauge.llm.arrays import segment_positions
from quillgauge.llm.frames import repartition_and_group, stored
from quillgauge.operators.ranking import top_per_group

_CANDIDATE_SCHEMA = "anchor_id long, slot int, vec_id long, score long"
_TOP_K_TYPE = "array<struct<score: long, vec_id: long>>"
# Number of scores a task holds in memory at a time.
_CHUNK_SIZE = 2**19
_MAX_SCORE = np.iinfo(np.int64).max
_NO_SCORE = np.iinfo(np.int64).min
# A float64 inner product is exact if the squared norms of both vectors are below this limit.
_EXACT_FLOAT_LIMIT = 2.0**52

# Takes a chunk of anchors, their score matrix and a same-label mask, and yields one candidate mask per slot.
SlotMaskFn = Callable[[pa.Table, np.ndarray, np.ndarray], Iterator[np.ndarray]]


@dataclass(frozen=True)
class Mining:
    """Configuration for hard negative mining.

    Each anchor gets up to `n_positives` positives. Each positive gets up to `n_negatives` negatives that score between
    `low_percent` and `high_percent` of its score.

    A component x is quantized to floor(`scale` * x). `tile_values` limits the number of components in a block or
    stripe, and therefore task memory; it does not affect the result.
    """

    n_positives: int = 5
    n_negatives: int = 5
    low_percent: int = 80
    high_percent: int = 100
    scale: float = 256
    tile_values: int = 2**21

    def __post_init__(self):
        if (
            min(self.n_positives, self.n_negatives) < 1
            or not 0 <= self.low_percent <= self.high_percent <= 100
        ):
            raise ValueError(
                "Mining needs a positive, a negative, and percentages that rise from 0 to at most 100"
            )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: Mining = Mining()
) -> DataFrame:
    """Return (anchor, positive, negative) triplets for the rows that match `is_anchor`.

    Only `vec_id`, `embedding` and `label` are read, and `is_anchor` must be a condition on these columns.

    A row's score is its integer inner product with the anchor. Rows are ranked by descending score, with ties broken
    by ascending id. An anchor's positives are the top-ranked other rows with the same label. The output columns are
    `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`, `positive_score` and `negative_score`. A positive that
    scores below 0 gets no negatives.

    Rows are dropped if the id, label or vector is null, or if a scaled component is null or non-finite. Rows are
    deduplicated by id, keeping the greatest (label, vector). Vectors of different lengths are zero-padded, and scores
    are clamped to the 64-bit range. Empty input produces empty output.
    """
    valid_df = stored(_filter_valid_embeddings(embeddings, config))
    anchors = valid_df.where(is_anchor)
    n_rows, n_anchors, max_dim = valid_df.agg(
        count("*"), count_if(is_anchor), F.max(size("embedding"))
    ).first()
    rows_per_tile = max(config.tile_values // max(max_dim or 0, 8), 1)
    n_blocks = n_anchors // rows_per_tile + 1
    n_stripes = max(
        n_rows // rows_per_tile + 1,
        valid_df.sparkSession.sparkContext.defaultParallelism // n_blocks,
    )

    def top_k_per_slot(queries: DataFrame, mask_fn: SlotMaskFn, k: int) -> DataFrame:
        def score_tile(block: pa.Table, stripe: pa.Table) -> pa.Table:
            return _tile_top_k(block, stripe, mask_fn, k, config.scale)

        blocks = _group_by_tile(queries, "block", n_blocks, "stripe", n_stripes)
        stripes = _group_by_tile(valid_df, "stripe", n_stripes, "block", n_blocks)
        candidates = blocks.cogroup(stripes).applyInArrow(score_tile, _CANDIDATE_SCHEMA)
        return top_per_group(
            candidates, ["anchor_id", "slot"], k, desc("score"), "vec_id"
        )

    positives = top_k_per_slot(anchors, _same_label_masks, config.n_positives)
    windows = stored(_build_score_windows(positives, config))
    queries = anchors.join(windows.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    return _merge_slot_candidates(
        windows,
        top_k_per_slot(queries, _score_range_masks, config.n_negatives),
        config.n_negatives,
    )


def _filter_valid_embeddings(embeddings: DataFrame, config: Mining) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return F.abs(component.cast("double") * config.scale) < float("inf")

    df = embeddings.select(col("vec_id").cast("long"), "label", "embedding")
    valid_df = df.where(
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & forall("embedding", is_finite)
    )
    return (
        valid_df.groupBy("vec_id")
        .agg(F.max(struct("label", "embedding")).alias("row"))
        .select("vec_id", "row.*")
    )


def _group_by_tile(
    df: DataFrame, bucket_col: str, n_buckets: int, replica_col: str, n_replicas: int
) -> GroupedData:
    """Hash each row into a bucket, replicate it for every bucket of the other side, and group by tile."""
    bucket = pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int").alias(bucket_col)
    replicas = explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col)
    # Both sides derive from the same DataFrame, so alias the columns to avoid ambiguous references.
    tiled_df = df.select(
        bucket, replicas, *(col(name).alias(name) for name in df.columns)
    )
    return repartition_and_group(tiled_df, n_buckets * n_replicas, "block", "stripe")


def _build_score_windows(positives: DataFrame, config: Mining) -> DataFrame:
    """Collect each anchor's positives in rank order, with integer `low` and `high` score bounds for their negatives."""
    score = col("score").cast("decimal(20, 0)")
    low = ceil(score * config.low_percent / 100)
    high = floor(score * config.high_percent / 100)
    window = struct(
        "place",
        "vec_id",
        "score",
        low.cast("long").alias("low"),
        high.cast("long").alias("high"),
    )
    return positives.groupBy("anchor_id").agg(
        sort_array(collect_list(window)).alias("windows")
    )


def _merge_slot_candidates(
    windows: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Merge each anchor's slots from the lowest up, taking each window's negatives from the top `k` at its slot."""

    def merge_slot(acc: Column, window: Column) -> Column:
        in_slot = F.filter("winners", lambda candidate: candidate.slot == window.place)
        slot_top_k = transform(
            in_slot, lambda candidate: candidate.dropFields("slot", "place")
        )
        return array_prepend(acc, F.slice(concat(slot_top_k, acc[0]), 1, k))

    def select_negatives(window: Column, slot: Column) -> Column:
        in_window = F.filter(
            col("suffixes")[slot], lambda negative: negative.score >= window.low
        )
        return struct(window.alias("positive"), in_window.alias("negatives"))

    sorted_candidates = sort_array(
        collect_list(struct("slot", "place", "score", "vec_id"))
    )
    joined_df = windows.join(
        candidates.groupBy("anchor_id").agg(sorted_candidates.alias("winners")),
        "anchor_id",
    )
    merged_df = joined_df.withColumn(
        "suffixes",
        aggregate(reverse("windows"), F.array(F.array().cast(_TOP_K_TYPE)), merge_slot),
    )
    negatives_df = merged_df.select(
        "anchor_id", inline(transform("windows", select_negatives))
    )
    return negatives_df.select(
        "*", posexplode("negatives").alias("place", "negative")
    ).select(
        "anchor_id",
        col("positive.vec_id").alias("positive_id"),
        (col("place") + 1).alias("rank"),
        col("negative.vec_id").alias("negative_id"),
        col("positive.score").alias("positive_score"),
        col("negative.score").alias("negative_score"),
    )


def _same_label_masks(
    anchors: pa.Table, scores: np.ndarray, is_alike: np.ndarray
) -> Iterator[np.ndarray]:
    yield is_alike


def _score_range_masks(
    anchors: pa.Table, scores: np.ndarray, is_alike: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a mask per slot, the range between consecutive upper bounds. Scores below every window are excluded."""
    windows = anchors["windows"].combine_chunks()
    counts = windows.value_lengths().to_numpy()
    flat_windows = windows.flatten()
    min_scores = _pad_to_matrix(
        flat_windows.field("low").to_numpy(), counts, counts.max(), _MAX_SCORE
    ).min(axis=1)
    upper_bounds = _pad_to_matrix(
        flat_windows.field("high").to_numpy(), counts, counts.max() + 1, _NO_SCORE
    )
    is_unassigned = (
        ~is_alike & (scores >= min_scores[:, None]) & (scores <= upper_bounds[:, :1])
    )
    for next_bound in upper_bounds.T[1:]:
        in_slot = is_unassigned & (scores > next_bound[:, None])
        is_unassigned ^= in_slot
        yield in_slot


def _tile_top_k(
    block: pa.Table, stripe: pa.Table, mask_fn: SlotMaskFn, k: int, scale: float
) -> pa.Table:
    """Return the stripe's top `k` rows per slot for each anchor in the block."""
    results = [np.empty((4, 0), np.int64)]
    if len(block) and len(stripe):
        stripe = stripe.sort_by("vec_id")
        anchor_ids, vec_ids = (table["vec_id"].to_numpy() for table in (block, stripe))
        label_codes = (
            pc.index_in(table["label"], stripe["label"]) for table in (block, stripe)
        )
        anchor_labels, vec_labels = (
            codes.fill_null(-1).to_numpy() for codes in label_codes
        )
        queries, vectors = _quantize([block, stripe], scale)
        is_large_vector = _exceeds_float_precision(vectors)
        anchors_per_chunk = max(_CHUNK_SIZE // len(stripe), 1)
        for start in range(0, len(block), anchors_per_chunk):
            chunk = slice(start, start + anchors_per_chunk)
            scores = _inner_products(queries[chunk], vectors, is_large_vector)
            scores[anchor_ids[chunk, None] == vec_ids] = _NO_SCORE
            for slot, in_slot in enumerate(
                mask_fn(block[chunk], scores, anchor_labels[chunk, None] == vec_labels),
                1,
            ):
                rows, columns = _top_k_indices(np.where(in_slot, scores, _NO_SCORE), k)
                slot_ids = np.full(len(rows), slot)
                results.append(
                    np.stack(
                        [
                            anchor_ids[chunk][rows],
                            slot_ids,
                            vec_ids[columns],
                            scores[rows, columns],
                        ]
                    )
                )
    anchor_id, slot, vec_id, score = np.concatenate(results, axis=1)
    return pa.table(
        {
            "anchor_id": anchor_id,
            "slot": slot.astype(np.int32),
            "vec_id": vec_id,
            "score": score,
        }
    )


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top `k` scores, leftmost first on ties. Mutates `scores`."""
    rows, indices = np.arange(len(scores)), []
    for _ in range(k):
        columns = scores.argmax(axis=1)
        indices.append(np.stack([rows, columns])[:, scores[rows, columns] != _NO_SCORE])
        scores[rows, columns] = _NO_SCORE
    return tuple(np.concatenate(indices, axis=1))


def _quantize(tables: list[pa.Table], scale: float) -> list[np.ndarray]:
    """Quantize each table's embeddings into an integer-valued matrix, zero-padded to a common width."""
    embeddings = [table["embedding"].combine_chunks() for table in tables]
    lengths = [array.value_lengths().to_numpy() for array in embeddings]
    width = max(counts.max() for counts in lengths)
    quantized = (
        np.floor(array.flatten().to_numpy().astype(np.float64) * scale)
        for array in embeddings
    )
    return [
        _pad_to_matrix(values, counts, width, 0)
        for values, counts in zip(quantized, lengths)
    ]


def _pad_to_matrix(
    values: np.ndarray, counts: np.ndarray, width: int, fill_value: int
) -> np.ndarray:
    matrix = np.full((len(counts), width), fill_value, values.dtype)
    matrix[segment_positions(counts)] = values
    return matrix


def _exceeds_float_precision(vectors: np.ndarray) -> np.ndarray:
    return (
        np.square(np.clip(vectors, -_EXACT_FLOAT_LIMIT, _EXACT_FLOAT_LIMIT)).sum(axis=1)
        >= _EXACT_FLOAT_LIMIT
    )


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, is_large_vector: np.ndarray
) -> np.ndarray:
    """Compute exact pairwise inner products, falling back to Python integers where float64 could lose precision."""

    def bigint_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        to_integer = np.frompyfunc(int, 1, 1)
        return np.clip(to_integer(left) @ to_integer(right).T, -_MAX_SCORE, _MAX_SCORE)

    with np.errstate(over="ignore", invalid="ignore"):
        scores = (queries @ vectors.T).astype(np.int64)
    if is_large_vector.any():
        scores[:, is_large_vector] = bigint_matmul(queries, vectors[is_large_vector])
    if (is_large_query := _exceeds_float_precision(queries)).any():
        scores[is_large_query] = bigint_matmul(queries[is_large_query], vectors)
    return scores
