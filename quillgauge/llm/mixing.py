"""Mix sources by target weight into shards that are as random as a global shuffle.

Each source's documents are concatenated into a word stream and split into blocks. The source's target determines
its block quota. Quotas are split recursively down a binary tree of output shards using multivariate hypergeometric
sampling (Sanders et al., 2018), so each shard can independently compute its range of sample indices for each source.
Sample indices map to blocks through a keyed permutation per epoch, so the shards' blocks are disjoint, and each
shard shuffles its blocks locally. The result is deterministic for a given seed, across reruns and task retries.

Texts are tokenized on ASCII whitespace. A null text has no words and is never sampled, and a long text spans
multiple blocks. A null source is treated as a regular source, and duplicate rows are separate documents. Empty
input gives empty output. Only `doc_id`, `source` and `text` are read.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import cycle
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quillgauge.functions.basics import sum_or_zero
from quillgauge.llm.arrays import (
    segment_positions,
    lists,
    lengths_to_offsets,
    mix_hash64,
    to_string_array,
)
from quillgauge.llm.frames import chunk_slices, apply_text_kernel, stored, utf8
from quillgauge.llm.words import TokenizedTexts

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

# Limit the number of sources because every task holds one value per source in memory, as do the weights.
MAX_SOURCES = 1_000_000
# NumPy's hypergeometric sampler only supports populations below this size.
_MAX_NUMPY_POPULATION = 10**9
_FEISTEL_ROUNDS = 4
_ROW_KEY = ["source_no", "lane", "place"]
_TEXT_KEY = ["id_hash", "text_hash"]


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `budget` times the corpus word count, using each source at most `max_epochs` times.

    `weights` maps sources to weights, or is a function that builds that mapping from the sources in code point order
    (nulls last). Sources without a positive weight are excluded.
    """

    weights: Weights
    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 256
    seed: int = 0


def cyclic_weights(*pattern: float) -> Weights:
    """Return a function that assigns weights to sources by cycling through `pattern`."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: float,
) -> dict[Source, float]:
    """Allocate `total` by weight, capping each source at `max_epochs` times its size and reallocating excess by weight."""
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = sorted(
        (s for s in sizes if weights.get(s, 0) > 0),
        key=lambda source: sizes[source] / weights[source],
    )
    remaining_weight = sum(weights[source] for source in weighted_sources)
    for source in weighted_sources:
        targets[source] = min(
            total * weights[source] / remaining_weight,
            float(max_epochs * sizes[source]),
        )
        total -= targets[source]
        remaining_weight -= weights[source]
    return targets


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampling plan for each document, without shuffling any text.

    Each row has `doc_id`, `source`, `size` in words, the source's `source_size` and `target`, `taken` (words sampled,
    including repeats) and `pieces` (the sampled spans). Each source contributes its target, rounded to a whole word.
    """
    return _build_plan(documents, config).drop(*_TEXT_KEY)


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per document span in each sampled block, partitioned by `shard` and sorted in reading order.

    `position` is the block's index in its shard, and `offset` is the span's word offset in its block. `text` holds
    `n_words` words of the document starting at `first_word`, with whitespace preserved. `epoch` counts earlier uses.
    """

    @arrow_udf("array<string>")
    def extract_spans(
        texts: pa.Array, first_words: pa.Array, word_counts: pa.Array
    ) -> pa.Array:
        return pa.concat_arrays(
            [
                _cut(texts[rows].to_pylist(), first_words[rows], word_counts[rows])
                for rows in chunk_slices(texts)
            ]
        )

    texts = (
        _with_hash_keys(documents).select(*_TEXT_KEY, "text").dropDuplicates(_TEXT_KEY)
    )
    sampled = _build_plan(documents, config).where("taken > 0").join(texts, _TEXT_KEY)
    spans = col("pieces")
    with_texts = sampled.select(
        "doc_id",
        "source",
        spans,
        extract_spans(utf8(), spans.first_word, spans.n_words).alias("text"),
    )
    exploded = with_texts.select(
        "doc_id", "source", inline(arrays_zip("pieces", "text"))
    )
    mixed = exploded.select("doc_id", "source", "pieces.*", "text")
    return mixed.repartition("shard").sortWithinPartitions(
        "shard", "position", "offset"
    )


def shard_quotas(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's first sample index and sample count per source by descending the quota-splitting tree."""
    total = int(quotas.sum())
    starts = np.zeros_like(quotas)
    low = 0
    high = n_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = total * middle // n_shards - total * low // n_shards
        left_quotas = _sample_hypergeometric(
            quotas, left_capacity, np.random.default_rng([seed, low, high])
        )
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            quotas = quotas - left_quotas
            starts = starts + left_quotas
            low = middle
    return starts, quotas


def feistel_permute(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Permute each index within [0, size) using a keyed Feistel network with cycle walking."""
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    result = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = result[pending] >> bits
        right = result[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                mix_hash64(mix_hash64(keys[pending] + round_index) + right) & mask
            )
        result[pending] = (left << bits) | right
        pending = pending[result[pending] >= sizes[pending]]
    return result.view(np.int64)


def _sample_hypergeometric(
    quotas: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample `sample_size` blocks without replacement and return the count for each source.

    Populations too large for NumPy use Bernoulli sampling first, which gives a uniform sample of roughly the right
    size. The surplus or deficit, about the square root of the sample size, is then corrected recursively.
    """
    population = int(quotas.sum())
    if population < _MAX_NUMPY_POPULATION:
        return rng.multivariate_hypergeometric(quotas, sample_size)
    counts = rng.binomial(quotas, sample_size / population)
    surplus = int(counts.sum()) - sample_size
    if surplus > 0:
        counts -= _sample_hypergeometric(counts, surplus, rng)
    elif surplus < 0:
        counts += _sample_hypergeometric(quotas - counts, -surplus, rng)
    return counts


def _with_hash_keys(documents: DataFrame) -> DataFrame:
    keys = dict(zip(_TEXT_KEY, (xxhash64("doc_id"), xxhash64("text"))))
    return documents.select("doc_id", col("source").cast("string"), "text").withColumns(
        keys
    )


def _build_plan(documents: DataFrame, config: MixConfig) -> DataFrame:
    spark = documents.sparkSession
    block_words = config.block_words
    n_words = apply_text_kernel(
        lambda texts: pa.array(TokenizedTexts(texts).counts), "long"
    )
    doc_sizes = stored(
        _with_hash_keys(documents).withColumn("size", n_words).drop("text")
    )
    sources = _collect_source_targets(doc_sizes, config)
    source_lookup = broadcast(spark.createDataFrame(sources))
    doc_offsets = _with_stream_offsets(
        doc_sizes.join(source_lookup, doc_sizes.source.eqNullSafe(source_lookup.name)),
        config.seed,
    )

    start = col("start")
    end = col("start") + col("size")
    first_block, last_block = (
        expr(f"({offset_expr}) div {block_words}")
        for offset_expr in ("start", "start + size - 1")
    )
    # Give documents without words a sentinel block that is never sampled, so explode doesn't drop them.
    sentinel_block = array(-1 - col("place"))
    blocks = explode(
        when(end > start, sequence(first_block, last_block)).otherwise(sentinel_block)
    )
    doc_blocks = doc_offsets.withColumn("block", blocks).join(
        _sample_blocks(spark, sources, config), ["source_no", "block"], "left"
    )
    block_start = col("block") * block_words
    span_start = greatest(start, block_start)
    span_end = least(end, block_start + col("drawn_words"))
    is_sampled = col("shard").isNotNull() & (span_end > span_start)
    span_fields = {
        "offset": span_start - block_start,
        "epoch": col("epoch"),
        "first_word": span_start - start,
        "n_words": span_end - span_start,
    }
    span = struct(
        "shard", "position", *(value.alias(name) for name, value in span_fields.items())
    )
    plan = doc_blocks.groupBy(
        *_ROW_KEY, *_TEXT_KEY, "doc_id", "source", "size", "source_size", "target"
    ).agg(
        sum_or_zero(when(is_sampled, span_end - span_start)).alias("taken"),
        sort_array(collect_list(when(is_sampled, span))).alias("pieces"),
    )
    return plan.drop(*_ROW_KEY)


def _collect_source_targets(doc_sizes: DataFrame, config: MixConfig) -> pa.Table:
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("size"), count("*").alias("n_documents")
    )
    source_stats = totals.limit(MAX_SOURCES + 1).toArrow().sort_by("source")
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(
            f"A mix can weigh {MAX_SOURCES} sources; group them into fewer"
        )
    sizes = dict(
        zip(source_stats["source"].to_pylist(), source_stats["size"].to_pylist())
    )
    weights = (
        config.weights(list(sizes)) if callable(config.weights) else config.weights
    )
    targets = capped_targets(
        sizes, weights, config.budget * sum(sizes.values()), config.max_epochs
    )
    return pa.table(
        {
            "name": source_stats["source"],
            "source_no": np.arange(len(source_stats)),
            "source_size": source_stats["size"],
            "target": pa.array(targets.values(), pa.float64()),
            "n_lanes": pa.array(
                map(isqrt, source_stats["n_documents"].to_pylist()), pa.int64()
            ),
        }
    )


def _with_stream_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add `start`, each document's word offset in its source's randomly ordered stream.

    The prefix sum is computed in two levels: across hash buckets (`lane`) and within each bucket. Each window holds
    at most about the square root of the source's document count, so this scales to very large sources.
    """
    bucket = pmod(xxhash64(lit(seed), *_TEXT_KEY), col("n_lanes"))
    bucketed = doc_sizes.withColumn("lane", bucket)
    bucket_sizes = bucketed.groupBy("source_no", "lane").agg(
        F.sum("size").alias("size")
    )
    bucket_start = F.sum("size").over(
        Window.partitionBy("source_no").orderBy("lane")
    ) - col("size")
    bucket_offsets = bucket_sizes.select(
        "source_no", "lane", bucket_start.alias("lane_start")
    )
    bucket_window = Window.partitionBy("source_no", "lane").orderBy(*_TEXT_KEY)
    local_offset = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("size")
    position_columns = {
        "place": row_number().over(bucket_window).cast("long"),
        "start": col("lane_start") + local_offset,
    }
    return bucketed.join(bucket_offsets, ["source_no", "lane"]).withColumns(
        position_columns
    )


def _sample_blocks(
    spark: SparkSession, sources: pa.Table, config: MixConfig
) -> DataFrame:
    """Return one row per sampled block.

    The partial block at the end of a stream is sampled last in every epoch, and each source's final sampled block is
    truncated to the remainder of its target.
    """
    block_words = config.block_words
    seed = config.seed
    sizes = sources["source_size"].to_numpy()
    targets = np.rint(sources["target"].to_numpy()).astype(np.int64)
    full_epochs, remainder = np.divmod(targets, np.maximum(sizes, 1))
    n_full_blocks = sizes // block_words
    n_blocks = -(-sizes // block_words)
    quotas = full_epochs * n_blocks - (-remainder // block_words)
    n_shards = -(-int(quotas.sum()) // config.shard_blocks)

    def sample_shard(shard: int) -> pa.RecordBatch:
        starts, counts = shard_quotas(quotas, n_shards, shard, seed)
        source, sample_offsets = segment_positions(counts)
        epoch, index_in_epoch = np.divmod(
            starts[source] + sample_offsets, n_blocks[source]
        )
        block = index_in_epoch.copy()
        is_full = index_in_epoch < n_full_blocks[source]
        keys = mix_hash64(mix_hash64(mix_hash64(source) + seed) + epoch.view(np.uint64))
        block[is_full] = feistel_permute(
            index_in_epoch[is_full], n_full_blocks[source][is_full], keys[is_full]
        )
        remaining_words = (
            np.minimum(targets[source] - epoch * sizes[source], sizes[source])
            - index_in_epoch * block_words
        )
        position = np.random.default_rng([seed, shard, shard]).permutation(len(source))
        columns = [
            np.full(len(source), shard),
            position,
            source,
            block,
            epoch,
            np.minimum(remaining_words, block_words),
        ]
        return pa.record_batch(columns, column_names)

    def sample_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            sample_shard(shard)
            for batch in batches
            for shard in batch["id"].to_pylist()
        )

    column_names = ["shard", "position", "source_no", "block", "epoch", "drawn_words"]
    # Materialize the result, or Spark would estimate its size from the small shard list and broadcast it.
    return stored(
        spark.range(n_shards).mapInArrow(
            sample_shards, ", ".join(f"{name} long" for name in column_names)
        )
    )


def _cut(
    texts: list[bytes], first_words: pa.ListArray, word_counts: pa.ListArray
) -> pa.ListArray:
    """Extract word spans from each text. The spans of a full epoch concatenate to the text, including whitespace."""
    words = TokenizedTexts(texts)
    n_spans = first_words.value_lengths().to_numpy()
    text_indices = np.repeat(np.arange(len(texts)), n_spans)
    first_word = first_words.flatten().to_numpy()
    n_words = word_counts.flatten().to_numpy()
    word_starts = np.append(words.starts, len(words.data))
    word_indices = words.offsets[text_indices] + first_word
    starts, ends = (
        word_starts[[word_indices, word_indices + n_words]]
        - words.origins[text_indices]
    )
    bounds = zip(
        text_indices.tolist(),
        np.where(first_word > 0, starts, 0).tolist(),
        ends.tolist(),
    )
    return lists(
        to_string_array(
            texts[text_index][start:end] for text_index, start, end in bounds
        ),
        lengths_to_offsets(n_spans),
    )
