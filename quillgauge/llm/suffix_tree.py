"""A variable-order language model: the probabilistic suffix tree of Ron, Singer and Tishby (1996), over words.

Each text is tokenized into symbols: its words, split on ASCII whitespace with A-Z lowercased, followed by an
end-of-text marker that also serves as the context of the first word. Each tree node is a context, and its parent is
that context without its oldest symbol. A symbol is predicted by the node matching the longest suffix of its history.

The nodes, their transition counts and the root vocabulary all grow with the corpus, so they are kept as DataFrames.
An n-gram has the same 64-bit hash whether it is treated as a context or as a transition (a shorter context plus the
next symbol). The counts at one depth therefore identify the frequent contexts at the next.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, log, octet_length

from quillgauge.llm import exchange
from quillgauge.llm.arrays import (
    distinct,
    approx_unique_counts,
    approx_argsort,
    run_start_mask,
    mix_hash64,
    segment_sums,
)
from quillgauge.llm.frames import (
    CHUNK_BYTES,
    chunk_slices_by_size,
    limit_arrow_batch_size,
    eager_shuffle_cleanup,
    prefer_hash_join,
    stored,
    text_chunks,
    utf8,
)
from quillgauge.llm.sieve import Sieve
from quillgauge.llm.words import TokenizedTexts
from quillgauge.operators.relational import skew_join
from quillgauge.sources.storage import save, create_scratch_folder, scratch_scope

_ROOT, _END = 0, 1
_SYMBOLS_PER_BUCKET = 500_000
# Bytes of text per symbol batch, small enough for its arrays to stay in the CPU cache.
_SLAB_BYTES = 2**17
# Number of Arrow batches of counts to pack together, so the packed rows are about as full as those from a block.
_BATCHES_PER_PACK = 32
# Blocks are scored in rounds so that only one round's lookup requests and responses are on disk at a time.
_N_TURNS = 2
# Arrays shuffled with each count. Near the root they only hold the root key and can be omitted.
_CONTEXT_ARRAYS = ("contexts", "parents")
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class SuffixTree:
    """A fitted probabilistic suffix tree.

    `nodes` has one row per `context`, with its `parent`, `depth`, and the total (`total`) and distinct (`kinds`)
    number of symbols that followed it. `counts` has the `key`, `count` and `depth` of every unigram, and of every
    transition from a node that occurred more than once. The tree's `depth` is that of the deepest node.
    """

    nodes: DataFrame
    counts: DataFrame
    depth: int
    n_tokens: int
    vocabulary_size: int


def fit_suffix_tree(
    documents: DataFrame,
    max_depth: int = 4,
    min_count: int = 20,
    min_divergence: float = 0.05,
    max_receivers: int = exchange.MAX_RECEIVERS,
) -> SuffixTree:
    """Fit a suffix tree on all symbols in `text`. Nulls are treated as empty, and rows are not deduplicated.

    A context of up to `max_depth` symbols is a candidate if it occurs at least `min_count` times, regardless of
    corpus size. It is retained, along with its suffixes, if the Kullback-Leibler divergence of its next-symbol
    distribution from its parent's exceeds the chance level by at least `min_divergence` nats. A context that occurs
    only once predicts the same as its parent and is never retained. Empty input produces a tree with no nodes.
    """
    texts = documents.select(utf8().alias("text"))
    is_frequent = col("goes_on") & (col("count") >= max(min_count, 2))
    n_bytes = texts.agg(F.sum(octet_length("text").cast("long") + 1)).first()[0] or 0
    spark = documents.sparkSession
    model_dir = create_scratch_folder(spark, "tree")
    # Most counts belong to contexts that get pruned; they are cleaned up when this block exits.
    with scratch_scope(spark), eager_shuffle_cleanup(spark), prefer_hash_join(
        spark
    ), limit_arrow_batch_size(spark):
        levels = [
            _compute_transition_counts(
                texts,
                0,
                None,
                exchange.Route(n_bytes // exchange.BLOCK_BYTES + 1, max_receivers),
            )
        ]
        for depth in range(1, max_depth + 1):
            frequent = levels[-1].where(is_frequent)
            if not (n_occurrences := frequent.agg(F.sum("count")).first()[0]):
                break
            route = exchange.Route(
                n_occurrences // _SYMBOLS_PER_BUCKET + 1, max_receivers
            )
            levels.append(
                _compute_transition_counts(
                    texts, depth, Sieve.of(frequent, "key"), route
                )
            )
        counts = reduce(DataFrame.union, levels)
        context_stats = stored(
            _compute_context_stats(
                counts, counts.where(col("depth") < max_depth), is_frequent
            )
        )
        nodes = save(
            _prune_contexts(context_stats, min_divergence, len(levels) - 1),
            f"{model_dir}/nodes",
        )
        retained_counts = skew_join(
            counts.where("depth > 0"), nodes.select("context"), "context", "left_semi"
        )
        counts = save(
            levels[0].unionByName(retained_counts).select("key", "count", "depth"),
            f"{model_dir}/counts",
        )
    # The root has the largest total and distinct counts, so these maxima are the token count and vocabulary size.
    tree_stats = nodes.agg(F.max("depth"), F.max("total"), F.max("kinds")).first()
    return SuffixTree(nodes, counts, *(n or 0 for n in tree_stats))


def score_texts(
    documents: DataFrame,
    tree: SuffixTree,
    block_bytes: int = CHUNK_BYTES,
    max_receivers: int = exchange.MAX_RECEIVERS,
) -> DataFrame:
    """Score each text in full, returning one row per input row even if its `doc_id` is null or duplicated.

    `n_tokens` counts the words plus the end-of-text marker, and `n_known` counts those seen in training. `score` is
    the log10 probability under the tree, and `base_score` is the log10 probability under the root (unigram) model.
    The root uses add-one smoothing, with one extra entry for all out-of-vocabulary words. Other nodes use absolute
    discounting: they subtract one from each count and redistribute that mass according to the parent's distribution.

    A null text is treated as empty, leaving only the end-of-text marker. A tree with no nodes has no known tokens and
    scores 0. Empty input produces empty output. Only the `doc_id` and `text` columns are read.
    """
    blocks, n_blocks = exchange.assign_blocks(documents, block_bytes)
    n_rounds = min(_N_TURNS, n_blocks)
    route = exchange.Route(
        max(-(-n_blocks // n_rounds), tree.counts.count() // _SYMBOLS_PER_BUCKET),
        max_receivers,
    )
    depth = tree.depth
    root_mass = tree.n_tokens + tree.vocabulary_size + 1
    # A lookup result holds an n-gram's count and, if it is a node, its number of distinct next symbols.
    result_dtype = np.dtype(
        [(name, np.min_scalar_type(tree.n_tokens)) for name in ("count", "kinds")]
    )
    node_filter = Sieve.of(tree.nodes, "context")
    transition_filter = Sieve.of(tree.counts.where("depth > 0"), "key")

    def build_requests(block: pa.Table) -> pa.Table:
        keys = np.concatenate(
            [
                batch.descend(depth, node_filter, transition_filter)[1]
                for batch in _iter_symbol_batches(block["text"].to_pylist())
            ]
        )
        keys = keys.take(approx_argsort(keys))
        keys = keys[run_start_mask(keys)]
        return route.pack(
            block["block"][0].as_py(),
            exchange.hash_to_bucket(keys, route.n_nodes),
            keys=keys,
        )

    def look_up(requests: GroupedData) -> DataFrame:
        return requests.cogroup(route.by(packed_model, "receiver")).applyInArrow(
            _make_lookup_fn(result_dtype), exchange.RESPONSE_SCHEMA
        )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        batches = list(_iter_symbol_batches(block["text"].to_pylist()))
        levels, keys = zip(
            *(batch.descend(depth, node_filter, transition_filter) for batch in batches)
        )
        results = (
            raw.view(result_dtype)
            for raw in _expand_lookup_results(
                keys, exchange.unpack_responses(responses)
            )
        )
        sums = pa.concat_tables(
            map(
                partial(_sum_log_probabilities, root_mass=root_mass),
                batches,
                levels,
                results,
            )
        )
        return sums.add_column(0, "doc_id", block["doc_id"])

    packed_model = stored(_pack_model_by_bucket(tree, route, result_dtype))
    scores = []
    for round_index in range(n_rounds):
        round_blocks = blocks.where(col("block") % n_rounds == round_index).withColumn(
            "block", expr(f"block div {n_rounds}")
        )
        requests = route.by(round_blocks, "block").applyInArrow(
            build_requests, f"{exchange.REQUEST_SCHEMA}, keys binary"
        )
        blocks_with_responses = route.by(round_blocks, "block").cogroup(
            route.ask(requests, look_up)
        )
        scores.append(stored(blocks_with_responses.applyInArrow(score_block, _SCORES)))
    return reduce(DataFrame.union, scores)


@dataclass(frozen=True)
class _ContextLevel:
    """Candidate matches at one tree depth.

    `places` holds the positions whose context may be a node. `is_counted` masks those whose transition may have a
    stored count.
    """

    places: np.ndarray
    is_counted: np.ndarray


class _SymbolBatch:
    """The symbols of a batch of texts, concatenated into one array."""

    def __init__(self, texts: list[bytes]):
        words = TokenizedTexts(texts)
        self.values = np.insert(words.hashes(), words.offsets[1:], _END)
        self.offsets = words.offsets + np.arange(len(texts) + 1)

    def runs(self, end_positions: np.ndarray, length: int) -> np.ndarray:
        """Return the hash key of the n-gram of `length` symbols ending at each position."""
        keys = np.full(1 if length else len(end_positions), _ROOT, np.uint64)
        for lag in reversed(range(length)):
            keys = mix_hash64(keys) + self.values.take(end_positions - lag, mode="wrap")
        return keys

    def with_context(
        self,
        contexts: np.ndarray,
        places: np.ndarray,
        depth: int,
        context_filter: Sieve,
    ) -> np.ndarray:
        """Return the indices of the contexts (one per position) that pass the filter and lie within their text."""
        valid_indices = np.flatnonzero(context_filter.passes(contexts))
        # The previous text's end marker is only allowed as a context's oldest symbol.
        for lag in range(1, depth):
            valid_indices = valid_indices[
                self.values.take(places[valid_indices] - lag, mode="wrap") != _END
            ]
        return valid_indices

    def followers(
        self, depth: int, frequent: Sieve | None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the context, parent and symbol at each position whose context of length `depth` may be frequent."""
        parents = contexts = np.full(len(self.values), _ROOT, np.uint64)
        for _ in range(depth):
            parents = contexts
            contexts = np.roll(mix_hash64(contexts) + self.values, 1)
        valid_indices = (
            self.with_context(contexts, np.arange(len(contexts)), depth, frequent)
            if depth
            else slice(None)
        )
        return (
            contexts[valid_indices],
            parents[valid_indices],
            self.values[valid_indices],
        )

    def descend(
        self, max_depth: int, node_filter: Sieve, transition_filter: Sieve
    ) -> tuple[list[_ContextLevel], np.ndarray]:
        """Traverse the tree from the root for each position, continuing while its context may be a node.

        Return the levels and the keys to look up: each level's context keys followed by its transition keys. The
        first level's contexts are single symbols, so the unigram keys are reused for them.
        """
        positions = np.arange(len(self.values))
        unigram_keys = mix_hash64(np.array([_ROOT])) + self.values
        levels, keys = [], [unigram_keys]
        for depth in range(1, max_depth + 1):
            contexts = (
                self.runs(positions - 1, depth) if levels else np.roll(unigram_keys, 1)
            )
            valid_indices = self.with_context(contexts, positions, depth, node_filter)
            positions = positions[valid_indices]
            contexts = contexts[valid_indices]
            transition_keys = mix_hash64(contexts) + self.values[positions]
            keys += [contexts] if levels else []
            levels.append(
                _ContextLevel(positions, transition_filter.passes(transition_keys))
            )
            keys.append(transition_keys[levels[-1].is_counted])
        return levels, np.concatenate(keys)


def _iter_symbol_batches(texts: list[bytes]) -> Iterator[_SymbolBatch]:
    return (
        _SymbolBatch(texts[row_slice])
        for row_slice in chunk_slices_by_size(list(map(len, texts)), _SLAB_BYTES)
    )


def _compute_transition_counts(
    texts: DataFrame, depth: int, frequent: Sieve | None, route: exchange.Route
) -> DataFrame:
    """Compute exact transition counts for the root, or for each context at `depth` passing the `frequent` filter."""
    array_fields = (
        f"{name} binary" for name in (*_CONTEXT_ARRAYS[:depth], "symbols", "counts")
    )
    count_partition = partial(
        _count_partial_transitions, depth=depth, frequent=frequent, route=route
    )
    buckets = route.deliver(
        texts.mapInArrow(
            count_partition, ", ".join([exchange.REQUEST_SCHEMA, *array_fields])
        )
    )
    schema = "context long, key long, suffix long, goes_on boolean, count long"
    return stored(buckets.applyInArrow(_merge_transition_counts, schema)).withColumn(
        "depth", lit(depth)
    )


def _count_partial_transitions(
    batches: Iterator[pa.RecordBatch],
    depth: int,
    frequent: Sieve | None,
    route: exchange.Route,
) -> Iterator[pa.RecordBatch]:
    """Yield partial transition counts for each chunk of texts, packed by bucket."""
    for texts in text_chunks(batches):
        transitions = (
            batch.followers(depth, frequent) for batch in _iter_symbol_batches(texts)
        )
        contexts, parents, symbols = map(np.concatenate, zip(*transitions))
        keys = mix_hash64(contexts) + symbols
        unique_indices, counts = approx_unique_counts(keys)
        yield from route.pack(
            int(keys.sum()) % route.n_nodes,
            exchange.hash_to_bucket(keys[unique_indices], route.n_nodes),
            **{
                name: values[unique_indices]
                for name, values in zip(_CONTEXT_ARRAYS[:depth], (contexts, parents))
            },
            symbols=symbols[unique_indices],
            counts=counts.astype(np.uint32),
        ).to_batches()


def _merge_transition_counts(bucket: pa.Table) -> pa.Table:
    """Merge a bucket's partial counts into one row per n-gram.

    `suffix` is the key of the n-gram's longest proper suffix, and `goes_on` is true if a symbol can follow it.

    Below the root, smoothing discounts a count of one to zero, so singletons are dropped. Their number can be
    recovered by subtracting the remaining counts from the context's total.
    """
    symbols = exchange.unpack(bucket, "symbols").view(np.int64)
    contexts, parents = (
        (
            exchange.unpack(bucket, name).view(np.int64)
            if name in bucket.column_names
            else np.full(len(symbols), _ROOT)
        )
        for name in _CONTEXT_ARRAYS
    )
    keys = mix_hash64(contexts).view(np.int64) + symbols
    codes, unique_indices = distinct(keys)
    counts = np.bincount(codes, exchange.unpack(bucket, "counts")).astype(np.int64)
    is_retained = (counts > 1) | (contexts[unique_indices] == _ROOT)
    retained_indices = unique_indices[is_retained]
    is_root = contexts[retained_indices] == _ROOT
    return pa.table(
        {
            "context": contexts[retained_indices],
            "key": keys[retained_indices],
            "suffix": np.where(
                is_root,
                _ROOT,
                mix_hash64(parents[retained_indices]).view(np.int64)
                + symbols[retained_indices],
            ),
            "goes_on": is_root | (symbols[retained_indices] != _END),
            "count": counts[is_retained],
        }
    )


def _compute_context_stats(
    counts: DataFrame, shorter: DataFrame, is_frequent: Column
) -> DataFrame:
    """Aggregate the smoothing and divergence statistics for the root and each frequent n-gram in `shorter`."""
    count = col("count")
    frequent = shorter.where(is_frequent)
    parent_counts = shorter.where(count > 1).select(
        col("key").alias("suffix"), count.alias("parent_count")
    )
    counts_with_parent = skew_join(counts.where("depth > 0"), parent_counts, "suffix")
    transition_stats = counts_with_parent.groupBy("context").agg(
        F.count("*").alias("n_listed"),
        F.sum(count).alias("listed"),
        F.sum("parent_count").alias("listed_in_parent"),
        F.sum(count * log(count / col("parent_count"))).alias("log_ratios"),
    )
    contexts = frequent.selectExpr(
        "key AS context", "suffix AS parent", "depth + 1 AS depth", "count AS total"
    )
    non_root_stats = (
        contexts.join(transition_stats, "context", "left")
        .fillna(0)
        .withColumn("kinds", expr("n_listed + total - listed"))
    )
    vocabulary = counts.where("depth = 0").groupBy(
        "context", col("suffix").alias("parent"), "depth"
    )
    root_stats = vocabulary.agg(
        F.sum(count).alias("total"), F.count("*").alias("kinds")
    )
    return non_root_stats.unionByName(root_stats, allowMissingColumns=True).fillna(0)


def _prune_contexts(
    context_stats: DataFrame, min_divergence: float, max_depth: int
) -> DataFrame:
    """Keep only the root, the contexts that pass the divergence test, and their suffixes."""
    parent_totals = context_stats.select(
        col("context").alias("parent"), col("total").alias("parent_total")
    )
    selected = skew_join(context_stats, parent_totals, "parent").where(
        (col("depth") == 0) | (_penalized_divergence() >= min_divergence)
    )
    frontiers = [stored(selected.select("context", "parent"))]
    for _ in range(max_depth - 1):
        parents = frontiers[-1].select(col("parent").alias("context")).distinct()
        frontiers.append(
            context_stats.join(parents, "context", "left_semi").select(
                "context", "parent"
            )
        )
    retained_nodes = context_stats.join(
        reduce(DataFrame.union, frontiers), "context", "left_semi"
    )
    return retained_nodes.select("context", "parent", "depth", "total", "kinds")


def _penalized_divergence() -> Column:
    """Return a context's penalized KL divergence from its parent, in nats per symbol.

    The Akaike (AIC) penalty subtracts one nat per stored count from the total log-likelihood gain. Symbols that
    followed the context only once are pooled into a single outcome.
    """
    total = col("total")
    parent_total = col("parent_total")
    remainder = total - col("listed")
    parent_remainder = parent_total - col("listed_in_parent")
    log_ratios = col("log_ratios") + remainder * log(
        greatest(remainder, lit(1)) / greatest(parent_remainder, lit(1))
    )
    return (log_ratios - col("n_listed")) / total + log(parent_total / total)


def _pack_model_by_bucket(
    tree: SuffixTree, route: exchange.Route, result_dtype: np.dtype
) -> DataFrame:
    """Pack the model into one row per bucket, holding the `keys`, `count` and `kinds` arrays of its n-grams."""
    array_names = ("keys", *result_dtype.names)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, _BATCHES_PER_PACK):
            ngrams = pa.Table.from_batches(batch_group)
            keys = ngrams["key"].to_numpy().view(np.uint64)
            order = np.argsort(keys)
            arrays = {
                name: ngrams[name].to_numpy().astype(result_dtype[name])[order]
                for name in result_dtype.names
            }
            buckets = exchange.hash_to_bucket(keys[order], route.n_nodes)
            yield from route.pack(
                int(keys.sum()) % route.n_nodes, buckets, keys=keys[order], **arrays
            ).to_batches()

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        arrays = {
            name: [exchange.unpack(bucket, name).tobytes()] for name in array_names
        }
        return pa.table(
            {
                "receiver": bucket["receiver"][:1],
                "size": [bucket["size"].to_numpy().sum()],
                **arrays,
            }
        )

    ngrams = tree.counts.selectExpr("key", "count", "0 AS kinds").union(
        tree.nodes.select("context", "total", "kinds")
    )
    payload_schema = ", ".join(f"{name} binary" for name in array_names)
    buckets = route.deliver(
        ngrams.mapInArrow(
            pack_partition, f"{exchange.REQUEST_SCHEMA}, {payload_schema}"
        )
    )
    return buckets.applyInArrow(
        merge_bucket, f"receiver long, size long, {payload_schema}"
    )


def _make_lookup_fn(result_dtype: np.dtype) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a function that looks up each requested key in a model bucket, returning zeros for missing keys."""

    def look_up(requests: pa.Table, model_bucket: pa.Table) -> pa.Table:
        model_keys, requested_keys = (
            exchange.unpack(table, "keys") for table in (model_bucket, requests)
        )
        codes, unique_keys = pd.factorize(np.concatenate([model_keys, requested_keys]))
        results = np.zeros(len(unique_keys), result_dtype)
        for name in result_dtype.names:
            np.maximum.at(
                results[name],
                codes[: len(model_keys)],
                exchange.unpack(model_bucket, name).astype(result_dtype[name]),
            )
        return exchange.build_responses(
            requests, results.take(codes[len(model_keys) :])
        )

    return look_up


def _expand_lookup_results(
    keys: Sequence[np.ndarray], answers: np.ndarray
) -> list[np.ndarray]:
    """Map the results for the deduplicated keys, given in request order, back to every key of each symbol batch."""
    all_keys = np.concatenate(keys)
    order = approx_argsort(all_keys)
    results = np.empty(len(all_keys), answers.dtype)
    results[order] = answers.take(np.cumsum(run_start_mask(all_keys.take(order))) - 1)
    return np.split(results, np.cumsum([len(batch_keys) for batch_keys in keys])[:-1])


def _sum_log_probabilities(
    symbols: _SymbolBatch,
    levels: list[_ContextLevel],
    answers: np.ndarray,
    root_mass: int,
) -> pa.Table:
    """Compute per-text token counts and log probabilities from the lookup results for `_SymbolBatch.descend` keys."""
    sizes = [
        size for level in levels for size in (len(level.places), level.is_counted.sum())
    ]
    unigram_stats, *level_stats = np.split(
        answers, np.cumsum([len(symbols.values), *sizes[1:]])
    )
    level_stats = [unigram_stats[levels[0].places - 1], *level_stats] if levels else []
    base_probs = (unigram_stats["count"] + 1.0) / root_mass
    probs = base_probs.copy()
    for level, (context_stats, transition_stats) in zip(
        levels, batched(level_stats, 2)
    ):
        counts = np.zeros(len(level.places), np.int64)
        is_node = context_stats["kinds"] > 0
        counts[level.is_counted] = transition_stats["count"]
        positions = level.places[is_node]
        backoff_mass = context_stats["kinds"][is_node] * probs[positions]
        probs[positions] = (
            np.maximum(counts[is_node] - 1, 0) + backoff_mass
        ) / context_stats["count"][is_node]
    per_symbol = {
        "n_known": unigram_stats["count"] > 0,
        "base_score": np.log10(base_probs),
        "score": np.log10(probs),
    }
    sums = {
        name: segment_sums(values, symbols.offsets)
        for name, values in per_symbol.items()
    }
    return pa.table({"n_tokens": np.diff(symbols.offsets), **sums})
