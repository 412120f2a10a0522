"""The exact Jaccard self-join on word shingles, by PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Similar sets have similar sizes and differ in few shingles. For each band of sizes, the shingle domain is hashed
into groups, and each group into parts. A signature is a set's projection on a subset of a group's parts, and all
subsets of one size are enumerated. There are so many groups that the differences of a similar pair cannot spoil
all signatures: the pair shares one.

Boilerplate makes dissimilar sets share signatures too. So signatures are counted over the whole corpus, and a set
keeps only its rarest, up to the point where they couldn't all be spoiled. The first signature that a similar pair
shares is kept by both. Most sets keep nothing but signatures that no other set has, and drop out at once.

Words are split at ASCII white space, with A-Z lower-cased. In all functions here:

- A null text or one without words has no shingles and no links. A text of any length is compared whole.
- A row with a null `doc_id` has no links, and a null class. Rows that repeat an id are one document, with the
  links of all their texts.
- No rows give no rows. Only `doc_id` and `text` are read, whatever the other columns are called.
"""

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    row_number,
    struct,
    to_json,
)

from quillgauge.functions.basics import named
from quillgauge.llm import exchange, verification
from quillgauge.llm.arrays import (
    segment_positions,
    lists,
    lengths_to_offsets,
    run_start_mask,
    mix_hash64,
    concat_ranges,
    segment_sums,
)
from quillgauge.llm.frames import stored
from quillgauge.llm.verification import SimilarityConfig
from quillgauge.llm.words import ShingleSets, build_shingle_sets
from quillgauge.operators.relational import make_temp_column_name

# Signatures are ordered by 8 * log2 of their count, which is 0 for a unique one. Empty projections aren't counted
# and come last.
_EMPTY = 256


@dataclass(frozen=True)
class PartEnum:
    """How signatures are made and counted. No choice here changes a result, only the work it takes.

    A group has `parts` parts, and a signature leaves `skipped` of them out, so it takes `skipped + 1` differences
    to spoil a whole group. A band has `slack` times the groups it needs, and `spare_groups` more: the surplus is
    what lets a set pass over its common signatures.
    """

    parts: int = 3
    skipped: int = 1
    slack: float = 1.25
    spare_groups: int = 16
    block_bytes: int = exchange.BLOCK_BYTES
    max_receivers: int = exchange.MAX_RECEIVERS

    def __post_init__(self):
        if (
            not 0 <= self.skipped < self.parts
            or self.slack < 1
            or self.spare_groups < 0
        ):
            raise ValueError(
                "A signature needs a part, and a band at least the groups that its differences can spoil"
            )

    def subsets(self) -> list[tuple[int, ...]]:
        return list(combinations(range(self.parts), self.parts - self.skipped))

    def n_groups(self, differences: np.ndarray) -> np.ndarray:
        return (
            np.ceil(self.slack * (differences + 1) / (self.skipped + 1)).astype(
                np.int64
            )
            + self.spare_groups
        )

    def spoiling_costs(self) -> np.ndarray:
        """For each number of signatures of one group, the fewest differences that spoil so many."""
        size = self.parts - self.skipped
        spoiled = [
            comb(self.parts, size) - comb(self.parts - touched, size)
            for touched in range(self.skipped + 2)
        ]
        return np.searchsorted(spoiled, np.arange(spoiled[-1] + 1))


def assign_similarity_clusters(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    scheme: PartEnum = PartEnum(),
) -> DataFrame:
    """For every row: `doc_id`, `n_shingles`, and `component_id`, the smallest id that a chain of links leads to."""
    return verification.cluster_duplicates(
        with_signature_keys(documents, similarity, scheme), similarity
    )


def cluster_with_link_counts(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    scheme: PartEnum = PartEnum(),
) -> DataFrame:
    """`similarity_classes` with `n_links`, the number of other rows that each row is linked with, copies included.

    Links are counted in the tasks that find them, so no table grows with the square of a group of near copies.
    """
    return verification.cluster_duplicates_with_link_counts(
        with_signature_keys(documents, similarity, scheme), similarity
    )


def find_similar_pairs(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    scheme: PartEnum = PartEnum(),
) -> DataFrame:
    """Every link between different shingle sets, as `doc_id`, a smaller `other_id` and `jaccard`.

    The first document with a set stands for it, and each later one has a single link to it, with 1.0. Near copies
    have quadratically many links; `linked_classes` only counts them, and `similarity_classes` does without most.
    """
    return verification.pairs(
        with_signature_keys(documents, similarity, scheme), similarity
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    scheme: PartEnum = PartEnum(),
) -> DataFrame:
    """Keep one row of each class, with all its columns: the one with the smallest id. Rows without an id all stay.

    Of rows that repeat an id, the one whose text sorts first stays, with null last. Their other columns break ties.
    """
    classes = assign_similarity_clusters(documents, similarity, scheme).where(
        "doc_id IS NOT NULL"
    )
    ids = classes.groupBy("doc_id").agg(
        count("*").alias("n_rows"), expr("doc_id = min(component_id) AS is_first")
    )
    # Once stored, these ids have a known size. If they are few, no text is shuffled but that of a repeated id.
    doubtful = stored(ids.where("n_rows > 1 OR NOT is_first"))
    kept = documents.join(doubtful, "doc_id", "left_anti")
    repeated = doubtful.where("is_first")
    if not repeated.isEmpty():
        others = to_json(
            struct(
                *(named(name) for name in documents.columns if name.lower() != "text")
            )
        )
        in_order = row_number().over(
            Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"), others)
        )
        rivals = documents.join(repeated, "doc_id", "left_semi")
        place = make_temp_column_name(documents)
        kept = kept.union(
            rivals.withColumn(place, in_order).where(col(place) == 1).drop(place)
        )
    return kept.select(*map(named, documents.columns))


def with_signature_keys(
    documents: DataFrame, similarity: SimilarityConfig, scheme: PartEnum
) -> DataFrame:
    """Every row with the signatures that it keeps and that some other set has too, as `verification.KEYED`."""
    blocks, n_blocks = exchange.assign_blocks(documents, scheme.block_bytes)
    route = exchange.Route(n_blocks, scheme.max_receivers)

    def signatures_of(block: pa.Table) -> _Signatures:
        return _Signatures(
            build_shingle_sets(block["text"].to_pylist(), similarity.width),
            similarity,
            scheme,
            n_blocks,
        )

    def ask(block: pa.Table) -> pa.Table:
        keys, counts = signatures_of(block).counted()
        sent = {
            "keys": keys.astype(np.uint32),
            "counts": np.minimum(counts, 255).astype(np.uint8),
        }
        return route.pack(block["block"][0].as_py(), keys >> 32, **sent)

    def choose(block: pa.Table, replies: pa.Table) -> pa.Table:
        signatures = signatures_of(block)
        keys = signatures.rarest(exchange.unpack_responses(replies))
        text = pc.if_else(pc.greater(keys.value_lengths(), 0), block["text"], None)
        sets = {
            "n_shingles": signatures.sets.sizes,
            "digest": signatures.sets.digests(),
        }
        return pa.table({"doc_id": block["doc_id"], **sets, "keys": keys, "text": text})

    questions = route.by(blocks, "block").applyInArrow(
        ask, f"{exchange.REQUEST_SCHEMA}, keys binary, counts binary"
    )
    replies = route.ask(
        questions,
        lambda buckets: buckets.applyInArrow(
            _lookup_log_frequencies, exchange.RESPONSE_SCHEMA
        ),
    )
    return stored(
        route.by(blocks, "block")
        .cogroup(replies)
        .applyInArrow(choose, verification.KEYED)
    )


def _lookup_log_frequencies(questions: pa.Table) -> pa.Table:
    codes, _ = pd.factorize(exchange.unpack(questions, "keys"))
    totals = np.bincount(codes, exchange.unpack(questions, "counts"))
    return exchange.build_responses(
        questions, np.minimum(8 * np.log2(totals), _EMPTY - 1).astype(np.uint8)[codes]
    )


class _Signatures:
    """All signatures of some sets, with a row per group and a column per subset of its parts.

    Band b has the sizes of b bits. A pair meets in the band of its smaller set, so a set has an entry in its own
    band and in any lower one that may hold a partner. A key is a bucket and 32 more bits; signatures that share
    a key by chance only add candidates.
    """

    def __init__(
        self,
        sets: ShingleSets,
        similarity: SimilarityConfig,
        scheme: PartEnum,
        n_buckets: int,
    ):
        self.sets = sets
        self.costs = scheme.spoiling_costs()
        numerator, denominator = similarity.ratio
        own_band, lowest_band = (
            np.frexp(n)[1]
            for n in (sets.sizes, -(-sets.sizes * numerator // denominator))
        )
        self.entry_sets, steps = segment_positions(
            np.where(sets.sizes > 0, own_band - lowest_band + 1, 0)
        )
        sizes = sets.sizes[self.entry_sets]
        bands = own_band[self.entry_sets] - steps
        band_top = 2**bands - 1
        largest_partner = np.where(
            steps == 0, sizes * denominator // numerator, band_top
        )
        self.max_differences = (
            (sizes + largest_partner)
            * (denominator - numerator)
            // (denominator + numerator)
        )
        self.n_groups = scheme.n_groups(
            band_top * (denominator - numerator) // numerator
        )

        hashes = sets.hashes[concat_ranges(sets.offsets[self.entry_sets], sizes)]
        first_parts = lengths_to_offsets(self.n_groups * scheme.parts)
        parts = (
            (hashes >> 33).view(np.int64)
            * np.repeat(self.n_groups * scheme.parts, sizes)
        ) >> 31
        part_sums = np.zeros(first_parts[-1], np.uint64)
        np.add.at(part_sums, parts + np.repeat(first_parts[:-1], sizes), hashes)
        by_part = part_sums.reshape(-1, scheme.parts).T
        projections = np.column_stack(
            [sum(by_part[part] for part in subset) for subset in scheme.subsets()]
        )
        self.is_filled = projections != 0

        entries, groups = segment_positions(self.n_groups)
        projections += mix_hash64(groups * 64 + bands[entries])[:, None]
        projections += mix_hash64(mix_hash64(np.arange(projections.shape[1])))
        hashed = mix_hash64(projections)
        self.keys = (exchange.hash_to_bucket(hashed, n_buckets) << 32) | hashed.astype(
            np.uint32
        )

    def counted(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct keys of non-empty projections in ascending order, and how often each occurs."""
        keys = np.sort(self.keys[self.is_filled])
        starts = np.flatnonzero(run_start_mask(keys))
        return keys[starts], np.diff(starts, append=len(keys))

    def rarest(self, commonness: np.ndarray) -> pa.ListArray:
        """For each set, the shared keys that it must keep, given the corpus-wide commonness of the `counted` keys."""
        is_shared = commonness > 0
        found = (
            pd.Index(self.counted()[0][is_shared])
            .get_indexer(self.keys.ravel())
            .reshape(self.keys.shape)
        )
        ranks = np.where(
            self.is_filled,
            np.append(commonness[is_shared], 0).astype(np.int16)[found],
            _EMPTY,
        )

        # Unique signatures are spoiled against every partner; what they cost is no longer there to spoil others.
        n_unique = (ranks == 0).sum(axis=1)
        allowance = self.max_differences - segment_sums(
            self.costs[n_unique], lengths_to_offsets(self.n_groups)
        )
        entries = np.repeat(np.arange(len(allowance)), self.n_groups)
        is_open = allowance[entries] >= 0
        entries = entries[is_open]
        ranks = ranks[is_open]
        keys = self.keys[is_open]

        added_costs = np.diff(self.costs)[np.argsort(np.lexsort((keys, ranks)))]
        rows, columns = np.nonzero(ranks)
        order = np.lexsort((keys[rows, columns], ranks[rows, columns], entries[rows]))
        rows, columns = rows[order], columns[order]
        entries = entries[rows]
        spent = lengths_to_offsets(added_costs[rows, columns])
        spent_before = (
            spent[:-1]
            - spent[np.searchsorted(entries, np.arange(len(allowance)))][entries]
        )
        kept = spent_before <= allowance[entries]
        per_set = np.bincount(
            self.entry_sets[entries[kept]], minlength=len(self.sets.sizes)
        )
        return lists(keys[rows[kept], columns[kept]], lengths_to_offsets(per_set))
