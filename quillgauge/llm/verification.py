"""Verify candidate duplicates by exact Jaccard similarity and group the resulting links into connected components.

The input has the `KEYED` schema. Two documents are candidates if they share a blocking key, but candidate pairs are
never materialized. Documents are first deduplicated by shingle set. For each key, every document is then connected
to the smallest `doc_id` with that key, forming a star graph, and connected stars form a candidate cluster. Each
cluster is partitioned into cells of bounded size. One task processes a tile (one cell or a pair of cells), computing
exact intersection sizes by matrix multiplication. A document is compared only with cells that contain members of its
own stars, so the cost of a long, chain-shaped cluster is limited by its few candidate pairs.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from quillgauge.llm.arrays import distinct
from quillgauge.llm.components import local_components, connected_components
from quillgauge.llm.frames import stored
from quillgauge.llm.words import SHINGLE_WORDS, ShingleSets, build_shingle_sets
from quillgauge.operators.relational import skew_join

# `digest` identifies the shingle set. Documents with equal sets have equal keys; without keys, `text` isn't needed.
KEYED = "doc_id long, n_shingles long, digest binary, keys array<long>, text binary"

# Fixed overhead added to each document's shingle count, so the cell load also bounds the documents per cell.
_DOCUMENT_LOAD = 1024
_MATRIX_COLUMNS = 4096
_SALTS = 128
# A group of connected documents shares a cell with others only if this many groups of its size fit in one cell.
_GROUPS_PER_CELL = 8
_TILE = ["low_cell", "high_cell"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are linked if the Jaccard index of their sets of `width`-word shingles is at least `threshold`.

    `cell_load` limits the shingles per cell, and therefore the memory per task. It does not affect results.
    """

    threshold: float = 0.75
    width: int = SHINGLE_WORDS
    cell_load: int = 2**19

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle needs a word"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()


def cluster_duplicates(keyed_docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest id in its connected component) for every row.

    Comparisons that cannot change a component are skipped. In a multi-cell cluster, each member is first compared
    with its anchor, which connects a group of near-duplicates of any size in linear time. After that, only candidates
    from different groups need to be compared.
    """

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        left, right, _ = _find_tile_links(tile, config)
        ids = tile["doc_id"].to_numpy()
        roots = ids[local_components(len(tile), left, right)]
        return pa.table({"a": ids, "b": roots}).filter(ids != roots)

    def find_spanning_links(visits: DataFrame) -> DataFrame:
        return _by_tile(visits).applyInArrow(build_spanning_forest, "a long, b long")

    members, stars = _build_candidate_clusters(
        _deduplicate_shingle_sets(keyed_docs), config
    )
    single_cell = members.where("n_cells = 1").withColumns(
        dict.fromkeys(["cell", "other"], col("cluster"))
    )
    links = find_spanning_links(single_cell).union(_link_exact_duplicates(keyed_docs))

    multi_cell = members.where("n_cells > 1")
    if not multi_cell.isEmpty():
        groups = connected_components(
            find_spanning_links(
                _with_texts(_assign_anchor_cells(multi_cell, stars, config), multi_cell)
            )
        )
        grouped = multi_cell.join(groups.toDF("doc_id", "group"), "doc_id", "left")
        grouped = grouped.withColumn("group", coalesce("group", "doc_id"))
        visits = _with_texts(
            _assign_cross_group_cells(grouped, stars, config), multi_cell
        )
        links = links.union(groups).union(find_spanning_links(visits))

    return _with_components(keyed_docs.select("doc_id", "n_shingles"), links)


def cluster_duplicates_with_link_counts(
    keyed_docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the output of `cluster_duplicates` with an additional `n_links` column.

    Each tile emits one row per linked member, containing its partial link count and one spanning forest edge.
    """

    def count_links(tile: pa.Table) -> pa.Table:
        left, right, _ = _find_tile_links(tile, config)
        ids = tile["doc_id"].to_numpy()
        n_rows = tile["n_rows"].to_numpy()
        n_links = np.bincount(
            np.append(left, right), n_rows[np.append(right, left)], len(tile)
        ).astype(np.int64)
        roots = ids[local_components(len(tile), left, right)]
        return pa.table(
            {"a": ids, "b": roots, "digest": tile["digest"], "n_links": n_links}
        ).filter(n_links > 0)

    members, stars = _build_candidate_clusters(
        _deduplicate_shingle_sets(keyed_docs), config, "digest", "n_rows"
    )
    visits = _assign_cross_group_cells(
        members.withColumn("group", col("doc_id")), stars, config
    )
    tiles = _by_tile(_with_texts(visits, members, "digest", "n_rows"))
    tile_links = stored(
        tiles.applyInArrow(count_links, "a long, b long, digest binary, n_links long")
    )
    partial_counts = tile_links.select("digest", "n_links").union(
        _filter_candidates(keyed_docs).select("digest", lit(1))
    )
    totals = partial_counts.groupBy("digest").agg(
        (F.sum("n_links") - 1).alias("n_links")
    )
    doc_counts = skew_join(
        keyed_docs.select("doc_id", "n_shingles", "digest"), totals, "digest", "left"
    )
    n_links = coalesce(when(col("doc_id").isNotNull(), col("n_links")), lit(0)).alias(
        "n_links"
    )
    labelled = _with_components(
        doc_counts,
        tile_links.select("a", "b").union(_link_exact_duplicates(keyed_docs)),
    )
    return labelled.select("doc_id", "n_shingles", "component_id", n_links)


def pairs(keyed_docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return all linked pairs as `doc_id`, a smaller `other_id`, and their `jaccard` index.

    Documents with the same shingle set are represented by the smallest id. The others link only to it, with index 1.0.
    """

    def list_links(tile: pa.Table) -> pa.Table:
        left, right, jaccard = _find_tile_links(tile, config)
        ids = tile["doc_id"].to_numpy()
        return pa.table({"a": ids[left], "b": ids[right], "jaccard": jaccard})

    members, stars = _build_candidate_clusters(
        _deduplicate_shingle_sets(keyed_docs), config
    )
    visits = _assign_cross_group_cells(
        members.withColumn("group", col("doc_id")), stars, config
    )
    tile_links = _by_tile(_with_texts(visits, members)).applyInArrow(
        list_links, "a long, b long, jaccard double"
    )
    links = tile_links.union(
        _link_exact_duplicates(keyed_docs).withColumn("jaccard", lit(1.0))
    ).where("a != b")
    return links.select(
        greatest("a", "b").alias("doc_id"), least("a", "b").alias("other_id"), "jaccard"
    )


def _with_components(rows: DataFrame, links: DataFrame) -> DataFrame:
    components = connected_components(links.where("a != b")).withColumnRenamed(
        "node", "doc_id"
    )
    labelled = rows.join(components, "doc_id", "left")
    return labelled.select(
        *rows.columns, coalesce("component", "doc_id").alias("component_id")
    )


def _filter_candidates(keyed_docs: DataFrame) -> DataFrame:
    return keyed_docs.where(col("doc_id").isNotNull() & col("text").isNotNull())


def _link_exact_duplicates(keyed_docs: DataFrame) -> DataFrame:
    """Link each candidate `a` to `b`, the smallest id with the same shingle set. Salting mitigates skew."""
    salt = pmod(xxhash64("doc_id"), lit(_SALTS)).alias("salt")
    candidates = _filter_candidates(keyed_docs).select(
        "digest", salt, col("doc_id").alias("a")
    )
    min_ids = candidates.groupBy("digest", "salt").agg(F.min("a").alias("b"))
    min_ids = min_ids.withColumn("b", F.min("b").over(Window.partitionBy("digest")))
    return skew_join(candidates, min_ids, ["digest", "salt"]).select("a", "b")


def _deduplicate_shingle_sets(keyed_docs: DataFrame) -> DataFrame:
    shared_cols = (
        any_value(name).alias(name) for name in ("n_shingles", "keys", "text")
    )
    return (
        _filter_candidates(keyed_docs)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), expr("count(*) n_rows"), *shared_cols)
    )


def _build_candidate_clusters(
    docs: DataFrame, config: SimilarityConfig, *extra_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Return the documents that share a blocking key with another, and their star graph edges.

    Each member has a `load`, a `reach` (the summed document counts of its shared keys), a `cluster` and that cluster's
    `n_cells`. A star consists of all `doc_id`s with the same centre `first`, so every candidate pair shares a star.
    """
    doc_keys = docs.select("doc_id", explode("keys").alias("key"))
    shared_keys = (
        doc_keys.groupBy("key")
        .agg(F.min("doc_id").alias("first"), count("*").alias("n"))
        .where("n > 1")
    )
    stars = stored(
        skew_join(doc_keys, shared_keys, "key")
        .groupBy("doc_id", "first")
        .agg(F.sum("n").alias("reach"))
    )
    clusters = connected_components(stars.toDF("a", "b", "reach")).toDF(
        "doc_id", "cluster"
    )
    doc_reach = stars.groupBy("doc_id").agg(F.sum("reach").alias("reach"))
    docs_with_load = docs.select(
        "doc_id",
        "text",
        *extra_cols,
        (col("n_shingles") + _DOCUMENT_LOAD).alias("load"),
    )
    members = stored(docs_with_load.join(clusters, "doc_id").join(doc_reach, "doc_id"))
    cell_counts = members.groupBy("cluster").agg(_cell_count(config))
    return stored(skew_join(members, cell_counts, "cluster")), stars.drop("reach")


def _assign_anchor_cells(
    members: DataFrame, stars: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign each member to a `cell` with its anchor: the document with the highest `reach` in any of its stars."""
    edges = stars.join(
        members.groupBy("doc_id", "reach").agg(F.sum("load").alias("load")), "doc_id"
    )
    star_anchors = edges.groupBy("first").agg(
        F.max(struct("reach", "doc_id")).alias("leader")
    )
    anchor = F.max("leader")["doc_id"].alias("anchor")
    doc_anchors = stored(
        skew_join(edges, star_anchors, "first").groupBy("doc_id", "load").agg(anchor)
    )
    cell_counts = doc_anchors.groupBy("anchor").agg(_cell_count(config))
    anchor_cells = cell_counts.selectExpr(
        "anchor AS doc_id", "anchor", "explode(sequence(0, n_cells - 1)) AS number"
    )
    member_cells = skew_join(doc_anchors, cell_counts, "anchor").select(
        "doc_id", "anchor", _cell_index("doc_id")
    )
    cell = xxhash64("anchor", "number")
    return anchor_cells.union(member_cells).select(
        "doc_id", cell.alias("cell"), cell.alias("other")
    )


def _assign_cross_group_cells(
    members: DataFrame, stars: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign each member to a `cell` and pair it with every `other` cell that overlaps one of its stars.

    A `group` is already known to be connected. A large group gets its own pool of cells, which are never compared
    with each other. The small groups of a cluster share a pool, with each group kept in a single cell.
    """
    is_large = (count("*") > 1) & (F.sum("load") * _GROUPS_PER_CELL > config.cell_load)
    pool_id = when(is_large, col("group")).otherwise(col("cluster"))
    pool = struct(is_large.alias("is_group"), pool_id.alias("owner")).alias("pool")
    groups = members.groupBy("cluster", "group").agg(pool, F.sum("load").alias("load"))
    group_pools = skew_join(
        groups, groups.groupBy("pool").agg(_cell_count(config)), "pool"
    )
    cell_index = when(col("pool.is_group"), _cell_index("doc_id")).otherwise(
        _cell_index("group")
    )
    doc_pools = skew_join(members.select("doc_id", "group"), group_pools, "group")
    edges = stars.join(
        stored(
            doc_pools.select(
                "doc_id", "pool", xxhash64("pool", cell_index).alias("cell")
            )
        ),
        "doc_id",
    )

    star_cells = edges.select("first", "pool", "cell").distinct()
    candidate_cells = skew_join(
        star_cells.toDF("first", "other_pool", "other"),
        star_cells.drop("cell").distinct(),
        "first",
    )
    cells_to_compare = candidate_cells.where("pool != other_pool OR NOT pool.is_group")
    return skew_join(edges, cells_to_compare, ["first", "pool"]).select(
        "doc_id", "cell", "other"
    )


def _with_texts(visits: DataFrame, members: DataFrame, *extra_cols: str) -> DataFrame:
    # Materialize the cell assignments, or Spark overestimates their size and prefers to broadcast the texts.
    return members.select("doc_id", "text", *extra_cols).join(
        stored(visits.distinct()), "doc_id"
    )


def _by_tile(visits: DataFrame) -> GroupedData:
    """Group documents by tile, the unordered pair of `cell` and `other`."""
    tile_cols = (
        least("cell", "other").alias("low_cell"),
        greatest("cell", "other").alias("high_cell"),
    )
    return visits.select(*tile_cols, "*").drop("other").groupBy(*_TILE)


def _cell_count(config: SimilarityConfig) -> Column:
    return ceil(F.sum("load") / config.cell_load).alias("n_cells")


def _cell_index(key: str) -> Column:
    return pmod(xxhash64(key), col("n_cells"))


def _find_tile_links(
    tile: pa.Table, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and Jaccard index of each link between a tile's two cells, or within its single cell."""
    shingle_sets = build_shingle_sets(tile["text"].to_pylist(), config.width)
    in_low, in_high = (
        tile["cell"].to_numpy() == tile[side][0].as_py() for side in _TILE
    )
    low = np.flatnonzero(in_low)
    high = np.flatnonzero(in_high)
    overlap = _count_shared_shingles(shingle_sets, in_low, in_high)
    union = shingle_sets.sizes[low, None] + shingle_sets.sizes[high] - overlap
    numerator, denominator = config.ratio
    is_link = overlap * denominator >= union * numerator
    left, right = np.nonzero(
        np.triu(is_link, 1) if np.array_equal(low, high) else is_link
    )
    return low[left], high[right], overlap[left, right] / union[left, right]


def _count_shared_shingles(
    shingle_sets: ShingleSets, in_low: np.ndarray, in_high: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each set in the low cell with each other set in the high cell."""
    row_indices = np.repeat(np.arange(len(in_low), dtype=np.int32), shingle_sets.sizes)
    shingle_ids, representatives = distinct(shingle_sets.hashes)
    is_shared = np.bincount(shingle_ids) > 1
    for in_cell in (in_low, in_high):
        is_shared &= (
            np.bincount(
                shingle_ids[in_cell[row_indices]], minlength=len(representatives)
            )
            > 0
        )
    shared_mask = is_shared[shingle_ids]
    row_indices = row_indices[shared_mask]
    col_indices = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
    overlap = np.zeros((in_low.sum(), in_high.sum()), np.int64)
    n_columns = is_shared.sum()
    for block_start in range(0, n_columns, _MATRIX_COLUMNS):
        in_block = (col_indices >= block_start) & (
            col_indices < block_start + _MATRIX_COLUMNS
        )
        incidence = np.zeros(
            (len(in_low), min(n_columns - block_start, _MATRIX_COLUMNS)), np.float32
        )
        incidence[row_indices[in_block], col_indices[in_block] - block_start] = 1
        overlap += (incidence[in_low] @ incidence[in_high].T).astype(np.int64)
    return overlap
