"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from quillgauge.operators.relational import skew_join
from quillgauge.sources.storage import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `component` column to `nodes` holding the representative `node` of each connected component.

    Edges are undirected, with endpoints `a` and `b`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In every iteration, each node merges into the
    first node of its neighbourhood under a new hash ordering. This removes a constant fraction of the nodes
    regardless of path length, and the edges of a high-degree node are only ever aggregated, never collected.
    """
    mappings: list[DataFrame] = []
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        mapping = materialize(_choose_merge_targets(edges, seed=len(mappings)))
        edges = materialize(
            _normalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
            )
        )
        mappings.append(mapping)
    # Compose the mappings backwards from the last and smallest, so each table is joined once.
    while len(mappings) > 1:
        last_mapping = mappings.pop()
        mappings[-1] = _relabel_nodes(mappings[-1], "merged", last_mapping)
    labelled_nodes = nodes.withColumn("component", col("node"))
    return (
        _relabel_nodes(labelled_nodes, "component", mappings[0])
        if mappings
        else labelled_nodes
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    non_loop_edges = edges.where(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` that has an edge to its merge target, `merged`, which may be the node itself."""
    min_endpoint = least(
        *(
            struct(xxhash64(lit(seed), end).alias("order"), col(end).alias("node"))
            for end in "ab"
        )
    )
    endpoints = edges.select(
        min_endpoint.alias("first"), explode(array("a", "b")).alias("node")
    )
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("merged"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its merge target, leaving unmapped nodes unchanged."""
    lookup = mapping.select(col("node").alias(column), col("merged").alias("_new"))
    return (
        skew_join(df, lookup, column, "left")
        .withColumn(column, coalesce("_new", column))
        .drop("_new")
    )
