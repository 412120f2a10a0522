"""Connected components over integer node ids, using iterative partition-local graph contraction."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by

from quillgauge.llm.arrays import distinct, mix_hash64
from quillgauge.llm.frames import stored
from quillgauge.operators.relational import skew_join

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` in the (`a`, `b`) edge list with its `component`: the smallest node id connected to it.

    In each iteration, every task finds the components of its partition and labels each with its lowest-ranked node
    under a newly seeded hash. A node takes the lowest-ranked label from any task, and the edges between different
    labels form the next iteration's graph. This removes a constant fraction of the nodes even from a path graph, and
    avoids skew because the edges of a high-degree node are never gathered in one task.
    """
    label_mappings: list[DataFrame] = []
    edges = stored(edges.select("a", "b").distinct())
    while True:
        n_tasks = edges.count() // links_per_task + 1
        # A single task sees all remaining edges, so it needs no randomized order to make progress.
        contract = partial(
            _contract, seed=len(label_mappings) + 1 if n_tasks > 1 else None
        )
        local_labels = stored(
            edges.repartition(n_tasks).mapInArrow(
                contract, "node long, component long, rank long"
            )
        )
        if n_tasks == 1:
            break
        label_mappings.append(
            stored(
                local_labels.groupBy("node").agg(
                    min_by("component", "rank").alias("component")
                )
            )
        )
        star_edges = local_labels.select(
            col("node").alias("a"), col("component").alias("b")
        )
        edges = stored(
            _relabel_nodes(
                _relabel_nodes(star_edges, "a", label_mappings[-1]),
                "b",
                label_mappings[-1],
            )
            .where("a != b")
            .distinct()
        )
    labels = local_labels.drop("rank")
    if not label_mappings:
        return labels
    for mapping in reversed(label_mappings):
        labels = stored(_relabel_nodes(mapping, "component", labels))
    min_labels = (
        labels.groupBy("component").agg(F.min("node")).toDF("node", "component")
    )
    return _relabel_nodes(labels, "component", min_labels).select("node", "component")


def local_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's component, for nodes numbered from 0."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract(
    batches: Iterator[pa.RecordBatch], seed: int | None
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.column_stack([batch["a"], batch["b"]]).ravel() for batch in batches
    ]
    if not edge_arrays:
        return
    endpoints = np.concatenate(edge_arrays)
    codes, unique_indices = distinct(endpoints)
    nodes = endpoints[unique_indices]
    ranks = (
        nodes if seed is None else mix_hash64(mix_hash64(nodes) + seed).view(np.int64)
    )
    order = np.argsort(ranks)
    local_ids = np.argsort(order)[codes]
    roots = order[local_components(len(nodes), local_ids[::2], local_ids[1::2])]
    yield pa.record_batch(
        {"node": nodes[order], "component": nodes[roots], "rank": ranks[roots]}
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in `column` with their component labels, leaving unmatched nodes unchanged."""
    lookup_df = labels.select(
        col("node").alias(column), col("component").alias("new_name")
    )
    joined_df = skew_join(df, lookup_df, column, "left")
    return joined_df.withColumn(column, coalesce("new_name", column)).drop("new_name")
