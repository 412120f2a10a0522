"""Request/response shuffle for corpus-wide key lookups, such as n-gram frequencies.

One row per token would cost far more than the text itself, and hot keys would skew tasks. Instead, documents are
hash-partitioned into blocks. Each block deduplicates its keys and packs them into arrays, with one request row per
receiver. Each bucket responds in request order, and Spark groups the responses with the texts of the requesting
block. As the corpus grows, blocks, buckets and tasks increase in number rather than in size.

If every block wrote to every bucket, the row count would grow quadratically until each row held a single key, so
each sender's fan-out is bounded. With more buckets than that, keys are routed through relays. Each relay has the
same bound on its fan-in, merges duplicate keys, and forwards them by the next digit of their bucket ID.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from quillgauge.llm.arrays import (
    distinct,
    lengths_to_offsets,
    run_start_mask,
    mix_hash64,
)
from quillgauge.llm.frames import repartition_and_group, utf8

BLOCK_BYTES = 4 * 2**20
MAX_RECEIVERS = 2048

REQUEST_SCHEMA = "sender long, receiver long, size long, buckets binary"
RESPONSE_SCHEMA = "sender long, receiver long, size long, answers binary"

_GROUPS_PER_TASK = 6
_ROUTING_COLUMNS = ("sender", "receiver", "size")


@dataclass(frozen=True)
class Route:
    """Routing topology from blocks to buckets. Blocks, buckets and each hop's relays all have IDs below `n_nodes`.

    A packed array named `counts` is summed when duplicate keys are merged. The other arrays form the composite key.
    """

    n_nodes: int
    max_receivers: int = MAX_RECEIVERS

    @property
    def n_hops(self) -> int:
        return next(
            hops for hops in count(1) if self.max_receivers**hops >= self.n_nodes
        )

    @property
    def n_receivers(self) -> int:
        hops = self.n_hops
        return next(
            fanout
            for fanout in count(int(self.n_nodes ** (1 / hops)))
            if fanout**hops >= self.n_nodes
        )

    def pack(
        self, sender: int, buckets: np.ndarray, hop: int = 1, **columns: np.ndarray
    ) -> pa.Table:
        """Build one row per receiver: `REQUEST_SCHEMA` plus its slice of each array. `buckets` must be sorted."""
        fanout = self.n_receivers
        stride = fanout ** (self.n_hops - hop)
        # Each hop replaces one more digit of the block ID with a digit of the bucket ID (in base `fanout`).
        receivers = (
            buckets
            if stride == 1
            else buckets // stride * stride + sender % (stride * fanout) // fanout
        )
        starts = np.flatnonzero(run_start_mask(receivers))
        sizes = np.diff(starts, append=len(receivers))
        packed_buckets = (
            pa.nulls(len(sizes), pa.binary())
            if stride == 1
            else _as_binary(buckets.astype(np.uint32), sizes)
        )
        header = {
            "sender": np.full(len(starts), sender),
            "receiver": receivers[starts],
            "size": sizes,
        }
        payload = {name: _as_binary(values, sizes) for name, values in columns.items()}
        return pa.table(header | {"buckets": packed_buckets} | payload)

    def deliver(self, packed_df: DataFrame) -> GroupedData:
        """Route packed rows that need no response and group them by destination bucket."""
        return self.by(self._hops(packed_df)[-1], "receiver")

    def ask(
        self, requests_df: DataFrame, handler: Callable[[GroupedData], DataFrame]
    ) -> GroupedData:
        """Apply `handler` to each bucket's requests and group its `RESPONSE_SCHEMA` rows by requesting block."""
        *relay_dfs, delivered_df = self._hops(requests_df)
        responses_df = handler(self.by(delivered_df, "receiver"))
        for relay_df in reversed(relay_dfs):
            # Both sides of the cogroup share a lineage. Alias the columns to avoid ambiguous references.
            aliased_df = relay_df.select(
                *(col(name).alias(name) for name in relay_df.columns)
            )
            responses_df = (
                self.by(aliased_df, "receiver")
                .cogroup(self.by(responses_df, "sender"))
                .applyInArrow(_relay_responses, RESPONSE_SCHEMA)
            )
        return self.by(responses_df, "sender")

    def by(self, df: DataFrame, node_col: str) -> GroupedData:
        """Repartition and group by a block, relay or bucket ID column, with a few groups per task."""
        parallelism = min(self.n_nodes, df.sparkSession.sparkContext.defaultParallelism)
        return repartition_and_group(
            df, max(self.n_nodes // _GROUPS_PER_TASK, parallelism), node_col
        )

    def _hops(self, packed_df: DataFrame) -> list[DataFrame]:
        """Return the DataFrame shuffled at each hop."""

        def make_relay(hop: int) -> Callable[[pa.Table], pa.Table]:
            return lambda heard: self.pack(
                heard["receiver"][0].as_py(), hop=hop, **_merge_requests(heard)[0]
            )

        hop_dfs = [packed_df]
        for hop in range(2, self.n_hops + 1):
            hop_dfs.append(
                self.by(hop_dfs[-1], "receiver").applyInArrow(
                    make_relay(hop), packed_df.schema
                )
            )
        return hop_dfs


def assign_blocks(documents: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Assign each (`doc_id`, `text`) row to a `block` of about `block_bytes`. Return the rows and the block count.

    Hashing both columns spreads duplicate texts across blocks and is deterministic across task retries.
    """
    texts_df = documents.select(col("doc_id").cast("long"), utf8().alias("text"))
    row_bytes = octet_length("text").cast("long") + 256
    n_blocks = (texts_df.agg(F.sum(row_bytes)).first()[0] or 0) // block_bytes + 1
    return (
        texts_df.select(
            pmod(xxhash64("doc_id", "text"), lit(n_blocks)).alias("block"), "*"
        ),
        n_blocks,
    )


def hash_to_bucket(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition unsigned 64-bit hashes into buckets, so sorted hashes yield sorted bucket IDs."""
    return (((keys >> 33) * np.uint64(n_buckets)) >> 31).view(np.int64)


def unpack(table: pa.Table, column: str) -> np.ndarray:
    """Concatenate a column's packed arrays as unsigned integers of their original width."""
    packed = table[column].cast(pa.large_binary()).combine_chunks()
    if not len(packed):
        return np.empty(0, np.uint64)
    _, offsets, data = packed.buffers()
    start, end = np.frombuffer(offsets, np.int64, len(packed) + 1, 8 * packed.offset)[
        [0, -1]
    ]
    itemsize = (end - start) // table["size"].to_numpy().sum()
    return np.frombuffer(
        data[start:end], f"u{itemsize}" if itemsize <= 8 else f"V{itemsize}"
    )


def build_responses(requests: pa.Table, values: np.ndarray) -> pa.Table:
    """Pack one value per requested key into `RESPONSE_SCHEMA` rows addressed to the original senders."""
    return requests.select(_ROUTING_COLUMNS).append_column(
        "answers", _as_binary(values, requests["size"].to_numpy())
    )


def unpack_responses(replies: pa.Table) -> np.ndarray:
    """Return a sender's response values in the order in which it packed the keys."""
    return unpack(replies.sort_by("receiver"), "answers")


def _merge_requests(heard: pa.Table) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return a relay's deduplicated keys, ordered independently of row order, and each input key's output index."""
    arrays = {
        name: unpack(heard, name)
        for name in heard.column_names
        if name not in _ROUTING_COLUMNS
    }
    counts = arrays.pop("counts", None)
    hashes = np.zeros(len(arrays["buckets"]), np.uint64)
    for values in arrays.values():
        hashes = mix_hash64(hashes) + values
    codes, unique_indices = distinct(hashes)
    order = np.lexsort((hashes[unique_indices], arrays["buckets"][unique_indices]))
    merged = {name: values[unique_indices[order]] for name, values in arrays.items()}
    if counts is not None:
        merged["counts"] = np.bincount(codes, counts).astype(np.uint64)[order]
    return (
        merged | {"buckets": merged["buckets"].astype(np.int64)},
        np.argsort(order)[codes],
    )


def _relay_responses(heard: pa.Table, replies: pa.Table) -> pa.Table:
    return build_responses(heard, unpack_responses(replies)[_merge_requests(heard)[1]])


def _as_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(sizes) * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )
