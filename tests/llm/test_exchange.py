"""Test routing of packed keys from blocks to buckets and back. All keys are randomly generated."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quillgauge.llm import exchange
from quillgauge.llm.arrays import mix_hash64
from quillgauge.llm.exchange import Route
from tests.helpers import to_tuples

BLOCKS_OF_100_TB = 100 * 10**12 // exchange.BLOCK_BYTES


def test_rows_stay_densely_packed_on_every_hop_at_100_tb():
    route = Route(BLOCKS_OF_100_TB)
    rng = np.random.default_rng(0)
    sender, low, high = 12_345_678, 0, route.n_nodes
    for hop in range(1, route.n_hops + 1):
        buckets = np.sort(rng.integers(low, high, 600_000))
        rows = route.pack(sender, buckets, hop, keys=buckets.astype(np.uint32))
        assert (
            len(rows) <= route.n_receivers <= exchange.MAX_RECEIVERS
            and len(buckets) / len(rows) >= 1000
        )
        sender = rows["receiver"][7].as_py()
        span = route.n_receivers ** (route.n_hops - hop)
        low = sender // span * span
        high = sender // span * span + span
        assert set(exchange.unpack(rows[7:8], "keys").tolist()) <= set(range(low, high))
    assert (route.n_hops, span) == (3, 1)


def test_partition_count_scales_with_block_count(spark, capsys):
    for n_blocks in (6000, 600_000):
        Route(n_blocks).by(spark.range(1), "id").count().explain()
        assert f", {n_blocks // 6}), REPARTITION_BY_NUM" in capsys.readouterr().out


@pytest.mark.parametrize(
    "max_receivers", [3, 5, 20], ids=["three hops", "two hops", "one hop"]
)
def test_blocks_receive_key_totals_and_hot_key_fan_in_is_bounded(spark, max_receivers):
    route = Route(20, max_receivers)
    keys_by_block = [
        np.unique(mix_hash64(np.random.default_rng(n).zipf(1.5, 40 * (n % 7))))
        for n in range(20)
    ]

    def build_requests(block: pa.Table) -> pa.Table:
        block_id = block["id"][0].as_py()
        keys = keys_by_block[block_id]
        return route.pack(
            block_id,
            exchange.hash_to_bucket(keys, 20),
            keys=keys,
            counts=np.full(len(keys), 200, np.uint8),
        )

    def sum_by_key(bucket: pa.Table) -> pa.Table:
        _, key_indices, n_received = np.unique(
            exchange.unpack(bucket, "keys"), return_inverse=True, return_counts=True
        )
        if n_received.max() > max_receivers:
            raise ValueError("A key wasn't merged on its way")
        return exchange.build_responses(
            bucket,
            np.bincount(key_indices, exchange.unpack(bucket, "counts")).astype(
                np.uint16
            )[key_indices],
        )

    def unpack_totals(responses: pa.Table) -> pa.Table:
        return pa.table(
            {
                "block": responses["sender"][:1],
                "totals": [exchange.unpack_responses(responses).tolist()],
            }
        )

    requests = route.by(spark.range(20), "id").applyInArrow(
        build_requests, f"{exchange.REQUEST_SCHEMA}, keys binary, counts binary"
    )
    responses = route.ask(
        requests,
        lambda buckets: buckets.applyInArrow(sum_by_key, exchange.RESPONSE_SCHEMA),
    )
    n_blocks_by_key = Counter(np.concatenate(keys_by_block).tolist())
    expected = [
        (n, [200 * n_blocks_by_key[key] for key in keys.tolist()])
        for n, keys in enumerate(keys_by_block)
        if len(keys)
    ]
    assert (
        sorted(
            to_tuples(
                responses.applyInArrow(unpack_totals, "block long, totals array<long>")
            )
        )
        == expected
    )
