"""Tests for row numbers, ranks and ordered limits across multiple partitions."""

import random

import pandas as pd
import pytest
from pyspark.sql.functions import col

from quillgauge.operators import ranking
from tests.helpers import assert_same_rows, create_df, to_tuples

IDS = [
    -(2**63),
    2**63 - 1,
    *range(5000),
    *random.Random(0).sample(range(10**4, 2**62), 500),
]


@pytest.fixture(autouse=True)
def keep_partitions_apart(configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 7,
        }
    )


@pytest.fixture
def rows(spark):
    return create_df(spark, "row_id bigint", IDS).repartition(3)


def test_row_numbers_are_consecutive_in_code_point_order(spark):
    names = [
        f"{prefix}{n}" for prefix in ["a", "Z", "É", "\uffee", "📚"] for n in range(200)
    ]
    assert_same_rows(
        ranking.with_row_number(create_df(spark, "name string", names), "name"),
        enumerate(sorted(names), 1),
    )


def test_ties_get_mean_rank(spark):
    values = pd.Series([*random.Random(0).choices(range(300), k=1000), *[7] * 500])
    ranks_df = ranking.compute_mean_ranks(
        create_df(spark, "value bigint", values.tolist()), "value"
    )
    assert dict(to_tuples(ranks_df)) == dict(zip(values, values.rank()))


def test_nth_smallest_handles_dense_sparse_and_extreme_ids(rows):
    ranks = [1, 2, 4097, 5002, len(IDS) - 1, len(IDS)]
    expected = {0: None, 10**9: max(IDS)} | {n: sorted(IDS)[n - 1] for n in ranks}
    assert ranking.nth_smallest(rows, "row_id", expected) == expected


@pytest.mark.parametrize("n", [0, 5100, None])
def test_first_n_returns_lowest_row_ids(rows, n):
    assert_same_rows(ranking.first_n(rows, n), zip(sorted(IDS)[:n]))


@pytest.mark.parametrize("n_ranges", [1, 4])
def test_range_splits_are_ordered_and_cover_each_row_once(rows, n_ranges):
    splits = [
        sorted(to_tuples(split_df))
        for split_df in ranking.split_by_range(rows, col("row_id"), n_ranges).values()
    ]
    assert len(splits) == n_ranges
    assert [row_id for split in splits for (row_id,) in split] == sorted(IDS)
