"""Test hard-negative mining against a brute-force reference, on synthetic vectors."""

import random

import pytest
from pyspark.sql.functions import col, expr

from quillgauge.llm.hard_negatives import Mining, mine_hard_negatives
from tests.helpers import create_df, to_tuples
from tests.llm import made_up, plain_mining

SCHEMA = "vec_id long, embedding array<double>, label int"
ANCHOR_FILTER = "vec_id % 5 = 0"
INVALID_ROWS = [
    (None, [1.0, 1.0], 0),
    (1000, None, 0),
    (1005, [1.0, 1.0], None),
    *(
        (1010 + 5 * n, [1.0, x], 1)
        for n, x in enumerate([None, float("nan"), float("inf"), float("-inf")])
    ),
]


def generate_vectors(seed: int, n: int) -> list[tuple]:
    """Generate skewed rows with many tied scores: a third share one vector and about half share one label."""
    rng = random.Random(seed)

    def random_vector() -> list[float]:
        return [rng.randint(-9, 9) / 512 for _ in range(rng.choice([0, 2, 4, 4, 4, 5]))]

    return [
        (
            vec_id,
            random_vector() if vec_id % 3 else [0.01] * 4,
            max(rng.randint(-3, 4), 0),
        )
        for vec_id in range(-20, n)
    ]


def run_mining(spark, rows, **settings) -> list[tuple]:
    df = made_up.with_conflicting_columns(
        create_df(spark, SCHEMA, rows).repartition(3),
        "score",
        "block",
        "windows",
        "anchor_id",
    )
    return sorted(
        to_tuples(mine_hard_negatives(df, expr(ANCHOR_FILTER), Mining(**settings)))
    )


@pytest.mark.parametrize(
    ("tile_values", "settings"),
    [
        (2**21, {}),
        (200, {}),
        (
            600,
            {
                "n_positives": 40,
                "n_negatives": 3,
                "low_percent": 33,
                "high_percent": 95,
            },
        ),
    ],
)
def test_matches_brute_force_for_any_tile_size(spark, tile_values, settings):
    rows = [
        *generate_vectors(tile_values, 160),
        *INVALID_ROWS,
        (500, [0.02, 0.01], 77),
        (505, [1.0], 78),
        (506, [-1.0], 78),
    ]
    expected = plain_mining.hard_negatives(
        rows, lambda vec_id: vec_id % 5 == 0, **settings
    )
    assert run_mining(spark, rows, tile_values=tile_values, **settings) == expected
    assert len(expected) > 300


def test_score_window_includes_negatives_from_lower_buckets(spark):
    positives = [100, 99, 90, 70]
    negatives = [101, 100, 95, 90, 85, 80, 79, 72, 71, 56, 55]
    rows = [(0, [1 / 256], 0), *((10 * x + 1, [x / 256], 0) for x in positives)]
    triplets = run_mining(
        spark, [*rows, *((10 * x + 2, [x / 256], 1) for x in negatives)]
    )
    scores = {
        positive: [row[5] for row in triplets if row[4] == positive]
        for positive in positives
    }
    assert scores == {
        100: [100, 95, 90, 85, 80],
        99: [95, 90, 85, 80],
        90: [90, 85, 80, 79, 72],
        70: [56],
    }


def test_scores_are_exact_beyond_double_precision_and_saturate_at_max_long(spark):
    rows = [
        (vec_id, [2.0**22, (1 + vec_id % 7) / 256], vec_id % 2) for vec_id in range(20)
    ]
    assert run_mining(spark, rows) == plain_mining.hard_negatives(
        rows, lambda vec_id: vec_id % 5 == 0
    )
    assert run_mining(
        spark, [(vec_id, [1e300], vec_id // 2) for vec_id in range(3)]
    ) == [(0, 1, 1, 2, 2**63 - 1, 2**63 - 1)]


def test_deduplicates_rows_and_does_not_truncate_long_vectors(spark):
    rows = [
        (vec_id, [0.0] * 20_000 + [(20 - vec_id) / 256], vec_id % 2)
        for vec_id in range(8)
    ]
    expected = plain_mining.hard_negatives(rows, lambda vec_id: vec_id % 5 == 0)
    assert expected and run_mining(spark, [*rows, *rows, (1, [9.0], 0)]) == expected


@pytest.mark.parametrize(
    "rows", [[], INVALID_ROWS, [(1, [1.0], 0)], [(0, [1.0], 0), (1, [1.0], 0)]]
)
def test_returns_empty_result_when_no_triplets_exist(spark, rows):
    assert run_mining(spark, rows) == []


def test_supports_non_integer_labels(spark):
    df = create_df(
        spark,
        SCHEMA.replace("int", "string"),
        [(0, [1.0], "a"), (1, [1.0], "a"), (2, [0.9], "b")],
    )
    assert to_tuples(mine_hard_negatives(df, col("vec_id") == 0)) == [
        (0, 1, 1, 2, 65536, 58880)
    ]


def test_rejects_low_percent_above_high_percent():
    with pytest.raises(ValueError, match="percentages"):
        Mining(low_percent=90, high_percent=80)
