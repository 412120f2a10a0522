"""Tests for pairing each document with the next, checked against a sorted list of synthetic rows."""

import pytest

from quillgauge.llm.ordering import with_next_text
from tests.helpers import assert_same_rows, create_df
from tests.llm import made_up

EDGE_CASE_ROWS = [
    (2**63 - 1, "x" * 3_000_000),
    (2**63 - 2, None),
    (7, "twice"),
    (7, "twice"),
    (0, ""),
    (None, "no id"),
]


@pytest.mark.parametrize(
    "rows",
    [
        [(3 * n, str(n)) for n in range(500, -500, -1)],
        EDGE_CASE_ROWS,
        EDGE_CASE_ROWS[2:3],
        [],
    ],
    ids=len,
)
def test_pairs_each_text_with_next_and_wraps_around(spark, rows):
    documents = made_up.with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows).repartition(3),
        "next_text",
        "own",
    )
    expected = [
        (*row, next_text) for row, (_, next_text) in zip(rows, rows[1:] + rows[:1])
    ]
    assert_same_rows(with_next_text(documents), expected)
