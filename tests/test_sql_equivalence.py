"""Tests that each query with an equivalent SQL statement matches DuckDB's result for that statement."""

import pyarrow as pa
import pytest

from quillgauge.plans import all_queries, get_equivalent_sql
from tests.helpers import assert_same_rows, run_sql

CASES = [
    pytest.param(get_equivalent_sql(query), id=name, marks=pytest.mark.query(name))
    for name, query in all_queries().items()
    if get_equivalent_sql(query)
]


def columns(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


@pytest.mark.parametrize("statement", CASES)
def test_query_matches_equivalent_sql(statement, result, tables, folders):
    expected = run_sql(statement, tables)
    assert columns(result) == columns(expected)
    assert_same_rows(result.cast(expected.schema), expected)
    assert result.num_rows > 0 or tables != folders["generated"]
