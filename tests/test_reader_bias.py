"""Tests for the shuffle behaviour of the title and reader effects solver, using synthetic reviews."""

import re

import numpy as np

from quillgauge.models import reader_bias
from quillgauge.operators import linear
from quillgauge.sources.storage import checkpoint
from tests.helpers import assert_same_rows, create_df


def test_solver_shuffles_numeric_ids_and_chunks_long_lists(spark, monkeypatch, capsys):
    def explain_and_checkpoint(df):
        assert "string" not in dict(df.dtypes).values()
        df.explain("formatted")
        return checkpoint(df)

    monkeypatch.setattr(linear, "checkpoint", explain_and_checkpoint)
    monkeypatch.setattr(reader_bias, "_LIST_LENGTH", 2)
    rows = [("Hot", f"reader {n % 7}", "good" if n % 3 else "bad") for n in range(10)]
    rows += [
        ("Thin", "reader 1", "bad"),
        ("Thin", None, "bad"),
        ("Unsigned", None, "good"),
    ]
    adjusted_df = reader_bias.compute_adjusted_title_shares(
        create_df(spark, "title string, user_id string, review_text string", rows)
    )
    read_schemas = re.findall("ReadSchema: (.*)", capsys.readouterr().out)
    assert read_schemas and not any("string" in schema for schema in read_schemas)

    titles = ["Hot", "Thin", "Unsigned"]
    design_matrix = np.array(
        [
            [name in row for name in [*titles, *(f"reader {n}" for n in range(7))]]
            for row in rows
        ],
        float,
    )
    shares = np.array([text == "good" for *_, text in rows], float)
    effects = np.linalg.solve(
        design_matrix.T @ design_matrix + 10 * np.eye(10),
        design_matrix.T @ (shares - shares.mean()),
    )
    expected = zip(titles, (shares.mean() + effects).tolist())
    assert_same_rows(
        adjusted_df.select("title", "adjusted_share"), expected, tolerance=5e-4
    )
