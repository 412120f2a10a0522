"""Tests that the matched lists and their summary are computed in a single pass over the label lists and profiles."""

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from quillgauge.jobs.labelling import SUMMARY_SCHEMA, publish_match_report
from quillgauge.sources.text_files import read_label_lists

LABEL_LISTS = {
    "good": ["Ana Qel", "Bo Vex", "Cy Orn", "Bo Vex"],
    "bad": ["Di Ulm", "Ana Qel"],
    "neutral": [],
}
EMPTY_LABEL_LISTS = dict.fromkeys(LABEL_LISTS, [])
NAMES = ["Ana Qel", " Ana \t Qel", "Bo Vex", "cy orn", "Ed Yar", " ", None]


@pytest.mark.parametrize(
    ("lists", "names"),
    [
        (LABEL_LISTS, NAMES),
        (LABEL_LISTS, []),
        (EMPTY_LABEL_LISTS, NAMES),
        (EMPTY_LABEL_LISTS, [" "]),
    ],
)
def test_report_counts_all_names_without_intermediate_writes(
    spark, tmp_path, monkeypatch, lists, names
):
    for label, authors in lists.items():
        (tmp_path / f"lists/label={label}").mkdir(parents=True)
        (tmp_path / f"lists/label={label}/part-00000.txt").write_text(
            "\n".join([*authors, " "])
        )
    profiles_df = spark.createDataFrame(
        pa.table({"author_name": pa.array(names, pa.string())})
    )
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda *_: pytest.fail("A step was stored")
    )

    summary_df = publish_match_report(f"{tmp_path}/lists", profiles_df, str(tmp_path))

    profile_names = {" ".join(name.split()) for name in names if name} - {""}
    authors_by_label = {label: set(authors) for label, authors in lists.items()}
    assert {
        row.label: (row.n_authors, row.n_matched, row.n_profiles)
        for row in summary_df.collect()
    } == {
        label: (len(authors), len(authors & profile_names), len(profile_names))
        for label, authors in (
            authors_by_label | {"all": set().union(*authors_by_label.values())}
        ).items()
    }
    assert ", ".join(map(" ".join, summary_df.dtypes)) == SUMMARY_SCHEMA
    expected_matches = [
        (author, label)
        for label, authors in authors_by_label.items()
        for author in authors & profile_names
    ]
    assert sorted(
        map(tuple, read_label_lists(spark, f"{tmp_path}/matched").collect())
    ) == sorted(expected_matches)
