"""Test quoted CSV and plain text outputs. All edge-case values are synthetic."""

import csv
import random

import pytest

from quillgauge.jobs import exports
from quillgauge.jobs.cleaning import write_cleaned_table
from quillgauge.operators import cleaning
from quillgauge.operators.relational import MissingColumnsError
from quillgauge.sources import text_files
from quillgauge.sources.quoted_csv import read_columns, read_csv, write_csv
from quillgauge.sources.tables import Tables
from tests import samples
from tests.helpers import assert_same_rows, create_df, to_tuples, read_output_text


def test_single_line_text_round_trips_through_csv(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        '"',
        "'",
        ",",
        "\\",
        " ",
        "#",
        "a",
        "null",
        "N/A",
        "é",
        "\x00",
        "\ufeff",
    ]
    rows = [
        tuple("".join(rng.choices(fragments, k=rng.randrange(4))) or None for _ in "ab")
        for _ in range(2000)
    ]
    assert_same_rows(
        write_csv(
            create_df(spark, "a string, b string", rows).coalesce(1), str(tmp_path)
        ),
        rows,
    )
    assert list(csv.reader(read_output_text(tmp_path).splitlines())) == [
        ["a", "b"],
        *([a or "", b or ""] for a, b in rows),
    ]


@pytest.mark.parametrize("dataset", ["reviews", "books"])
def test_cleaning_is_idempotent(spark, folders, tmp_path, dataset):
    cleaned = write_cleaned_table(
        Tables(spark, folders["awkward"]).read(dataset), dataset, str(tmp_path / "once")
    )
    assert_same_rows(
        write_cleaned_table(cleaned, dataset, str(tmp_path / "twice")), cleaned
    )


@pytest.mark.parametrize(
    "clean", [cleaning.clean_reviews, cleaning.clean_books, cleaning.clean_profiles]
)
def test_cleaning_skips_rules_for_missing_columns(spark, clean):
    assert to_tuples(
        clean(create_df(spark, "n int, `a.b` string", [(1, ' "x"\n[y] <b>')]))
    ) == [(1, '"x" [y] <b>')]


def test_read_columns_selects_by_name_or_position_and_skips_header_rows(
    spark, tmp_path
):
    content = b'Title,review/text\nA,"say ""hi"", ok"\nTitle,review/text\nShort\n'
    path = samples.write_files(tmp_path, {"all.csv": content})
    expected = [("A", 'say "hi", ok'), ("Short", None)]
    assert to_tuples(read_columns(spark, path, ["title", "review_text"])) == expected
    assert (
        to_tuples(read_columns(spark, path, {"title": "Title", "review_text": 1}))
        == expected
    )
    with pytest.raises(
        MissingColumnsError,
        match="no column 'authors', 5; its columns are: Title, review/text",
    ):
        read_columns(spark, path, {"authors": "authors", "other": 5})


def test_records_are_numbered_in_file_order_across_splits(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 300, "spark.sql.files.openCostInBytes": 1}
    )
    lines_by_file = {
        f"{part}.csv": ["name", *map(str, range(part * 200 + 1, part * 200 + 201))]
        for part in range(3)
    }
    lines_by_file["1.csv"].insert(50, "name")
    path = samples.write_files(
        tmp_path,
        {name: "\n".join(lines).encode() for name, lines in lines_by_file.items()},
    )
    assert_same_rows(
        read_columns(spark, path, ["author_name"], ordered=True),
        [(n, str(n)) for n in range(1, 601)],
    )


def test_write_csv_never_overwrites_non_spark_files(spark, tmp_path):
    folder = samples.write_files(tmp_path, {"reviews.csv": b"Title\n"})
    for path in (folder, f"{folder}/reviews.csv"):
        with pytest.raises(ValueError, match="choose another output folder"):
            write_csv(spark.range(1), path)
    assert (tmp_path / "reviews.csv").read_bytes() == b"Title\n"


def test_reads_multiline_quoted_fields(spark, tmp_path):
    path = samples.write_files(tmp_path, {"raw.csv": b'a,b\n"two\nlines",1\n'})
    assert to_tuples(read_csv(spark, path, "a string, b int", multiline=True)) == [
        ("two\nlines", 1)
    ]


def test_label_lists_include_empty_partitions_and_are_overwritten_on_rerun(
    spark, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    rows = [('Cy "K" King, Jr.', "good"), ("Ида Бах", "good")]
    for labelled in ([("Old Name", "bad")], rows):
        text_files.write_label_lists(
            create_df(spark, "author string, label string", labelled), str(tmp_path)
        )
    assert [
        part.stat().st_size for part in (tmp_path / "label=bad").glob("part-*")
    ] == [0]
    assert_same_rows(text_files.read_label_lists(spark, str(tmp_path)), rows)


def test_read_label_lists_trims_whitespace_and_skips_blank_lines(spark, tmp_path):
    contents = {
        "label=good/a.txt": b" Ann Lee \r\n\n \n",
        "label=bad/a.txt": b"Bo",
        "label=neutral/a.txt": b"",
    }
    labelled = text_files.read_label_lists(
        spark, samples.write_files(tmp_path, contents)
    )
    assert_same_rows(labelled, [("Ann Lee", "good"), ("Bo", "bad")])


def test_name_list_is_written_in_order_across_part_files(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    names = ["King, Jr.", *(f"name {n}" for n in range(500))]
    outcome = exports.export_name_list(
        create_df(spark, "author string", names), str(tmp_path)
    )
    assert read_output_text(tmp_path / "author_list") == "".join(
        f"{name}, " for name in sorted(names)
    )
    assert (outcome.report["n_names"], outcome.report["first"][:2]) == (
        501,
        ["1. King, Jr.", "2. name 0"],
    )
    assert_same_rows(
        text_files.read_name_list(spark, outcome.report["path"]),
        zip(["King", "Jr.", *names[1:]]),
    )


def test_export_limit_counts_only_non_blank_texts(spark, tmp_path):
    texts = {9: "last", 1: " ", 2: 'a\n"b"', 3: None, 5: "c"}
    reviews = create_df(spark, "row_id bigint, review_text string", texts.items())
    assert exports.export_review_text(reviews, str(tmp_path)).report["n_lines"] == 3
    outcome = exports.export_review_text(reviews, str(tmp_path), limit=2)
    assert outcome.report["n_lines"] == 2
    assert_same_rows(outcome.table, [("a 'b'",), ("c",)])
