"""Tests for failure recovery and idempotency of batch jobs, using synthetic data."""

import pytest

from quillgauge import Lexicon
from quillgauge.jobs import chain, incremental
from quillgauge.sources.delivery import Delivery
from tests import samples
from tests.helpers import assert_same_rows, create_df

FILES = {
    "reviews.csv": b"Title,review/text\nAlpha,awful bad\nNew,good\n",
    "reviews_misnamed.csv": b"title,review/text\nAlpha,good\n",
    "books.csv": b"Title,authors\nNew,['Kit']\nAlpha,['Ann']\n",
    "profiles.csv": b"name\nKit\nLu\n",
}


@pytest.fixture
def reviews(spark):
    return create_df(
        spark, "title string, review_text string", [("Alpha", "good"), ("Beta", "good")]
    )


def test_word_counts_resume_and_merge_only_new_rows(spark, tmp_path, stop_at_marker):
    def merge(n_rows: int):
        reviews_df = spark.range(n_rows).selectExpr(
            "id AS row_id", "concat('café w', id % 2) AS review_text"
        )
        return incremental.merge_word_counts(reviews_df, str(tmp_path), n_batches=2)

    stop_at_marker(2)
    with pytest.raises(InterruptedError):
        merge(100)
    assert (
        merge(100).report
        == merge(100).report
        == {"top": {"café": 100, "w0": 50, "w1": 50}}
    )
    assert_same_rows(merge(101).table, [("café", 101), ("w0", 51), ("w1", 50)])


def test_word_counts_include_late_rows_and_new_rows_with_reused_ids(spark, tmp_path):
    for rows in (
        [(5, "old"), (6, "old")],
        [(5, "old"), (1, "late")],
        [(5, "other"), (6, None)],
    ):
        reviews_df = create_df(spark, "row_id bigint, review_text string", rows)
        outcome = incremental.merge_word_counts(reviews_df, str(tmp_path), n_batches=1)
    assert_same_rows(outcome.table, [("old", 2), ("late", 1), ("other", 1)])


def test_book_upserts_resume_after_interruption(spark, tmp_path, stop_at_marker):
    rows = [
        (1, "Alpha", "['A']", "['X']"),
        (2, "Beta", "['B']"),
        (3, " Alpha", "[C]"),
        (4, "Beta", "[]"),
    ]
    books_df = create_df(
        spark, "row_id bigint, title string, authors string, categories string", rows
    )
    stop_at_marker(2)
    with pytest.raises(InterruptedError):
        incremental.upsert_books(books_df, str(tmp_path))
    latest_df = incremental.upsert_books(books_df, str(tmp_path)).table
    assert_same_rows(latest_df, [("Alpha", 3, "[C]", None), ("Beta", 2, "['B']", None)])


def test_book_upserts_handle_out_of_order_and_duplicate_batches(spark, tmp_path):
    schema = "row_id bigint, title string, authors string, categories string"
    newer_rows = [(9, "Alpha", "['Late']", None)]
    older_rows = [(1, "Alpha", "['Early']", "['X']"), (2, "Beta", "['B']", None)]
    for rows in (newer_rows, older_rows, older_rows):
        latest_df = incremental.upsert_books(
            create_df(spark, schema, rows), str(tmp_path), n_batches=1
        ).table
    assert_same_rows(
        latest_df, [("Alpha", 9, "['Late']", None), ("Beta", 2, "['B']", None)]
    )


def test_yearly_sketches_merge_across_runs(spark, tmp_path):
    for batch_name, text in [
        ("monday", "a b c"),
        ("tuesday", "c d"),
        ("monday", "a b c"),
    ]:
        reviews_df = spark.range(1).selectExpr(
            f"'{text}' AS review_text", "timestamp '2020-06-01' AS review_time"
        )
        growth_df = incremental.track_vocabulary(
            spark, {batch_name: reviews_df}, str(tmp_path)
        )
    assert_same_rows(growth_df, [(2020, 5, 4, 4)])


def test_redelivered_file_is_merged_once(spark, reviews, tmp_path, stop_at_marker):
    def merge(folder: str, files: dict[str, bytes], existing_df=reviews):
        delivery = Delivery.from_folder(
            spark, samples.write_files(tmp_path / folder, files)
        )
        return incremental.merge_delivered_reviews(
            existing_df, delivery, str(tmp_path / "store")
        ).table

    stop_at_marker(2)
    with pytest.raises(InterruptedError):
        merge("monday", FILES)
    unreadable_df = reviews.selectExpr(
        "title", "string(raise_error('read again')) AS review_text"
    )
    merge("monday", FILES, unreadable_df)
    assert_same_rows(
        merge(
            "tuesday",
            FILES | {"reviews_2.csv": b"Title,review/text\nNew,good\n"},
            unreadable_df,
        ),
        [
            ("Alpha", 2, 1, 2, -1 / 3, "updated"),
            ("Beta", 1, 1, 0, 1.0, "unchanged"),
            ("New", 2, 2, 0, 1.0, "inserted"),
        ],
    )


def test_relabelling_is_idempotent(spark, reviews, tmp_path):
    books_df = create_df(
        spark,
        "title string, authors string",
        [("Alpha", "['Ann']"), ("Beta", "['Bo']")],
    )
    delivery = Delivery.from_folder(spark, samples.write_files(tmp_path / "raw", FILES))
    output_dir = str(tmp_path / "store")
    for _ in range(2):
        assert_same_rows(
            incremental.relabel_after_delivery(
                books_df, reviews, delivery, output_dir
            ).table,
            [
                ("Ann", "good", "bad", 1.0, -0.333333333333),
                ("Kit", None, "good", None, 1.0),
            ],
        )
        assert_same_rows(
            incremental.author_store(spark, output_dir).read(incremental.AUTHORS),
            [
                ("Ann", -0.333333333333, 2, "bad"),
                ("Bo", 1.0, 1, "good"),
                ("Kit", 1.0, 1, "good"),
            ],
        )


def test_pipeline_resumes_from_interrupted_stage(spark, tmp_path, stop_at_marker):
    input_dir = samples.write_files(tmp_path / "raw", FILES)
    output_dir = str(tmp_path / "out")
    stop_at_marker(3)
    with pytest.raises(InterruptedError):
        chain.run_pipeline(spark, input_dir, output_dir)
    samples.write_files(
        tmp_path / "out" / "clean" / "books",
        {"part-99.csv": b'"Title","authors"\n"New","[\'Half\']"'},
    )

    outcome = chain.run_pipeline(spark, input_dir, output_dir)
    resumed_stages = ["clean-books", "clean-profiles", "classify", "match"]
    skipped_files_report = {
        "n_files_left_out": 1,
        "left_out_for": {"reviews_misnamed.csv": "missing_columns: Title"},
    }
    assert outcome.report == {"stages_run": resumed_stages, **skipped_files_report}
    expected = [
        ("good", 1, 1, 100.0, 2),
        ("bad", 1, 0, 0.0, 2),
        ("neutral", 0, 0, 0.0, 2),
        ("all", 2, 1, 50.0, 2),
    ]
    assert_same_rows(outcome.table, expected)
    assert chain.run_pipeline(spark, input_dir, output_dir).report["stages_run"] == []

    with pytest.raises(ValueError, match="use a new folder"):
        chain.run_pipeline(spark, input_dir, output_dir, Lexicon(("good",), ()))
    samples.write_files(tmp_path / "raw", {"profiles_2.csv": b"name\nAnn\n"})
    with pytest.raises(ValueError, match="use a new folder"):
        chain.run_pipeline(spark, input_dir, output_dir)
