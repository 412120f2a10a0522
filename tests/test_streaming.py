"""Tests that streaming jobs match their batch equivalents across micro-batches and restarts."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from quillgauge.cli import main
from quillgauge.plans import all_queries, get_equivalent_sql, reputation
from quillgauge.sources.store import Store
from quillgauge.sources.tables import Tables
from quillgauge.streaming import alerts, ingest, totals
from quillgauge.streaming.feeds import read_table_stream
from tests import plain, samples
from tests.helpers import assert_same_rows, run_sql

JOBS = {
    "stream_word_counts": lambda stream, tables, output_dir: totals.word_count_job(
        stream, output_dir
    ),
    "stream_title_scores": lambda stream, tables, output_dir: totals.title_score_job(
        stream, output_dir
    ),
    "stream_monthly_sentiment": lambda stream, tables, output_dir: totals.monthly_sentiment_job(
        stream, output_dir
    ),
    "stream_author_labels": lambda stream, tables, output_dir: totals.author_label_job(
        stream, tables.books, tables.profiles, output_dir
    ),
    "stream_keyword_alerts": lambda stream, tables, output_dir: alerts.keyword_alert_job(
        stream, tables.books, output_dir
    ),
    "stream_support_reached": lambda stream, tables, output_dir: alerts.support_reached_job(
        stream, output_dir
    ),
}


@pytest.fixture
def stop_after_second_batch(monkeypatch):
    """Fail once after the second micro-batch is stored but before Spark commits it, forcing a replay."""
    original_apply = Store.apply

    def apply_then_fail(store, name, *args) -> bool:
        was_applied = original_apply(store, name, *args)
        if was_applied and name == "stream-1":
            raise InterruptedError
        return was_applied

    monkeypatch.setattr(Store, "apply", apply_then_fail)


@pytest.mark.usefixtures("stop_after_second_batch")
@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_after_restart(spark, folders, tmp_path, name):
    make_job = JOBS[name]
    statement = get_equivalent_sql(all_queries()[name])
    tables_dir = folders["awkward"]
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    sorted_reviews = sorted(
        plain.table(tables_dir, "reviews"),
        key=lambda review: (review["loaded_at"], review["row_id"]),
    )

    def write_and_process(start: int, end: int | None):
        samples.write_table(
            input_dir / f"{start}.parquet", "reviews", sorted_reviews[start:end][::-1]
        )
        return make_job(
            read_table_stream(spark, str(input_dir), "reviews"),
            Tables(spark, tables_dir),
            output_dir,
        ).catch_up()

    write_and_process(0, 60)
    with pytest.raises(StreamingQueryException):
        write_and_process(60, 200)
    assert_same_rows(write_and_process(200, None), run_sql(statement, tables_dir))
    if name == "stream_author_labels":
        assert_same_rows(
            totals.read_current_summary(spark, output_dir),
            run_sql(reputation.MATCH_SUMMARY_SQL, tables_dir),
        )


@pytest.mark.usefixtures("stop_after_second_batch")
def test_incoming_files_are_ingested_or_quarantined_exactly_once(spark, tmp_path):
    # Synthetic files: one with an extra field in a record, one with a misnamed column, one in Latin-1, and four others.
    files = {
        "reviews_1.csv": b"Title,review/text\nAlpha,good\nBeta,bad,surplus\n",
        "reviews_2.csv": b"title,review/text\nAlpha,bad\n",
        "reviews/3.csv": b"review/score,Title,review/text\n2,Caf\xe9,not  bad\n",
        "books.csv": b"Title,authors\nAlpha,['Ann']\n",
        "reviews [4].csv": b"",
        "_reviews.csv": b"Title,review/text\nAlpha,bad\n",
        "reviews.txt": b"Title,review/text\nAlpha,bad\n",
    }
    input_dir = samples.write_files(tmp_path / "inbox [1]", files)
    job = ingest.review_folder_job(
        spark, input_dir, str(tmp_path / "output"), files_per_batch=2
    )
    with pytest.raises(StreamingQueryException):
        job.catch_up()
    ingested_df = job.catch_up().drop("file_id")
    assert_same_rows(
        ingested_df,
        [(1, "Alpha", None, "good", 1, 0), (1, "Café", 2.0, "not bad", 0, 1)],
    )
    assert_same_rows(
        ingest.read_quarantine(spark, str(tmp_path / "output")).drop("file_id"),
        [
            ("reviews_1.csv", 2, "too_many_fields", "Beta,bad,surplus"),
            ("reviews_2.csv", None, "missing_columns: Title", None),
            ("reviews [4].csv", None, "empty", None),
            ("_reviews.csv", None, "hidden_name", None),
            ("reviews.txt", None, "not_csv", None),
        ],
    )


def test_running_job_picks_up_new_files(spark, tmp_path):
    samples.write_table(
        tmp_path / "inbox" / "0.parquet", "reviews", [{"review_text": "one"}]
    )
    job = totals.word_count_job(
        read_table_stream(spark, str(tmp_path / "inbox"), "reviews"),
        str(tmp_path / "output"),
    )
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        samples.write_table(
            tmp_path / "1.parquet", "reviews", [{"review_text": "one two"}]
        )
        (tmp_path / "1.parquet").rename(tmp_path / "inbox" / "1.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.result(), [("one", 2), ("two", 1)])


def test_support_job_sorts_backlog_and_fails_on_late_review(spark, tmp_path):
    def write_review(day: int) -> None:
        loaded_at = datetime(2020, 1, day, tzinfo=UTC)
        review = {
            "row_id": day,
            "title": "A",
            "review_text": "good " * 30,
            "loaded_at": loaded_at,
        }
        samples.write_table(
            tmp_path / "reviews.parquet" / f"{day}.parquet", "reviews", [review]
        )

    samples.write_table(tmp_path / "lexicon.parquet", "lexicon", samples.LEXICON)
    argv = (
        f"stream --name support --tables {tmp_path} --output {tmp_path}/output".split()
    )
    for day in (4, 2, 3):
        write_review(day)
    main(argv)
    write_review(1)
    with pytest.raises(
        StreamingQueryException, match="Review 1 of 'A' came after review 4"
    ):
        main(argv)
    assert_same_rows(
        Store(spark, f"{tmp_path}/output").read(alerts.ANNOUNCEMENTS),
        [("A", 3, 2, 60, 0, 1.0)],
    )


def test_new_review_updates_only_affected_authors(spark, folders, tmp_path):
    samples.write_table(
        tmp_path / "inbox" / "0.parquet",
        "reviews",
        [{"title": "Mute", "review_text": "good"}],
    )
    tables = Tables(spark, folders["awkward"])
    output_dir = str(tmp_path / "output")
    stream = read_table_stream(spark, str(tmp_path / "inbox"), "reviews")
    totals.author_label_job(
        stream, tables.books, tables.profiles, output_dir
    ).catch_up()
    last_batch_df = totals.MATCHED_AUTHORS.read(
        spark, Store(spark, output_dir).folders(totals.MATCHED_AUTHORS)[:1]
    )
    assert_same_rows(
        last_batch_df.select("author", "label"),
        [("Ed Poe", "good"), ("Mo Mute", "good")],
    )
    assert (
        totals.read_current_summary(spark, output_dir)
        .where("label = 'good'")
        .first()
        .n_authors
        == 2
    )
