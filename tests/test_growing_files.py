"""Test incremental loads of files that are appended to, copied or modified between runs. All files are synthetic."""

import os
from pathlib import Path

import pytest

from quillgauge.jobs import incremental
from quillgauge.jobs.syncing import sync_files, read_synced_headers, read_synced_records
from quillgauge.sources import versions
from quillgauge.sources.delivery import MAX_WHOLE_FILE_BYTES, Delivery
from quillgauge.sources.files import FileSet
from tests import plain, samples
from tests.helpers import assert_same_rows, create_df, to_tuples

BOOKS_HEADER = b"Title,authors,categories\n"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes files to the input directory and lists it as a FileSet."""
    return lambda files: FileSet.of(spark, samples.write_files(tmp_path / "in", files))


@pytest.fixture
def sync(deliver, tmp_path):
    """Return a function that writes and syncs files, mapping each name to (status, records added, records stored)."""

    def run_sync(files: dict[str, bytes], **options) -> dict[str, tuple]:
        report = sync_files(deliver(files), str(tmp_path / "store"), **options).table
        return {
            path.removeprefix(f"{tmp_path}/in/"): tuple(rest)
            for path, *rest in to_tuples(report)
        }

    return run_sync


def assert_stored(spark, tmp_path: Path, files: dict[str, bytes]) -> None:
    parsed = {
        f"{tmp_path}/in/{name}": plain.CsvFile.parse(0, "", name, content)
        for name, content in files.items()
    }
    assert_same_rows(
        read_synced_records(spark, str(tmp_path / "store")).drop("location"),
        [
            (path, n, record)
            for path, file in parsed.items()
            for n, record in enumerate(file.records, 1)
        ],
    )


@pytest.mark.parametrize(
    "whole_file_bytes", [10**6, 20], ids=["whole files", "files that become large"]
)
def test_resync_completes_files_truncated_at_any_offset(
    spark, tmp_path, sync, monkeypatch, whole_file_bytes
):
    from_files = Delivery.from_files
    monkeypatch.setattr(
        Delivery,
        "from_files",
        lambda files, dataset: from_files(files, dataset, whole_file_bytes),
    )
    text = '"h",k\r\né,"a\r\n\n""b"""\r\n\r\nh,k\nx\nx\n1,2,3\nñ,end'
    contents = {
        "utf": text.encode("utf-8-sig"),
        "latin": text.replace("é", "e").encode("latin-1"),
    }
    cases = {
        f"{encoding}/{n}.csv": (data, n)
        for encoding, data in contents.items()
        for n in range(len(data) + 1)
    }
    complete_files = {name: content for name, (content, _) in cases.items()}
    first = sync({name: content[:n] for name, (content, n) in cases.items()})
    second = sync(complete_files)
    assert {status for status, _, _ in first.values()} == {"new"}
    assert second == {
        name: ("grown" if n < 6 else "unchanged", 6 - n, 6)
        for name, (_, _, n) in first.items()
    }
    assert_stored(spark, tmp_path, complete_files)
    assert to_tuples(
        read_synced_headers(spark, str(tmp_path / "store")).select("header").distinct()
    ) == [(["h", "k"],)]


def test_sync_skips_modified_or_unreadable_files_until_fixed(spark, tmp_path, sync):
    old = b"h\na\nb\n"
    changes = {
        "edited": b"h\nA\nb\nc\n",
        "swapped": b"h\nb\na\nc\n",
        "shorter": b"h\na\n",
        "emptied": b"",
    }
    changes |= {
        "renamed": b"k\na\nb\nc\n",
        "longer last": b"h\na\nbb\n",
        "other last": b"h\na\nc",
    }
    first = sync(
        dict.fromkeys([*changes, "_good"], old)
        | {"other last": old[:-1], "bad.gz": b"no gzip"}
    )
    assert first.pop("bad.gz") == ("unreadable", 0, 0) and set(first.values()) == {
        ("new", 2, 2)
    }

    rejected = dict.fromkeys(changes, ("changed", 0, 2)) | {
        "bad.gz": ("unreadable", 0, 0)
    }
    assert sync(changes | {"_good": old + b"c\n"}) == rejected | {
        "_good": ("grown", 1, 3)
    }
    after_fix = {
        "edited": ("grown", 1, 3),
        "bad.gz": ("new", 0, 0),
        "_good": ("unchanged", 0, 3),
    }
    assert sync({"edited": old + b"c\n", "bad.gz": b""}) == rejected | after_fix
    assert_stored(
        spark,
        tmp_path,
        dict.fromkeys(changes, old) | dict.fromkeys(["_good", "edited"], old + b"c\n"),
    )


def test_interrupted_sync_resumes_and_reads_only_changed_files(
    spark, tmp_path, sync, stop_at_marker
):
    files = {"a": b"h\n1\n1\n", "b": b"h\n1\n1\n"}
    stop_at_marker(2)
    with pytest.raises(InterruptedError):
        sync(files, batch_bytes=1)
    assert sync({}) == {"a": ("unchanged", 0, 2), "b": ("new", 2, 2)}
    assert_stored(spark, tmp_path, files)

    original_stat = (tmp_path / "in" / "a").stat()
    (tmp_path / "in" / "a").write_bytes(b"h\n2\n1\n")
    os.utime(
        tmp_path / "in" / "a", ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
    )
    assert (sync({})["a"], sync({}, reread=True)["a"]) == (
        ("unchanged", 0, 2),
        ("changed", 0, 2),
    )


def test_appends_between_listing_and_reading_cause_no_data_loss_or_duplicates(
    spark, tmp_path, deliver
):
    listed = deliver({"empty": b"", "small": b"h\n1\n"})
    store = str(tmp_path / "in" / "store")
    deliver(
        {"empty": b"h\n1\n", "small": b"h\n1\n" + b"2" * MAX_WHOLE_FILE_BYTES + b"\n"}
    )
    assert sync_files(listed, store).report["files"] == {"being_copied": 1, "new": 1}
    assert_same_rows(
        sync_files(deliver({}), store).table.drop("path"),
        [("grown", 1, 1), ("new", 2, 2)],
    )
    assert read_synced_records(spark, store).count() == 3


def test_ignores_files_added_and_reports_files_deleted_after_listing(
    spark, deliver, tmp_path
):
    listed = deliver(
        {"day/a.csv": b"h\n1\n", "_notes.csv": b"h\n", "other/gone.csv": b"h\n3\n"}
    )
    (tmp_path / "in/other/gone.csv").unlink()
    deliver({"day/late.csv": b"h\n2\n"})
    delivery = Delivery.read_once(listed, "reviews")
    assert_same_rows(
        delivery.records.select("file_name", "fields"), [("day/a.csv", ["1"])]
    )
    assert_same_rows(
        delivery.files.select("file_name"), [("day/a.csv",), ("_notes.csv",)]
    )
    assert_same_rows(
        delivery.unread.select("file_name", "reason"), [("other/gone.csv", "missing")]
    )


def test_word_counts_merge_only_appended_records(
    deliver, tmp_path, stop_at_marker, monkeypatch
):
    monkeypatch.setattr(versions, "_BLOCK_RECORDS", 2)

    def merge(texts: dict[str, bytes], n_batches: int = 1):
        files = deliver(
            {
                name: body and b"review/text,Title\n" + body
                for name, body in texts.items()
            }
        )
        return incremental.merge_word_counts(files, str(tmp_path / "store"), n_batches)

    stop_at_marker(2)
    with pytest.raises(InterruptedError):
        merge(
            {"_a.csv": b"old\n" * 4 + b"last", "b.csv": b"same,A\n", "none.csv": b""},
            n_batches=2,
        )
    extended = b"old\n" * 4 + b"last\r\nold\nmore\n"
    copies = {"1/c.csv": b"one\n", "2/c.csv": b"one\ntwo\n", "3/c.csv": b"one\ntwo\n"}
    expected = {"old": 5, "last": 1, "more": 1, "same": 2, "one": 1, "two": 1}
    assert merge({"_a.csv": extended, "other/b.csv": b"same,B\n"} | copies).report == {
        "top": expected
    }

    merged = merge(
        {
            "moved/_a.csv": extended + b"more\n",
            "b.csv": b"edited,A\nnew\n",
            "3/c.csv": b"",
        }
    )
    skipped = {
        "n_files_left_out": 2,
        "left_out_for": {"b.csv": "changed", "3/c.csv": "changed"},
    }
    assert merged.report == {"top": expected | {"more": 2}, **skipped}


def test_incremental_word_counts_match_full_load_for_any_truncation_offset(
    deliver, tmp_path
):
    def merge(contents: dict[str, bytes], growing: bool) -> dict:
        files = deliver(
            {name: b"review/text\n" + body for name, body in contents.items()}
        )
        return incremental.merge_word_counts(
            files, str(tmp_path / "store"), 1, growing=growing
        ).report

    full_body = '"old"\r\n"café old"\n"end"'.encode()
    truncated = {f"{n}.csv": full_body[:n] for n in range(len(full_body) + 1)}
    n_lines = [body.count(b"\n") for body in truncated.values()]
    assert merge(truncated, growing=True) == {
        "top": {"old": sum(n_lines), "café": n_lines.count(2)}
    }
    final_report = merge(
        {name: full_body for name, body in truncated.items() if body != full_body},
        growing=False,
    )
    assert final_report == {
        "top": {
            "old": 2 * len(truncated),
            "café": len(truncated),
            "end": len(truncated),
        }
    }
    assert merge({"0.csv": full_body}, growing=True) == final_report


def test_appending_to_old_book_file_does_not_restore_superseded_rows(deliver, tmp_path):
    old = BOOKS_HEADER + b"A,[Old],\nB,[Old],\n"
    for files in (
        {"1.csv": old},
        {"2.csv": BOOKS_HEADER + b"A,[New],\n"},
        {"1.csv": old + b"B,[Later],\n"},
        {},
    ):
        latest = incremental.upsert_books(
            deliver(files), str(tmp_path / "store"), n_batches=1
        )
    assert_same_rows(latest.table, [("A", 3, "[New]", None), ("B", 4, "[Later]", None)])


def test_book_file_upsert_replaces_rows_loaded_with_explicit_ids(
    spark, deliver, tmp_path
):
    schema = "title string, row_id bigint, authors string, categories string"
    store = str(tmp_path / "store")
    incremental.upsert_books(
        create_df(
            spark, schema, [("A", 500, "[Old]", None), ("B", 900, "[Old]", None)]
        ),
        store,
        1,
    )
    latest = incremental.upsert_books(
        deliver({"1.csv": BOOKS_HEADER + b"A,[New],\n"}), store, n_batches=1
    )
    assert_same_rows(
        latest.table, [("A", 901, "[New]", None), ("B", 900, "[Old]", None)]
    )


def test_raw_delivery_merges_only_appended_reviews(spark, deliver, tmp_path):
    reviews = create_df(spark, "title string, review_text string", [])
    header = b"Title,review/text\n"
    for a, b in [
        (b'A,"good\n"\n', b"B,good\n"),
        (b'A,"good\n"\nA,bad \xe9\n', b"B,bad\n"),
    ]:
        delivery = Delivery.read_once(
            deliver({"a": header + a, "b": header + b}), "reviews"
        )
        merged = incremental.merge_delivered_reviews(
            reviews, delivery, str(tmp_path / "store")
        )
    assert_same_rows(
        merged.table.select("title", "pos", "neg"), [("A", 1, 1), ("B", 1, 0)]
    )
    assert merged.report["left_out_for"] == {"b": "changed"}


@pytest.mark.parametrize(
    "whole_file_bytes", [10**6, 20], ids=["whole files", "files that become large"]
)
def test_incremental_review_merge_matches_full_load_for_any_truncation_offset(
    spark, deliver, tmp_path, whole_file_bytes
):
    def merge(contents: dict[str, bytes]):
        reviews = create_df(spark, "title string, review_text string", [])
        delivery = Delivery.from_files(deliver(contents), "reviews", whole_file_bytes)
        return incremental.merge_delivered_reviews(
            reviews, delivery, str(tmp_path / "store"), growing=True
        )

    text = 'Title,review/text\r\nÉa,"good\n""bad"""\r\nñu,good\n'
    contents = {
        encoding: text.encode(encoding) for encoding in ("utf-8-sig", "latin-1")
    }
    cases = {
        f"{encoding} {n}": (data, n)
        for encoding, data in contents.items()
        for n in range(len(data) + 1)
    }
    first = merge({name: content[:n] for name, (content, n) in cases.items()})
    per_review = first.table.selectExpr("title", "pos / n_reviews", "neg / n_reviews")
    assert_same_rows(per_review, [("Éa", 1, 1), ("ñu", 1, 0)])
    last = merge({name: content for name, (content, _) in cases.items()})
    n = len(cases)
    assert_same_rows(
        last.table.select("title", "n_reviews", "pos", "neg"),
        [("Éa", n, n, n), ("ñu", n, n, 0)],
    )
    assert "left_out_for" not in last.report


def test_relabel_defers_partial_record_and_reports_file_truncated_mid_character(
    spark, deliver, tmp_path
):
    def relabel(contents: dict[str, bytes], growing: bool):
        books = create_df(spark, "title string, authors string", [])
        reviews = create_df(
            spark, "title string, review_text string", [("A", "good"), ("B", "bad")]
        )
        delivery = Delivery.from_files(
            deliver({name: BOOKS_HEADER + body for name, body in contents.items()}),
            "books",
        )
        return incremental.relabel_after_delivery(
            books, reviews, delivery, str(tmp_path / "store"), growing=growing
        )

    relabel({"taken as it is": b"A,[Ana],"}, growing=False)
    changes = relabel(
        {"half": b"B,[Bo],\nB,[Cy", "cut": "A,[Zoé],\nA,[Zoé".encode()[:-1]},
        growing=True,
    )
    assert_same_rows(changes.table.select("author"), [("Bo",)])
    assert changes.report["left_out_for"] == {"cut": "being_copied"}


def test_file_with_partial_header_is_deferred_without_blocking_other_files(
    deliver, tmp_path
):
    def upsert(contents: dict[str, bytes]):
        return incremental.upsert_books(
            deliver(contents), str(tmp_path / "store"), n_batches=1, growing=True
        )

    first = upsert(
        {
            "1.csv": BOOKS_HEADER[:9],
            "2.csv": BOOKS_HEADER + b"A,[Old],\n",
            "_3 [x].csv": BOOKS_HEADER[:-3],
        }
    )
    assert_same_rows(first.table, [("A", 1, "[Old]", None)])
    assert first.report["left_out_for"] == {
        "1.csv": "being_copied",
        "_3 [x].csv": "being_copied",
    }
    last = upsert({"1.csv": BOOKS_HEADER + b"A,[New],\n", "_3 [x].csv": BOOKS_HEADER})
    assert_same_rows(last.table, [("A", 2, "[New]", None)])
    assert "left_out_for" not in last.report
