"""Test raw CSV ingestion. All test data, including the malformed files, is synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from quillgauge.jobs import cleaning
from quillgauge.jobs.cleaning import clean_files, quarantine_bad_records
from quillgauge.operators import deliveries
from quillgauge.sources import large_csv
from quillgauge.sources.delivery import Delivery
from quillgauge.sources.files import with_scan_position
from quillgauge.sources.quoted_csv import read_csv
from quillgauge.sources.versions import prefix_digests
from tests import plain, samples
from tests.helpers import assert_same_rows, to_tuples, read_output_text


def random_file(rng: random.Random) -> bytes:
    fragments = ["a", "bc", " ", ",", '"', "\n", "\r\n", "\n\n", "\\", "é"]
    header = ["Title", "review/text", "x"]
    buffer = io.StringIO()
    line_end = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=line_end,
        quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
    )
    writer.writerow(header)
    for _ in range(rng.randrange(60)):
        record = [
            "".join(rng.choices(fragments, k=rng.choice([0, 3, 8, 90])))
            for _ in range(rng.randint(1, 4))
        ]
        writer.writerow(rng.choice([record] * 9 + [header]))
        buffer.write(rng.choice([""] * 6 + [line_end, f'5" tall,b{line_end}']))
    content = buffer.getvalue().removesuffix(rng.choice(["", line_end]))
    return content.encode(rng.choice(["utf-8", "utf-8-sig", "latin-1"]))


@pytest.mark.parametrize(
    "whole_file_bytes",
    [10**6, 1000, 0],
    ids=["whole files", "both ways", "split files"],
)
def test_records_match_python_csv_module(spark, tmp_path, configure, whole_file_bytes):
    configure(
        {"spark.sql.files.maxPartitionBytes": 150, "spark.sql.files.openCostInBytes": 1}
    )
    rng = random.Random(0)
    contents = [
        *(random_file(rng) for _ in range(8)),
        *(content for _, content in samples.CSV_FILES),
    ]
    files = {f"reviews_{n}.csv": content for n, content in enumerate(contents)}
    delivery = Delivery.from_folder(
        spark, samples.write_files(tmp_path, files), whole_file_bytes=whole_file_bytes
    )
    parsed = [
        plain.CsvFile.parse(0, "reviews", name, content)
        for name, content in files.items()
    ]
    assert_same_rows(
        delivery.files.select("file_name", "encoding", "header"),
        [(file.file_name, file.encoding, file.header) for file in parsed],
    )
    assert_same_rows(
        delivery.records.select("file_name", "record_no", "header", "fields"),
        [
            (file.file_name, n, file.header, record)
            for file in parsed
            for n, record in enumerate(file.records, 1)
        ],
    )


def test_large_field_is_not_truncated(spark, tmp_path):
    value = 'a "quoted", line\n' * 100_000
    content = 'Title,review/text\nAlpha,"' + value.replace('"', '""') + '"\n'
    delivery = Delivery.from_folder(
        spark, samples.write_files(tmp_path, {"reviews.csv": content.encode()})
    )
    assert to_tuples(delivery.table(["review_text"]).select("review_text")) == [
        (value,)
    ]


def test_large_file_is_repartitioned_and_can_be_written_in_order(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    titles = [f"{n} {'x' * 5000}" for n in range(1000)]
    content = "\n".join(["Title", *titles]).encode()
    delivery = Delivery.from_folder(
        spark, samples.write_files(tmp_path / "raw", {"books.csv": content})
    )
    assert delivery.records.select(spark_partition_id()).distinct().count() > 1
    result = clean_files(delivery, str(tmp_path), ["books"], keep_order=True)
    assert result.report == {"books": {"kept": 1000, "skipped": 0}}
    output_titles = [
        record[0]
        for record in csv.reader(read_output_text(tmp_path / "books").splitlines())
    ]
    assert [title for title in output_titles if title != "Title"] == titles


def test_unclosed_quote_preserves_preceding_records(spark, tmp_path):
    folder = samples.write_files(
        tmp_path, {"reviews.csv": b'Title,review/text\nAlpha,good\nBeta,"cut sho'}
    )
    records = Delivery.from_folder(spark, folder).table(["title", "review_text"])
    assert ("Alpha", "good") in to_tuples(records.select("title", "review_text"))


def test_oversized_record_from_unclosed_quote_raises_with_location(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(large_csv, "MAX_RECORD_BYTES", 1000)
    folder = samples.write_files(
        tmp_path, {"reviews.csv": b'Title\nAlpha\n"Beta\n' + b"Gamma\n" * 300}
    )
    with pytest.raises(ValueError, match="Record 2 of reviews.csv is too long"):
        Delivery.from_folder(spark, folder, whole_file_bytes=0)


def test_file_name_and_dataset_are_inferred_from_path(spark, tmp_path):
    names = ["reviews/jan 1+%.csv", "books_7.csv", "misc/x.csv"]
    folder = samples.write_files(
        tmp_path / "in box", dict.fromkeys([*names, "notes.txt"], b"a\n1\n")
    )

    def read_file_metadata(path: str, dataset: str | None = None):
        return Delivery.from_folder(spark, path, dataset).files.select(
            "file_name", "dataset"
        )

    assert_same_rows(
        read_file_metadata(folder), zip(names, ["reviews", "books", "other"])
    )
    assert_same_rows(
        read_file_metadata(f"{folder}/reviews/"), [("jan 1+%.csv", "reviews")]
    )
    assert_same_rows(
        read_file_metadata(f"{folder}/misc/x.csv", "profiles"), [("x.csv", "profiles")]
    )


def test_file_digest_depends_on_content_but_not_on_splits(spark, tmp_path, configure):
    def compute_digest(folder: str, letters: str, whole_file_bytes: int) -> int:
        content = "\n".join(letter * 1000 for letter in letters).encode()
        path = samples.write_files(tmp_path / folder, {"reviews.csv": content})
        delivery = Delivery.from_folder(spark, path, whole_file_bytes=whole_file_bytes)
        return max(prefix_digests(delivery.hashed_records()).collect()).digest

    original = compute_digest("monday", "habba", 10**6)
    assert original not in (
        compute_digest("changed", "habca", 10**6),
        compute_digest("moved", "hbaab", 10**6),
    )
    configure({"spark.sql.files.maxPartitionBytes": 2000})
    assert compute_digest("tuesday", "habba", 0) == original


def test_no_file_is_silently_skipped(spark, tmp_path):
    content = b"Title,review/text\nAlpha,good\n"
    files = {
        "REVIEWS.CSV": content,
        "reviews.csv.gz": gzip.compress(content),
        "ratings.csv": content,
        "reviews.txt": content,
    }
    delivery = Delivery.from_folder(spark, samples.write_files(tmp_path / "raw", files))
    report = clean_files(delivery, str(tmp_path)).report
    assert report["reviews"] == {"kept": 2, "skipped": 0}
    assert report["left_out_for"] == {
        "ratings.csv": "unassigned",
        "reviews.txt": "not_csv",
    }


def test_missing_or_oversized_headers_do_not_widen_shared_schema(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(deliveries, "MAX_COLUMNS", 20)
    files = {
        f"reviews_{n}.csv": ",".join(f"value {n}.{m}" for m in range(10)).encode()
        + b"\nx"
        for n in range(250)
    }
    files["reviews_wide.csv"] = ",".join(["Title", *map(str, range(30))]).encode()
    files["reviews_good.csv"] = b"Title,review/text,note\nAlpha,good,x\n"
    result = clean_files(
        Delivery.from_folder(spark, samples.write_files(tmp_path / "raw", files)),
        str(tmp_path),
    )
    assert result.report["reviews"] == {
        "kept": 251,
        "skipped": 0,
        "files_under_own_header": 251,
    }
    assert {*read_output_text(tmp_path / "reviews").splitlines()} == {
        '"Title","review/text","note"',
        '"Alpha","good","x"',
    }


def test_schema_mismatched_files_are_written_in_full_with_original_header(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cleaning, "RECORDS_PER_PIECE", 2)
    wide_header = ["Title", *map(str, range(2000)), "review/text"]
    output = tmp_path / "out"
    files = {
        "reviews_wide.csv": f'{",".join(wide_header)}\nWide,{"x," * 2000}"a  ""b"""\n'.encode(),
        "reviews_other.csv": b'title,text\n A ,"two\nlines, ""q"""\nB\ntitle,text\nC,c,surplus\nD,d\n',
        "books_twice.csv": b"Title,authors,Title\nA,[Bo],B\n",
        "reviews_good.csv": b"Title,review/text,note\nAlpha,good,x\n",
    }
    result = clean_files(
        Delivery.from_folder(spark, samples.write_files(tmp_path / "raw", files)),
        str(output),
    )
    assert result.report["reviews"] == {
        "kept": 5,
        "skipped": 2,
        "files_under_own_header": 2,
    }
    assert "n_files_left_out" not in result.report
    merged_df = read_csv(spark, str(output / "reviews")).select(
        "Title", "review/text", "note"
    )
    assert_same_rows(merged_df, [("Alpha", "good", "x"), ("Wide", "a 'b'", None)])

    def read_file_output(name: str) -> tuple[list[str], list[tuple]]:
        folder = output / "own_header" / name.partition("_")[0]
        ids = {
            file_name: file_id
            for file_id, file_name in to_tuples(read_csv(spark, f"{folder}_files"))
        }
        df = read_csv(spark, f"{folder}/file_id={ids[name]}")
        return df.columns, sorted(map(tuple, df.collect()))

    assert read_file_output("reviews_wide.csv") == (
        wide_header,
        [("Wide", *"x" * 2000, "a 'b'")],
    )
    assert read_file_output("reviews_other.csv") == (
        ["title", "text"],
        [("A", 'two lines, "q"'), ("B", None), ("D", "d")],
    )
    (books_part_file,) = (output / "own_header" / "books").glob("*/*/part-*")
    assert (
        books_part_file.read_text() == '"Title","authors","Title"\n"A","[\'Bo\']","B"\n'
    )
    clean_files(
        Delivery.from_folder(spark, str(tmp_path / "raw" / "reviews_good.csv")),
        str(output),
        ["reviews"],
    )
    assert not list((output / "own_header" / "reviews").glob("file_id=*"))


def test_quote_state_tracing_does_not_shuffle(spark, tmp_path, capsys):
    content = b"Title,review/text\n" + b'"Alpha","two\nlines, ""quoted"" here"\n' * 1000
    lines = with_scan_position(
        spark.read.text(samples.write_files(tmp_path, {"reviews.csv": content}))
    )
    quote_states = large_csv._trace_quote_states(
        lines.selectExpr(
            "1 file_id", "_split split", "_position position", "value line"
        )
    )
    quote_states.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert quote_states.where("was_open_outside OR open_outside").count() <= 2


@pytest.fixture
def delivery(spark, tmp_path) -> Delivery:
    files = {
        f"{dataset}_{n}.csv": content
        for n, (dataset, content) in enumerate(samples.CSV_FILES)
    }
    return Delivery.from_folder(spark, samples.write_files(tmp_path / "raw", files))


def test_cleaning_writes_all_columns_quoted_and_overwrites_on_rerun(delivery, tmp_path):
    for _ in range(2):
        report = clean_files(delivery, str(tmp_path / "clean")).report
    assert report == {
        "reviews": {"kept": 9, "skipped": 2},
        "books": {"kept": 5, "skipped": 0, "files_under_own_header": 1},
        "profiles": {"kept": 3, "skipped": 0},
        "n_files_left_out": 1,
        "left_out_for": {"notes_9.csv": "unassigned"},
    }
    header, *lines = read_output_text(tmp_path / "clean" / "reviews").splitlines()
    assert sorted(header.split(",")) == [
        '"Title"',
        '"review/score"',
        '"review/text"',
        '"title_2"',
    ]
    records = list(
        csv.DictReader([header, *(line for line in lines if line != header)])
    )
    assert len(records) == 9
    assert {
        "Title": "Alpha",
        "review/score": "4.0",
        "review/text": "bad, 'very' bad",
        "title_2": "",
    } in records
    assert "\"['Lu Mo']\"" in read_output_text(tmp_path / "clean" / "books")


def test_cleaning_writes_header_only_output_for_missing_datasets(spark, tmp_path):
    delivery = Delivery.from_folder(
        spark, samples.write_files(tmp_path / "raw", {"profiles.csv": b"name\nAnn\n"})
    )
    assert clean_files(delivery, str(tmp_path)).report["books"] == {
        "kept": 0,
        "skipped": 0,
    }
    assert read_output_text(tmp_path / "books") == '"Title","authors"\n'


def test_quarantine_contains_skipped_records_with_text(spark, delivery, tmp_path):
    quarantine_bad_records(delivery, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).drop("file_id"),
        [
            ("reviews_0.csv", 3, "too_many_fields", "New,1,good,"),
            ("reviews_1.csv", 2, "repeated_header", "review/text,Title"),
        ],
    )


def test_record_counts_include_first_row_when_header_is_disabled(delivery):
    assert ("reviews", 6, 11) in to_tuples(deliveries.record_counts(delivery))
    assert ("reviews", 6, 16) in to_tuples(
        deliveries.record_counts(delivery, has_header=False)
    )
