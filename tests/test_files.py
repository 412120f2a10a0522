"""Test listing and reading files with special characters in their names. All files, even corrupt ones, are synthetic."""

import gzip
import os
import random
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql import DataFrameReader

from quillgauge.jobs.counting import count_by_dataset, count_by_file
from quillgauge.sources import files as file_sets
from quillgauge.sources import text_files
from quillgauge.sources.delivery import Delivery
from quillgauge.sources.files import SIZE, FileSet
from quillgauge.sources.quoted_csv import read_columns, write_csv
from quillgauge.sources.storage import Location
from tests import samples
from tests.helpers import assert_same_rows, to_tuples

FILE_NAMES = [
    *(
        "r1.csv",
        "r[1].csv",
        "r{1,2}.csv",
        "r*.csv",
        "r?.csv",
        "r\\1.csv",
        "r 10:30.csv",
        "r 100%.csv",
        "r%31.csv",
    ),
    *(
        "a+b#c.csv",
        "é 梦.csv",
        "two\nlines.csv",
        "x; isDirectory=true.csv",
        "${user.name}.csv",
        "d:1/r.csv",
    ),
    *(
        "_r.csv",
        ".r.csv",
        "_k=v.csv",
        "_metadata.csv",
        "_d/r.csv",
        "k=v/.d/_r [1]:é%+${user.name}.csv",
        "_r.csv.gz",
    ),
]


@pytest.fixture(scope="module")
def inbox(tmp_path_factory) -> str:
    """Create an input directory where file n holds the single record n, alongside Spark's marker and temp files."""
    contents = {name: f"name\n{n}\n".encode() for n, name in enumerate(FILE_NAMES)}
    contents["_r.csv.gz"] = gzip.compress(contents["_r.csv.gz"])
    spark_artifacts = dict.fromkeys(
        ["_SUCCESS", ".r1.csv.crc", "_temporary/0/part-0.csv"], b"name\nlitter\n"
    )
    return samples.write_files(
        tmp_path_factory.mktemp("names") / "_in [1]", contents | spark_artifacts
    )


def test_listing_includes_all_files_and_preserves_input_path(spark, inbox):
    for root in (inbox, f"{inbox}/../_in [1]", f"file://{inbox}"):
        listed = FileSet.of(spark, root).files
        assert sorted((file.name, file.path) for file in listed) == sorted(
            (name, f"{root}/{name}") for name in FILE_NAMES
        )
        assert all(
            file.size == Path(inbox, file.name).stat().st_size for file in listed
        )


def test_colon_in_relative_path_is_not_parsed_as_uri_scheme(spark):
    assert (
        Location(spark, "reviews 10:30.csv").absolute().endswith("/reviews 10:30.csv")
    )


@pytest.mark.parametrize(
    "whole_file_bytes", [10**6, 0], ids=["whole files", "split files"]
)
def test_reads_each_file_in_directory_exactly_once(
    spark, inbox, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(file_sets, "_MOUNTS_PER_VIEW", 4)
    records = Delivery.from_folder(
        spark, inbox, whole_file_bytes=whole_file_bytes
    ).records
    assert_same_rows(
        records.select("file_name", "fields"),
        [(name, [str(n)]) for n, name in enumerate(FILE_NAMES)],
    )


@pytest.mark.parametrize(
    ("given", "left_out", "expected"),
    [
        ([""], "", ["", "2/_d/"]),
        (["1/x", "", "2/c"], "", ["", "2/_d/"]),
        ([""], "1/b", ["1/a", "1/x/", "2/", "2/_d/"]),
        (["1/a", "2"], "2/_d/e", ["1/a", "2/c"]),
    ],
)
def test_passes_directories_to_spark_where_possible(
    spark, tmp_path, monkeypatch, given, left_out, expected
):
    names = ["1/a", "1/b", "1/x/a", "2/c", "2/_d/e", "2/_metadata.csv", ".f"]
    loaded = []
    load = DataFrameReader.load
    root = samples.write_files(tmp_path / "in", {name: name.encode() for name in names})
    monkeypatch.setattr(
        DataFrameReader,
        "load",
        lambda *args, **kwargs: loaded.append(args[1]) or load(*args, **kwargs),
    )
    files = FileSet.of(spark, *(f"{root}/{path}" for path in given))
    lines = files.where(lambda file: file.location != f"file:{root}/{left_out}").read(
        "text"
    )
    assert_same_rows(
        lines,
        [
            (name,)
            for name in names
            if name.startswith(tuple(given)) and name != left_out
        ],
    )
    assert loaded[0] == [f"file:{root}/{path}" for path in expected]


@pytest.fixture
def bracketed(spark, tmp_path) -> FileSet:
    """Create 60 files with glob-like names. Each has an empty sibling, so it is passed to Spark individually."""
    contents = {f"{n}/a[1].csv": str(n).encode() for n in range(60)} | {
        f"{n}/a1.csv": b"" for n in range(60)
    }
    return FileSet.of(spark, samples.write_files(tmp_path / "in", contents))


def test_many_glob_like_paths_are_each_resolved_once(bracketed):
    lines = bracketed.read("text")
    assert (
        lines._jdf.queryExecution().analyzed().relation().location().rootPaths().size()
        == 60
    )
    assert_same_rows(lines, [(str(n),) for n in range(60)])


def test_path_listing_limits_task_count_and_preserves_session_config(spark, bracketed):
    context = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    original_conf = spark.conf.getAll
    context.setLocalProperty("spark.jobGroup.id", "looking up")
    try:
        bracketed.read("text")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    (job,) = map(tracker.getJobInfo, tracker.getJobIdsForGroup("looking up"))
    assert [tracker.getStageInfo(stage).numTasks for stage in job.stageIds] == [
        2 * context.defaultParallelism
    ]
    assert spark.conf.getAll == original_conf


def test_many_explicit_paths_with_special_characters_are_each_read_once(
    spark, inbox, monkeypatch
):
    monkeypatch.setattr(file_sets, "_LITERAL_PATHS", 1)
    monkeypatch.setattr(file_sets, "_INLINE_FILES", 1)
    delivery = Delivery.read_once(
        FileSet.of(spark, *(f"{inbox}/{name}" for name in FILE_NAMES))
    )
    records_with_paths = delivery.records.join(delivery.origins, "file_id").select(
        "path", "fields"
    )
    assert_same_rows(
        records_with_paths,
        [(f"{inbox}/{name}", [str(n)]) for n, name in enumerate(FILE_NAMES)],
    )


def test_directories_are_listed_concurrently(spark, tmp_path, monkeypatch):
    names = [f"{n}/r.csv" for n in range(4)]
    barrier = Barrier(4, timeout=30)
    original_statuses = Location.statuses

    def list_after_barrier(folder: Location):
        if folder.path[-2] == "/":
            barrier.wait()
        return original_statuses(folder)

    monkeypatch.setattr(Location, "statuses", list_after_barrier)
    root = samples.write_files(tmp_path / "in", dict.fromkeys(names, b"h\n"))
    assert [file.name for file in FileSet.of(spark, root).files] == names


def test_unfinished_detects_missing_trailing_newline_or_growth_since_listing(
    spark, tmp_path
):
    contents = {
        "done": b"a\n",
        "cut 10:30": b"a\nb",
        "grows": b"a\n",
        "empty": b"",
        "a.gz": gzip.compress(b"a"),
    }
    files = FileSet.of(spark, samples.write_files(tmp_path / "in", contents))
    (tmp_path / "in/grows").write_bytes(b"a\nb\n")
    assert [file.name for file in files.unfinished().files] == ["cut 10:30", "grows"]


def test_lists_and_reads_viewfs_paths(spark, tmp_path):
    root = samples.write_files(tmp_path / "in", {"r.csv": b"ab\n"})
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.ends.link./in", f"file://{root}"
    )
    assert Location(spark, "viewfs://ends/in/r.csv").bytes_at(1, 5) == b"b\n"
    assert_same_rows(FileSet.of(spark, "viewfs://ends/in").read("text"), [("ab",)])


def test_read_lines_treats_paths_literally(spark, inbox):
    for n, name in enumerate(FILE_NAMES):
        assert text_files.read_lines(spark, f"{inbox}/{name}").collect() == [
            ("name",),
            (str(n),),
        ]


def test_row_ids_follow_file_name_order(spark, inbox):
    expected = [
        (row_id, str(FILE_NAMES.index(name)))
        for row_id, name in enumerate(sorted(FILE_NAMES), 1)
    ]
    assert_same_rows(
        read_columns(spark, inbox, ["author_name"], ordered=True), expected
    )


def test_hidden_files_support_splitting_and_pruning(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 1000,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    lines = FileSet.at(
        spark, samples.write_files(tmp_path, {"_big.csv": b"123456789\n" * 400})
    ).lines()
    assert (lines.count(), lines.rdd.getNumPartitions()) == (400, 4)
    assert lines.where(f"{SIZE} < 4000").rdd.getNumPartitions() == 0


def test_every_file_is_counted_once_or_reported(spark, tmp_path):
    valid_csv = b"a\n1\n2\n"
    truncated_gzip = gzip.compress(
        b"a\n" + random.Random(0).randbytes(50_000).hex("\n", 9).encode()
    )[:-5000]
    contents = {
        "books.csv": valid_csv,
        "empty.csv": b"",
        "none.csv.gz": gzip.compress(b""),
        "notes.txt": valid_csv,
    }
    contents |= {
        "named.txt": valid_csv,
        "_cut.csv.gz": truncated_gzip,
        "gone.csv": valid_csv,
        "_gone.csv": valid_csv,
    }
    folder = samples.write_files(tmp_path / "reviews", contents)
    Path(folder, "link.csv").symlink_to("nowhere")
    os.mkfifo(f"{folder}/pipe.csv")
    files = FileSet.of(
        spark,
        folder,
        f"{folder}/./books.csv",
        f"{folder}/named.txt",
        f"{folder}/absent.csv",
    )
    outcome = count_by_file(files)
    problems = {"notes.txt": "not_csv", "absent.csv": "missing"}
    problems |= dict.fromkeys(["_cut.csv.gz", "link.csv", "pipe.csv"], "unreadable")
    counts = dict.fromkeys(["books.csv", "named.txt", "gone.csv", "_gone.csv"], 2) | {
        "empty.csv": 0,
        "none.csv.gz": 0,
    }
    assert_same_rows(
        outcome.table.select("path", "n_records", "problem"),
        [
            (f"{folder}/{name}", counts.get(name), problems.get(name))
            for name in counts | problems
        ],
    )
    assert outcome.report["left_out_for"] == {
        f"{folder}/{name}": problem for name, problem in problems.items()
    }
    uncompressed_files = files.where(lambda file: "gz" not in file.name)
    assert_same_rows(
        count_by_dataset(uncompressed_files).table, [("books", 1, 2), ("reviews", 4, 6)]
    )


def test_all_failing_files_are_excluded_after_one_failed_read(spark, tmp_path):
    folder = samples.write_files(
        tmp_path, dict.fromkeys(["a", "b", "_c", "d"], b"line\n")
    )
    attempts = []

    def count_lines(files: FileSet) -> tuple[int, dict]:
        lines = files.lines()
        if not attempts:
            for name in ("b", "_c", "d"):
                (tmp_path / name).unlink()
        attempts.append(files)
        return lines.count(), {file.name: file.problem for file in files.files}

    n_lines, problems = FileSet.at(spark, folder).despite_faults(count_lines)
    assert (n_lines, len(attempts)) == (1, 2)
    assert [name for name, problem in problems.items() if not problem] == ["a"]


def test_read_columns_raises_on_file_being_copied(spark, tmp_path):
    samples.write_files(
        tmp_path, {"a.csv": b"name\nAnn\n", "b.csv._COPYING_": b"name\nB"}
    )
    with pytest.raises(ValueError, match="b.csv._COPYING_ is being copied"):
        read_columns(spark, str(tmp_path), ["author_name"])


def test_fingerprint_includes_hidden_files(spark, tmp_path):
    fingerprints = set()
    for name, content in [
        ("a.csv", b"a"),
        ("_b.csv", b"b"),
        ("_b.csv", b"bb"),
        ("c.csv", b""),
    ]:
        fingerprints.add(
            FileSet.at(
                spark, samples.write_files(tmp_path, {name: content})
            ).fingerprint()
        )
    assert len(fingerprints) == 4


def test_write_csv_treats_path_literally_and_never_overwrites_hidden_files(
    spark, tmp_path
):
    write_csv(spark.range(5, 6), f"{tmp_path}/out1")
    assert to_tuples(write_csv(spark.range(1), f"{tmp_path}/out[1]")) == [(0,)]
    with pytest.raises(ValueError, match="choose another output folder"):
        write_csv(
            spark.range(1),
            samples.write_files(tmp_path / "in", {"_reviews.csv": b"Title\n"}),
        )
