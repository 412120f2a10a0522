"""Hadoop file system utilities and scratch space shared by all executors."""

from __future__ import annotations

import os
import re
import stat
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
LOCAL_SCHEME = "file:"

# Entries Spark writes to an output folder: part files, commit and staging files, checksums and partition folders.
_OUTPUT_ENTRY_PATTERN = re.compile(
    r"\.?(part-\d|_(SUCCESS|temporary|started_|committed_))|\.spark-staging-|label=|file_id="
)
_FILE_STATUS_PATTERN = re.compile(
    r"\{path=.*/(.*); isDirectory=(\w+)(?:; length=(\d+))?.*; modification_time=(-?\d+)",
    re.DOTALL,
)
_SCRATCH_SCOPE: ContextVar[ManagedFolder | None] = ContextVar(
    "scratch scope", default=None
)


class FileStatus(NamedTuple):
    is_folder: bool
    size: int
    modified: int

    @classmethod
    def of(cls, status: JavaObject) -> FileStatus:
        return cls(status.isDirectory(), status.getLen(), status.getModificationTime())


@dataclass(frozen=True)
class Location:
    """A file or folder on local disk, HDFS or an object store. The path is never treated as a glob."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._call("exists")

    def is_folder(self) -> bool:
        return self._call("getFileStatus").isDirectory()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._call("getContentSummary").getLength()

    def absolute(self) -> str:
        """Return the fully qualified path, e.g. `file:/data/a 100%.csv`."""
        return self._call("makeQualified").toString()

    def status(self) -> FileStatus:
        return FileStatus.of(self._call("getFileStatus"))

    def statuses(self) -> dict[str, FileStatus]:
        """Return the status of each entry in this folder, keyed by name."""
        if (local_statuses := _list_local_statuses(self.path)) is not None:
            return local_statuses
        listing = self._call("listStatus")
        matches = [
            _FILE_STATUS_PATTERN.search(entry)
            for entry in _java_array_to_strings(self.spark, listing)
        ]
        if not all(matches):
            # Some file systems, such as federated ones, omit fields from the status string, so query each entry.
            return {
                status.getPath().getName(): FileStatus.of(status) for status in listing
            }
        entries = (match.groups() for match in matches)
        return {
            name: FileStatus(is_dir == "true", int(size or 0), int(mtime))
            for name, is_dir, size, mtime in entries
        }

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it doesn't exist."""
        return sorted(self.statuses()) if self.exists() else []

    def bytes_at(self, offset: int, n_bytes: int) -> bytes:
        """Read `n_bytes` starting at `offset`, or fewer at the end of the file."""
        if (qualified_path := self.absolute()).startswith(LOCAL_SCHEME):
            # Bypass Hadoop's checksum verification, since local checksums go stale when a file is appended to.
            with open(qualified_path.removeprefix(LOCAL_SCHEME), "rb") as file:
                file.seek(offset)
                return file.read(n_bytes)
        with closing(self._call("open")) as stream:
            stream.seek(offset)
            return bytes(stream.readNBytes(n_bytes))

    def touch(self) -> None:
        """Create an empty file. This is atomic on every file system, so the file can serve as a commit marker."""
        self._call("create", False).close()

    def new_folder(self, prefix: str) -> ManagedFolder:
        """Create a uniquely named subfolder."""
        folder = ManagedFolder(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path)
        folder._call("mkdirs")
        return folder

    def _call(self, method: str, *args):
        # Hadoop would parse the text before the colon in `reviews 10:30.csv` as a URI scheme.
        literal_path = (
            f"./{self.path}" if re.match(r"[^/]*:(?!/)", self.path) else self.path
        )
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(literal_path)
        file_system = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return getattr(file_system, method)(path, *args)


class ManagedFolder(Location):
    """A folder created by this run. These are the only folders the library deletes."""

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def remove(self) -> None:
        self._call("delete", True)

    def remove_on_exit(self) -> None:
        self._call("deleteOnExit")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder below `spark.checkpoint.dir` that lasts until the application, or a `scratch_scope`, ends."""
    if scope := _SCRATCH_SCOPE.get():
        return scope.new_folder(purpose).path
    return _create_app_scoped_folder(spark, purpose)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created within the block on exit, so they don't accumulate in streaming jobs."""
    folder = Location(spark, _get_scratch_root(spark)).new_folder("quillgauge-scope")
    token = _SCRATCH_SCOPE.set(folder)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        folder.remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to storage that survives executor loss, preserving its partitioning."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(
            _create_app_scoped_folder(spark, "checkpoints")
        )
    return df.checkpoint()


def literal_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader with globbing disabled, so `reviews[1]` is a literal path and doesn't match `reviews1`."""
    return spark.read.option("__globPaths__", False)


def input_files(df: DataFrame) -> list[str]:
    """Return the same paths as `DataFrame.inputFiles`, but faster for scans of many files."""
    return _java_array_to_strings(df.sparkSession, df._jdf.inputFiles())


def overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites previous output at `path`. Raise ValueError if the path contains anything else."""
    if unexpected := [
        name
        for name in Location(df.sparkSession, path).names()
        if not _OUTPUT_ENTRY_PATTERN.match(name)
    ]:
        raise ValueError(
            f"{path} holds {unexpected[0]!r}, which isn't from an earlier run; choose another output folder"
        )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def save(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet, overwriting any previous output, and return the data read back."""
    overwrite_writer(df, path).parquet(path)
    return literal_reader(df.sparkSession).schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Save to scratch space and read back. Unlike a checkpoint, the copy is compressed and has accurate size statistics."""
    return save(df, f"{create_scratch_folder(df.sparkSession, 'step')}/rows")


def _list_local_statuses(path: str) -> dict[str, FileStatus] | None:
    """List a local folder as Hadoop would, without its per-file overhead. Return None for unsupported paths."""
    if not re.match(rf"{LOCAL_SCHEME}/(?!/)", path):
        return None
    try:
        with os.scandir(os.path.normpath(path.removeprefix(LOCAL_SCHEME))) as entries:
            stats_by_name = {entry.name: entry.stat() for entry in entries}
    except OSError:
        return None
    # Python and the JVM may decode non-ASCII names differently.
    if not all(map(str.isascii, stats_by_name)):
        return None
    statuses = {}
    for name, entry_stat in stats_by_name.items():
        if not (name.startswith(".") and name.endswith(".crc")):
            is_folder = stat.S_ISDIR(entry_stat.st_mode)
            statuses[name] = FileStatus(
                is_folder,
                0 if is_folder else entry_stat.st_size,
                entry_stat.st_mtime_ns // 10**6,
            )
    return statuses


def _java_array_to_strings(spark: SparkSession, array: JavaArray) -> list[str]:
    """Convert a Java array to strings, joining them in the JVM since per-element calls take minutes on large arrays."""
    return list(
        filter(
            None,
            spark._jvm.scala.Predef.genericWrapArray(array).mkString("\0").split("\0"),
        )
    )


def _create_app_scoped_folder(spark: SparkSession, purpose: str) -> str:
    folder = Location(spark, _get_scratch_root(spark)).new_folder(
        f"quillgauge-{purpose}"
    )
    folder.remove_on_exit()
    return folder.path


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()
