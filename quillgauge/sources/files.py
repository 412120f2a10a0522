"""Read exactly the files in a listing with Spark's built-in readers, on any Hadoop file system.

Spark skips files whose names start with `_` or `.`, even when they are passed explicitly. These files are mounted under
an alias in a Hadoop ViewFs that exists only in the reader's options. Nothing is copied or renamed, and the files are
split across tasks as usual.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate, batched, compress
from urllib.parse import quote, unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    substring_index,
    unhex,
    url_decode,
)
from pyspark.sql.types import StructType

from quillgauge.sources.listing import (
    MISSING,
    MAX_CONCURRENT_REQUESTS,
    UNREADABLE,
    File,
    list_files,
)
from quillgauge.sources.storage import (
    LOCAL_SCHEME,
    Location,
    input_files,
    literal_reader,
    materialize,
)

LOCATION = "_metadata.file_path"
SIZE = "_metadata.file_size"
COMPRESSED = r"\.(?:gz|bz2|deflate|zst)"

_LISTING_TYPES = [
    pa.string(),
    pa.string(),
    pa.string(),
    pa.int64(),
    pa.int64(),
    pa.bool_(),
    pa.string(),
]
_HIDDEN = re.compile(r"(?:\A|/)[_.]|\._COPYING_\Z")
# Spark doesn't skip a file like `_a=b.csv`, because the name looks like a partition directory.
_SEEMINGLY_HIDDEN = re.compile(r"/_[^/=]*=[^/]*\Z")
_VIEW = "viewfs://quillgauge-"
_MOUNTS_PER_VIEW = 2000
_VIEWS_AT_ONCE = 4
_PATTERN_SIGN = re.compile(r"[\\*?\[\]{}]")
# Maximum paths per scan with globbing disabled. Spark's listing cost is quadratic for paths that look like globs.
_LITERAL_PATHS = 16
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Larger listings are materialized so the driver doesn't hold a copy for each reference in a query plan.
_INLINE_FILES = 2000
# Hadoop's local checksum files don't support file names with a colon, and go stale when a file grows.
_WITHOUT_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
_NOT_FOUND = re.compile(r"\[PATH_NOT_FOUND\]|FileNotFoundException")
_FAILED_READ = re.compile(
    r"\[FAILED_READ_FILE\S*\] Encountered error while reading file (\S+)\.\s"
)


@dataclass(frozen=True)
class FileSet:
    """A listing of `files`, plus the `folders` that Spark can load without picking up any other files.

    Spark looks up every input path, so it is given the topmost of those folders. Only siblings of an excluded file
    are passed individually, which limits the overhead of one excluded file among millions to its own folder.
    """

    spark: SparkSession
    files: tuple[File, ...]
    folders: frozenset[str] = frozenset()

    @classmethod
    def of(cls, spark: SparkSession, *paths: str) -> FileSet:
        """List the paths recursively and deduplicate, attributing each file to the first path that includes it."""
        by_location: dict[str, File] = {}
        for file in list_files([Location(spark, path) for path in paths]):
            first = by_location.setdefault(file.location, file)
            if not file.is_in_folder:
                by_location[file.location] = first._replace(is_in_folder=False)
        files = tuple(sorted(by_location.values()))
        parents = {
            (file.base, _parent_folder(file.location))
            for file in files
            if file.is_in_folder
        }
        folders = {
            folder
            for base, parent in parents
            for folder in _ancestor_folders(parent)
            if folder.startswith(base)
        }
        # Empty files are never scanned, but loading their folder would pick them up if they grew after listing.
        special_files = (
            file
            for file in files
            if file.problem or not file.size or _SEEMINGLY_HIDDEN.search(file.location)
        )
        return cls(
            spark,
            files,
            frozenset(
                folders - _all_ancestor_folders(file.location for file in special_files)
            ),
        )

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> FileSet:
        """List the files at a single path, raising `ValueError` if it doesn't exist."""
        file_set = cls.of(spark, path)
        if any(file.problem == MISSING for file in file_set.files):
            raise ValueError(f"Path does not exist: {path}")
        return file_set

    @property
    def readable(self) -> list[File]:
        return [file for file in self.files if not file.problem]

    def where(self, predicate: Callable[[File], object]) -> FileSet:
        return self._with(tuple(filter(predicate, self.files)))

    def set_aside(self, locations: Collection[str], problem: str) -> FileSet:
        """Flag the given files with `problem`, so they stay in the listing but are not read."""
        flagged = (
            file._replace(problem=problem) if file.location in locations else file
            for file in self.files
        )
        return self._with(tuple(flagged))

    def unseen(self, seen: DataFrame) -> FileSet:
        """Return the files that have a problem or no match in `seen` on `location`, `size` and `modified`."""
        unmatched = self.table().join(
            seen, ["location", "size", "modified"], "left_anti"
        )
        locations = set(unmatched.select("location").toArrow()["location"].to_pylist())
        return self.where(lambda file: file.location in locations or file.problem)

    def unfinished(self) -> FileSet:
        """Return the files that may end mid-line: they lack a trailing newline or have changed size since listing."""

        def is_incomplete(file: File) -> bool:
            try:
                return (
                    Location(self.spark, file.location).bytes_at(file.size - 1, 2)
                    != b"\n"
                )
            except (Py4JJavaError, OSError):
                return True

        # Truncated compressed files fail on read, so they need no check here.
        uncompressed = [
            file for file in self.readable if file.size and not is_compressed(file.name)
        ]
        with ThreadPoolExecutor(MAX_CONCURRENT_REQUESTS) as pool:
            return self._with(
                tuple(compress(uncompressed, pool.map(is_incomplete, uncompressed)))
            )

    def in_batches(self, max_bytes: int) -> Iterator[FileSet]:
        """Yield batches of consecutive files totaling at most `max_bytes`. A larger file gets its own batch."""
        batch, batch_bytes = [], 0
        for file in self.files:
            if batch and batch_bytes + file.size > max_bytes:
                yield self._with(tuple(batch))
                batch, batch_bytes = [], 0
            batch.append(file)
            batch_bytes += file.size
        if batch:
            yield self._with(tuple(batch))

    def fingerprint(self) -> str:
        """Return a short metadata digest that changes when a file is added, removed or modified. No file is read."""
        digest = hashlib.blake2b(digest_size=8)
        for file in self.files:
            digest.update(
                repr((file.location, file.size, file.modified, file.problem)).encode()
            )
        return f"{len(self.files)}-{digest.hexdigest()}"

    def table(self) -> DataFrame:
        """Return the listing as a DataFrame with one column per `File` field."""
        columns = [
            pa.array([file[i] for file in self.files], dtype)
            for i, dtype in enumerate(_LISTING_TYPES)
        ]
        listing = self.spark.createDataFrame(pa.table(columns, list(File._fields)))
        return listing if len(self.files) <= _INLINE_FILES else materialize(listing)

    def read(
        self, file_format: str, schema: StructType | str | None = None, **options
    ) -> DataFrame:
        """Read all files in the given Spark format, failing if any file is unreadable."""
        self.require_all()
        return reduce(
            DataFrame.unionByName,
            (df for df, _ in self._loads(file_format, schema, options)),
        )

    def scan(
        self, file_format: str, schema: StructType | str | None = None, **options
    ) -> DataFrame:
        """Scan the readable files, adding a `_metadata` column for `LOCATION`, `SIZE` and `with_scan_position`.

        Filters on that column prune files, so Spark never opens them.
        """

        def with_metadata(rows: DataFrame, location: Column) -> DataFrame:
            metadata_cols = (
                col(f"_metadata.{name}").alias(name)
                for name in ("file_size", "file_block_start")
            )
            return rows.select(
                "*",
                struct(location.alias("file_path"), *metadata_cols).alias("_metadata"),
            )

        return reduce(
            DataFrame.union,
            (
                with_metadata(*load)
                for load in self._loads(file_format, schema, options)
            ),
        )

    def lines(self, **options) -> DataFrame:
        """Scan plain and compressed files as undecoded lines."""
        return self.scan("text", lineSep="\n", **options)

    def require_all(self) -> FileSet:
        if bad_file := next((file for file in self.files if file.problem), None):
            raise ValueError(f"{bad_file.path} is {bad_file.problem.replace('_', ' ')}")
        return self

    def despite_faults[T](self, action: Callable[[FileSet], T]) -> T:
        """Run `action`, retrying without the missing or unreadable files whenever Spark fails on one.

        Unlike `ignoreCorruptFiles`, this preserves Spark's task retries and never treats a partial read as complete.
        """
        file_set = self
        while True:
            try:
                return action(file_set)
            except (Py4JJavaError, PySparkException) as error:
                if (retry_set := file_set._without_causes(error)) is file_set:
                    raise
                file_set = retry_set

    def _without_causes(self, error: Exception) -> FileSet:
        """Flag the file that caused the error, along with any others that are missing or can't be opened."""
        failed_file = get_failed_file(error)
        if not failed_file and not _NOT_FOUND.search(str(error)):
            return self
        locations = {file.location for file in self.readable}
        folders = {location.rpartition("/")[0] for location in locations}
        existing = {
            f"{folder}/{name}"
            for folder in folders
            for name in Location(self.spark, f"{folder}/").names()
        }
        file_set = self.set_aside(locations - existing, MISSING)
        if failed_file not in locations & existing:
            return file_set
        return file_set.set_aside(
            {
                failed_file,
                *(() if is_compressed(failed_file) else file_set._unopenable()),
            },
            UNREADABLE,
        )

    def _unopenable(self) -> list[str]:
        """Find non-empty files that yield no lines, using a single scan rather than one failed job per file."""
        larger_than_bom = self.where(
            lambda file: file.size > 3
            and not (file.problem or is_compressed(file.name))
        )
        opened = (
            larger_than_bom.lines(ignoreCorruptFiles=True, ignoreMissingFiles=True)
            .select(LOCATION)
            .distinct()
        )
        return (
            larger_than_bom.table()
            .select("location")
            .subtract(opened)
            .toArrow()["location"]
            .to_pylist()
        )

    def _with(self, files: tuple[File, ...]) -> FileSet:
        if files == self.files:
            return self
        excluded = (file.location for file in set(self.files) - set(files))
        return replace(
            self, files=files, folders=self.folders - _all_ancestor_folders(excluded)
        )

    def _load_as_listed(
        self, locations: list[str], load: Callable[..., DataFrame]
    ) -> list[DataFrame]:
        """Load files by folder, except for folders where files were added or removed after listing."""
        scans = [
            load(*request)
            for request in _plan_reads(
                self.spark, sorted(set(map(self._path_to, locations)))
            )
        ]
        if not self.folders:
            return scans
        discovered = {_uri_to_location(uri) for df in scans for uri in input_files(df)}
        added = discovered - {file.location for file in self.files}
        removed = set(locations) - discovered
        unchanged = self.folders - _all_ancestor_folders(added | removed)
        return (
            scans
            if unchanged == self.folders
            else replace(self, folders=unchanged)._load_as_listed(locations, load)
        )

    def _path_to(self, location: str) -> str:
        """Return the topmost of the `folders` from which Spark discovers this file, or else the file's location."""
        candidates = (
            folder for folder in _ancestor_folders(location) if folder in self.folders
        )
        return next(
            (
                folder
                for folder in candidates
                if not is_hidden(location.removeprefix(folder))
            ),
            location,
        )

    def _loads(
        self, file_format: str, schema: StructType | str | None, options: dict
    ) -> Iterator[tuple[DataFrame, Column]]:
        """Yield (scan, file location expression) pairs that together cover the readable files."""
        read_options = {
            "recursiveFileLookup": True,
            "ignoreCorruptFiles": False,
            "ignoreMissingFiles": False,
        } | options
        visible, hidden = [], []
        for file in (file for file in self.readable if file.size):
            (hidden if is_hidden(file.location.rpartition("/")[2]) else visible).append(
                file.location
            )
        if any(file.location.startswith(LOCAL_SCHEME) for file in self.files):
            read_options |= _WITHOUT_CHECKSUMS

        def load(
            reader: DataFrameReader, paths: list[str], **extra_options: str
        ) -> DataFrame:
            return reader.load(
                paths, file_format, schema, **read_options, **extra_options
            )

        def load_via_viewfs(locations: Collection[str]) -> DataFrame:
            view_uri = f"{_VIEW}{uuid.uuid4().hex}"
            link_prefix = f"fs.viewfs.mounttable.{view_uri.partition('//')[2]}.link./"
            mounts = {
                link_prefix + _location_alias(location): quote(location, safe="/:@")
                for location in locations
            }
            return load(
                literal_reader(self.spark),
                [f"{view_uri}/{_location_alias(location)}" for location in locations],
                **mounts,
            )

        with (
            _limit_listing_parallelism(self.spark),
            ThreadPoolExecutor(_VIEWS_AT_ONCE) as pool,
        ):
            scans = self._load_as_listed(visible, load) if visible or not hidden else []
            viewfs_scans = list(
                pool.map(load_via_viewfs, batched(hidden, _MOUNTS_PER_VIEW))
            )
        hex_location = substring_index(substring_index(LOCATION, "/", -1), ".", 1)
        yield from ((df, decode_file_uri(col(LOCATION))) for df in scans)
        yield from ((df, unhex(hex_location).cast("string")) for df in viewfs_scans)


def is_hidden(name: str) -> bool:
    """Check whether Spark may skip a file with this relative name when listing a folder."""
    return bool(_HIDDEN.search(name))


def is_compressed(name: str) -> bool:
    return bool(re.search(rf"{COMPRESSED}\Z", name))


def decode_file_uri(uri: Column) -> Column:
    """Percent-decode a Spark file URI, preserving literal plus signs."""
    return url_decode(F.replace(uri, lit("+"), lit("%2B")))


def get_failed_file(error: Exception) -> str | None:
    """Return the file location from a Spark `FAILED_READ_FILE` error, or None for any other error."""
    if not (match := _FAILED_READ.search(str(error))):
        return None
    if match[1].startswith(_VIEW):
        return bytes.fromhex(match[1].rpartition("/")[2].partition(".")[0]).decode()
    return _uri_to_location(match[1])


def with_scan_position(rows: DataFrame) -> DataFrame:
    """Add `_file`, `_split` and `_position` to a scan. The position increases monotonically within a split."""
    split = col("_metadata.file_block_start")
    return rows.withColumns(
        {
            "_file": col(LOCATION),
            "_split": split,
            "_position": monotonically_increasing_id(),
        }
    )


def add_file_row_numbers(df: DataFrame, column: str) -> DataFrame:
    """Number each file's rows from 1, given the output of `with_scan_position`. Only one row per split is sorted."""
    splits = df.groupBy("_file", "_split").agg(
        count("*").alias("size"), F.max("_position").alias("last")
    )
    offset = F.sum("size").over(Window.partitionBy("_file").orderBy("_split")) - col(
        "last"
    )
    # Materialize the offsets so Spark knows their size and can broadcast them if they are small.
    with_offsets = df.join(
        materialize(splits.select("_file", "_split", offset.alias("_shift"))),
        ["_file", "_split"],
    )
    return with_offsets.withColumn(column, col("_position") + col("_shift")).drop(
        "_split", "_position", "_shift"
    )


def _plan_reads(
    spark: SparkSession, paths: list[str]
) -> Iterator[tuple[DataFrameReader, list[str]]]:
    """Yield (reader, paths) pairs that together read exactly the given paths.

    The literal reader re-lists all its paths for each path that looks like a glob, and the driver retains every
    result. Long path lists are therefore escaped and passed to the default reader. Hadoop can't match a glob with a
    colon in a path component, so those paths go to the literal reader in small batches.
    """
    if len(paths) <= _LITERAL_PATHS:
        yield literal_reader(spark), paths
        return
    escaped, literal = [], []
    for path in paths:
        if _PATTERN_SIGN.search(path) and ":" in re.sub(
            r"\A[^/]*(?://[^/]*)?", "", path
        ):
            literal.append(path)
        else:
            escaped.append(_PATTERN_SIGN.sub(r"\\\g<0>", path))
    if escaped:
        yield spark.read, escaped
    yield from (
        (literal_reader(spark), list(batch))
        for batch in batched(literal, _LITERAL_PATHS)
    )


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Limit file listing to two tasks per core instead of one per path, unless the session already sets a limit."""
    if spark.conf.get(_LISTING_TASKS, None):
        yield
        return
    spark.conf.set(_LISTING_TASKS, 2 * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_TASKS)


def _uri_to_location(uri: str) -> str:
    return unquote(uri).replace(":///", ":/", 1)


def _parent_folder(location: str) -> str:
    return location[: location.rfind("/") + 1]


def _ancestor_folders(location: str) -> Iterator[str]:
    """Return every slash-terminated prefix of a location, shortest first."""
    return accumulate(f"{name}/" for name in location.split("/")[:-1])


def _all_ancestor_folders(locations: Iterable[str]) -> set[str]:
    return {
        folder
        for parent in set(map(_parent_folder, locations))
        for folder in _ancestor_folders(parent)
    }


def _location_alias(location: str) -> str:
    """Hex-encode a location as a mount name, keeping any compression extension so Spark can detect the codec."""
    return location.encode().hex() + (
        f".{location.rpartition('.')[2]}" if is_compressed(location) else ""
    )
