"""List files recursively without globbing, including hidden files and paths that can't be listed.

Spark's own listing treats paths as globs and silently skips names that start with `_` or `.`. This module queries the
file system directly, listing folders concurrently. It skips only the metadata and temporary files that tools create.
"""

import os
import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from py4j.protocol import Py4JJavaError

from quillgauge.sources.storage import LOCAL_SCHEME, Location

MISSING = "missing"
UNREADABLE = "unreadable"
BEING_COPIED = "being_copied"
# Object stores have tens of milliseconds of latency per request, but handle concurrent requests well.
MAX_CONCURRENT_REQUESTS = 16

# Spark and Hadoop markers, checksums and staging output, plus macOS folder metadata.
_IGNORED_NAME_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\.spark-staging-.*|\..+\.crc|\.DS_Store",
    re.DOTALL,
)
_COPYING_SUFFIX = "._COPYING_"


class File(NamedTuple):
    """A listing entry with an absolute `location`, the `path` as given, and a `name` relative to the listed path.

    All three are unescaped. Entries with a `problem` are not read; these include folders that can't be listed.
    """

    location: str
    path: str
    name: str
    size: int = 0
    modified: int = 0
    is_in_folder: bool = False
    problem: str | None = None

    @property
    def base(self) -> str:
        """The location of the folder that `name` is relative to, with a trailing slash."""
        return self.location.removesuffix(self.name)


class _ListingResult(NamedTuple):
    """The result of one listing request: the files found and the folders still to be listed."""

    files: list[File]
    folders: list[File]


def list_files(roots: Sequence[Location]) -> list[File]:
    """List the files at or under each root breadth-first, returning them in the order of the roots."""
    files_by_root: list[list[File]] = [[] for _ in roots]
    with ThreadPoolExecutor(MAX_CONCURRENT_REQUESTS) as pool:
        root_indices, results = range(len(roots)), list(pool.map(_stat_root, roots))
        while results:
            pending = []
            for root_idx, result in zip(root_indices, results):
                files_by_root[root_idx] += result.files
                pending += [(root_idx, folder) for folder in result.folders]
            root_indices = [root_idx for root_idx, _ in pending]
            results = list(
                pool.map(
                    _list_folder,
                    (roots[i] for i in root_indices),
                    (folder for _, folder in pending),
                )
            )
    return [file for root_files in files_by_root for file in root_files]


def _stat_root(root: Location) -> _ListingResult:
    location = root.absolute()
    entry = File(location, root.path, location.rpartition("/")[2])
    try:
        status = root.status() if root.exists() else None
    except Py4JJavaError:
        return _ListingResult([entry._replace(problem=UNREADABLE)], [])
    if status is None:
        return _ListingResult([entry._replace(problem=MISSING)], [])
    if status.is_folder:
        return _ListingResult([], [entry])
    return _ListingResult(
        [
            entry._replace(
                size=status.size,
                modified=status.modified,
                problem=_get_access_error(location),
            )
        ],
        [],
    )


def _list_folder(root: Location, folder: File) -> _ListingResult:
    abs_prefix = f"{folder.location.rstrip('/')}/"
    rel_prefix = f"{folder.name}/" if folder.is_in_folder else ""

    def make_entry(name: str, **fields) -> File:
        return File(
            abs_prefix + name,
            (root / (rel_prefix + name)).path,
            rel_prefix + name,
            is_in_folder=True,
            **fields,
        )

    try:
        statuses = Location(root.spark, folder.location).statuses()
        result = _ListingResult(
            [
                make_entry(name, problem=UNREADABLE)
                for name in _find_broken_symlinks(folder.location)
            ],
            [],
        )
    except (Py4JJavaError, OSError):
        return _ListingResult([folder._replace(problem=UNREADABLE)], [])
    for name, status in statuses.items():
        if _IGNORED_NAME_PATTERN.fullmatch(name):
            continue
        if status.is_folder:
            result.folders.append(make_entry(name))
        else:
            problem = (
                BEING_COPIED
                if name.endswith(_COPYING_SUFFIX)
                else _get_access_error(abs_prefix + name)
            )
            result.files.append(
                make_entry(
                    name, size=status.size, modified=status.modified, problem=problem
                )
            )
    return result


def _get_access_error(location: str) -> str | None:
    """Return `UNREADABLE` for an inaccessible local file, without opening it. Remote errors only surface on read."""
    path = location.removeprefix(LOCAL_SCHEME)
    is_accessible = (
        not location.startswith(LOCAL_SCHEME)
        or os.path.isfile(path)
        and os.access(path, os.R_OK)
    )
    return None if is_accessible else UNREADABLE


def _find_broken_symlinks(folder: str) -> list[str]:
    """Return the names of broken symlinks in a local folder, which Hadoop omits from its listings."""
    if not folder.startswith(LOCAL_SCHEME):
        return []
    with os.scandir(folder.removeprefix(LOCAL_SCHEME)) as entries:
        return [
            entry.name
            for entry in entries
            if entry.is_symlink() and not os.path.exists(entry)
        ]
