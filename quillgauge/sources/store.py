"""Incrementally updated Parquet tables with exactly-once batch commits.

Each batch writes only its own rows to a new folder, then creates an empty commit marker. Readers see only
committed folders, so an interrupted batch has no effect and is safe to retry. Batches are merged on read,
either by summing counts or by keeping the latest row per key. Merged tables are periodically written as
snapshots, while batches of append-only tables are compacted into bundles, which are in turn compacted into
larger ones. This keeps reads cheap regardless of the number of batches.

A store supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct

from quillgauge.operators.relational import skew_join
from quillgauge.sources.storage import Location, ManagedFolder, literal_reader

MergeFunction = Callable[[DataFrame], DataFrame]

_BATCH_NO = "_batch_no"


def sum_by_key(*keys: str) -> MergeFunction:
    """Return a merge function that groups by `keys` and sums all other columns."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in (*keys, _BATCH_NO)]
        return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in value_cols))

    return merge


def upsert(key: str, version: str = _BATCH_NO) -> MergeFunction:
    """Return a merge function that keeps the row with the highest `version` (by default, batch number) per key."""

    def merge(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(key)
            .agg(max_by(struct(*df.columns), version).alias("row"))
            .select("row.*")
        )

    return merge


@dataclass(frozen=True)
class Table:
    """A table definition. `fold` is the function that merges its batches; without one, the table is append-only."""

    name: str
    schema: str
    fold: MergeFunction | None = None

    def write(self, df: DataFrame, folder: Location, batch_no: int) -> None:
        df.withColumn(_BATCH_NO, lit(batch_no)).write.parquet((folder / self.name).path)

    def read(
        self,
        spark: SparkSession,
        folders: list[Location],
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table from `folders`. If `keys_df` is given, filter to matching rows before merging."""
        paths = [
            (folder / self.name).path
            for folder in folders
            if (folder / self.name).exists()
        ]
        df = (
            literal_reader(spark)
            .schema(f"{self.schema}, {_BATCH_NO} int")
            .parquet(*paths)
        )
        if keys_df is not None:
            df = skew_join(df, keys_df, keys_df.columns, "left_semi")
        return (self.fold(df) if self.fold and len(paths) > 1 else df).drop(_BATCH_NO)


class _CommitMarker(NamedTuple):
    """Fields encoded in a commit marker's file name: batch folder, snapshot folder (if any) and batch name."""

    folder: str
    snapshot: str
    batch: str


class Store:
    """A set of tables in one folder whose updates are committed atomically."""

    def __init__(
        self, spark: SparkSession, path: str, *tables: Table, snapshot_every: int = 16
    ):
        self.spark = spark
        self._root = Location(spark, path)
        self._tables = tables
        self._snapshot_every = snapshot_every
        self._own_snapshots: list[ManagedFolder] = []

    def applied(self) -> list[str]:
        """Return the names of committed batches, oldest first."""
        return [marker.batch for marker in self._markers()]

    def read(self, table: Table, n_batches: int | None = None) -> DataFrame:
        """Read the table as of the latest commit, or the first `n_batches`. Later commits don't affect the result."""
        return table.read(self.spark, self.folders(table, n_batches))

    def folders(self, table: Table, n_batches: int | None = None) -> list[Location]:
        """Return the table's folders: its latest snapshot or largest bundles, plus all subsequent batches."""
        return self._folders(table, self._markers()[:n_batches])

    def apply(
        self, name: str, write_batch: Callable[..., object], *args: object
    ) -> bool:
        """Call `write_batch(batch, *args)` and commit atomically. Skip it and return False if already committed."""
        markers = self._markers()
        if any(marker.batch == name for marker in markers):
            return False
        batch_no = len(markers) + 1
        folder = (self._root / "batches").new_folder(f"{batch_no:08d}")
        batch = Batch(
            self, batch_no, folder, lambda table: self._folders(table, markers)
        )
        write_batch(batch, *args)
        snapshot = (
            self._write_snapshot(batch, markers)
            if batch_no % self._snapshot_every == 0
            else None
        )
        marker = _CommitMarker(
            batch.folder.name, snapshot.name if snapshot else "", name
        )
        (
            self._root / "applied" / "=".join(quote(part, safe="") for part in marker)
        ).touch()
        if snapshot:
            self._retire_snapshots_before(snapshot)
        return True

    def append(
        self, prefix: str, write_batch: Callable[..., object], *args: object
    ) -> None:
        """Apply a batch under the next unused name, for jobs that derive their pending work from the stored tables."""
        self.apply(f"{prefix}-{len(self._markers())}", write_batch, *args)

    def _markers(self) -> list[_CommitMarker]:
        return [
            _CommitMarker(*map(unquote, name.split("=")))
            for name in (self._root / "applied").names()
        ]

    def _folders(
        self, table: Table, markers: list[_CommitMarker], n_skipped: int = 0
    ) -> list[Location]:
        folders, n_remaining = [], len(markers)
        while n_remaining > n_skipped:
            marker = markers[n_remaining - 1]
            snapshot, bundle = (
                self._root / subdir / marker.snapshot
                for subdir in ("snapshots", "bundles")
            )
            if marker.snapshot and table.fold and (snapshot / table.name).exists():
                return [*folders, snapshot]
            is_compacted = marker.snapshot and (bundle / table.name).exists()
            folders.append(
                bundle if is_compacted else self._root / "batches" / marker.folder
            )
            n_remaining -= int(marker.snapshot.split("-")[1]) if is_compacted else 1
        return folders

    def _write_snapshot(
        self, batch: Batch, markers: list[_CommitMarker]
    ) -> ManagedFolder:
        """Snapshot merged tables and compact append-only ones. The shared folder name encodes the bundle's batch count."""
        span = self._snapshot_every
        while span > 1 and batch.number % (span * self._snapshot_every) == 0:
            span *= self._snapshot_every
        folder = (self._root / "snapshots").new_folder(f"{batch.number:08d}-{span}")
        for table in self._tables:
            if table.fold:
                table.write(batch.read(table), folder, batch.number)
            else:
                source_folders = [
                    batch.folder,
                    *self._folders(table, markers, batch.number - span),
                ]
                table.write(
                    table.read(self.spark, source_folders),
                    self._root / "bundles" / folder.name,
                    batch.number,
                )
        return folder

    def _retire_snapshots_before(self, latest: ManagedFolder) -> None:
        """Expire this run's old snapshots, retaining the previous one because it may still have readers."""
        self._own_snapshots.append(latest)
        while len(self._own_snapshots) > 2:
            self._own_snapshots.pop(0).remove()


@dataclass(frozen=True)
class Batch:
    """An in-progress, uncommitted batch."""

    store: Store
    number: int
    folder: ManagedFolder
    earlier_folders: Callable[[Table], list[Location]]

    def add(self, table: Table, df: DataFrame) -> DataFrame:
        """Write this batch's rows for a table and return the stored copy. `df` must have at most one row per key."""
        table.write(df, self.folder, self.number)
        return table.read(self.store.spark, [self.folder])

    def read(self, table: Table, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the table including this batch's uncommitted writes, optionally filtered to the keys in `keys_df`."""
        return table.read(
            self.store.spark, [self.folder, *self.earlier_folders(table)], keys_df
        )
