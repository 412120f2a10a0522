"""Tests for the table store and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from quillgauge.sources import storage
from quillgauge.sources.store import Store, Table, sum_by_key, upsert
from tests.helpers import assert_same_rows, create_df

SCHEMA = "key string, n bigint"
SUMS = Table("sums", SCHEMA, sum_by_key("key"))
LATEST = Table("latest", SCHEMA, upsert("key"))
LOG = Table("log", SCHEMA)


def add_to_all(batch, rows: list[tuple]) -> None:
    for table in (SUMS, LATEST, LOG):
        batch.add(table, create_df(batch.store.spark, SCHEMA, rows).coalesce(1))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path), SUMS, LATEST, LOG, snapshot_every=2)


def test_batches_are_merged_exactly_once(store):
    assert store.read(SUMS).count() == 0
    assert store.apply("first", add_to_all, [("a", 5), ("b", 1)])
    assert store.apply("day=1/2 10:00", add_to_all, [("a", 2)])
    assert not store.apply("day=1/2 10:00", add_to_all, [("a", 100)])
    assert_same_rows(store.read(SUMS), [("a", 7), ("b", 1)])
    assert_same_rows(store.read(LATEST), [("a", 2), ("b", 1)])
    assert_same_rows(store.read(LOG), [("a", 5), ("b", 1), ("a", 2)])
    assert_same_rows(store.read(SUMS, n_batches=1), [("a", 5), ("b", 1)])


def test_interrupted_batch_is_not_committed(store):
    def write_then_fail(batch) -> None:
        add_to_all(batch, [("a", 100)])
        assert_same_rows(batch.read(SUMS), [("a", 101)])
        raise InterruptedError

    store.apply("first", add_to_all, [("a", 1)])
    with pytest.raises(InterruptedError):
        store.apply("second", write_then_fail)
    assert_same_rows(store.read(SUMS), [("a", 1)])
    assert store.apply("second", add_to_all, [("a", 2)])
    assert_same_rows(store.read(SUMS), [("a", 3)])


def test_snapshots_limit_reads_and_cleanup_is_scoped_to_current_run(
    spark, store, tmp_path
):
    previous_run_store = Store(
        spark, str(tmp_path), SUMS, LATEST, LOG, snapshot_every=2
    )
    for n in range(1, 10):
        (previous_run_store if n <= 2 else store).apply(str(n), add_to_all, [("a", n)])
    assert len(store.folders(SUMS)) == 2
    assert sorted(
        int(folder.name[:8]) for folder in (tmp_path / "snapshots").iterdir()
    ) == [2, 6, 8]
    assert (
        store.read(SUMS).first().n,
        store.read(LATEST).first().n,
        store.read(LOG).count(),
    ) == (45, 9, 9)
    assert store.read(SUMS, n_batches=5).first().n == 15


def test_append_only_table_is_read_from_compacted_batches(spark, store, tmp_path):
    for n in range(1, 12):
        store.apply(
            str(n), lambda batch: batch.add(LOG, create_df(spark, SCHEMA, [("a", n)]))
        )
    reader = Store(spark, str(tmp_path))
    assert len(reader.folders(LOG)) == 3
    assert_same_rows(reader.read(LOG), [("a", n) for n in range(1, 12)])
    assert reader.read(LOG, n_batches=7).count() == 7


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_dir = storage.create_scratch_folder(spark, "test")
    with storage.scratch_scope(spark):
        scoped_dir = storage.create_scratch_folder(spark, "test")
        assert Path(scoped_dir).exists()
    assert Path(unscoped_dir).exists() and not Path(scoped_dir).exists()


def test_scratch_folders_and_checkpoints_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(storage.CHECKPOINT_DIR_KEY)
    assert Path(storage.create_scratch_folder(spark, "test")).parent == Path(
        checkpoint_dir
    )
    assert storage.checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077"])
def test_cluster_requires_checkpoint_dir(master):
    fake_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="Set spark.checkpoint.dir"):
        storage.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=fake_context), "test"
        )
