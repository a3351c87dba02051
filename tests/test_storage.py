"""Tests for atomic multi-table commits and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import concat, lit, raise_error

from subtally.errors import (
    ConcurrentUpdateError,
    MissingTableError,
    NoSharedFolderError,
)
from subtally.schemas import LONG, Table
from subtally.session import run_concurrently
from subtally.storage.scratch import materialize, scratch_scope, get_checkpoint_dir
from subtally.storage.store import TableStore
from tests.support import local_path, values

ONE = Table.of("one", id=LONG)
OTHER = Table.of("other", id=LONG)


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "a store"))
    with store.update() as txn:
        txn.replace(ONE, spark.range(1))
    return store


def test_failed_update_commits_nothing(spark, store):
    with pytest.raises(Exception, match="disk full"), store.update() as txn:
        txn.replace(ONE, spark.range(5))
        txn.replace(OTHER, spark.range(1).where(raise_error("disk full").isNull()))

    for reader in (store, TableStore(spark, store.location)):
        assert values(reader.read(ONE)) == [(0,)]
        with pytest.raises(MissingTableError):
            reader.read(OTHER)


def test_reader_has_snapshot_isolation(spark, store):
    reader = TableStore(spark, store.location)
    with store.update() as txn:
        txn.append(ONE, spark.range(1))

    assert values(reader.read(ONE)) == [(0,)]
    assert values(TableStore(spark, store.location).read(ONE)) == [(0,), (0,)]


def test_store_opens_latest_version(spark, store):
    for i in range(10):
        with store.update() as txn:
            txn.bookmarks["number"] = i
        assert TableStore(spark, store.location).bookmarks == {"number": i}


def test_stale_writer_cannot_overwrite_concurrent_commit(spark, store):
    stale_store = TableStore(spark, store.location)
    with store.update() as txn:
        txn.create_if_absent(OTHER)
    with pytest.raises(ConcurrentUpdateError), stale_store.update() as txn:
        txn.assign(ONE, [])

    current_store = TableStore(spark, store.location)
    assert values(current_store.read(ONE)) == [(0,)]
    assert (
        current_store.read(OTHER).columns == ["id"]
        and current_store.read(OTHER).isEmpty()
    )


def test_replaced_directories_are_retained_and_listed_as_unused(spark, store):
    replaced_dirs = store.locations(ONE)
    with store.update() as txn:
        txn.assign(ONE, txn.write(ONE.name, spark.range(2), concat(lit("p"), "id")))
    dropped_dirs = store.locations(ONE, ["p0"])
    with store.update() as txn:
        txn.extend(ONE, [], dropping=["p0"])

    assert values(store.read(ONE)) == values(store.read(ONE, ["p1"])) == [(1,)]
    assert store.unused_locations() == replaced_dirs + dropped_dirs
    assert all(
        local_path(location).is_dir() for location in replaced_dirs + dropped_dirs
    )


def test_scratch_data_is_removed_from_checkpoint_dir_on_scope_exit(spark):
    def list_scratch_dirs(label):
        return list(Path(spark.conf.get("spark.checkpoint.dir")).glob(f"{label}-*"))

    unscoped_df = materialize(spark.range(2), "lasting")
    with scratch_scope():
        run_concurrently(spark, [lambda: materialize(spark.range(2), "passing")])
        assert len(list_scratch_dirs("passing")) == 1

    assert not list_scratch_dirs("passing")
    assert len(list_scratch_dirs("lasting")) == 1 and unscoped_df.count() == 2


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(NoSharedFolderError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
