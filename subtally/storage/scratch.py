"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from subtally.errors import NoSharedFolderError
from subtally.storage.folders import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")
_materialized_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It must be configured unless Spark runs in local mode, which falls back to a temporary
    directory that is deleted when the application exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise NoSharedFolderError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_folder = TemporaryFolder(
        spark, Path(tempfile.gettempdir()).as_uri(), "subtally"
    )
    sc.setCheckpointDir(temp_folder.location)
    return sc.getCheckpointDir()


def new_scratch_location(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory for output with no other destination."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid4().hex}"


def _write(owner: list[TemporaryFolder], rows: DataFrame, label: str) -> DataFrame:
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark), label)
    owner.append(folder)
    rows.write.mode("append").parquet(folder.location)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.location)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the checkpoint directory as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike ``checkpoint()``, it
    computes the rows once, and downstream steps get column pruning and accurate size statistics.
    """
    return _write(_scope_folders.get([]), rows, label)


def release(materialized_df: DataFrame) -> None:
    """Delete the files backing a :func:`materialize` result. It cannot be read afterwards."""
    _materialized_folders.pop(materialized_df).discard()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the block's :func:`materialize` output on block exit instead of application exit.

    DataFrames that depend on that output cannot be read afterwards. Yields a variant of
    ``materialize`` bound to the enclosing scope, for results that must outlive the block.
    """
    materialize_in_parent = partial(_write, _scope_folders.get([]))
    created_folders: list[TemporaryFolder] = []
    token = _scope_folders.set(created_folders)
    try:
        yield materialize_in_parent
    finally:
        _scope_folders.reset(token)
        for folder in created_folders:
            folder.discard()
