"""A store of Parquet tables with atomic multi-table commits.

Overwriting Parquet in place loses the old table if the write fails. Instead, every write goes to a
new folder, and a small index file, written last, lists the folders that make up each table::

    _index/0000000007.json
    clean_rates/write-<id>/
    unified_events/write-<id>/part=<partition>/

Committed files are never modified or deleted, so readers are isolated from running jobs.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, when

from subtally.errors import ConcurrentUpdateError, MissingTableError
from subtally.operators.joins import anti_join_keys
from subtally.schemas import Table
from subtally.storage.folders import Folder

PARTITION_COLUMN = "part"
_PARTITION_MARKER = f"/{PARTITION_COLUMN}="


def _index_file(version: int) -> str:
    return f"_index/{version:010d}.json"


def _new_folder(table_name: str) -> str:
    return f"{table_name}/write-{uuid4().hex}"


def _find_latest_version(root: Folder) -> int:
    """Find the latest version by exponential search. Versions have no gaps, so need no listing."""
    upper_bound = 1
    while root.exists(_index_file(upper_bound)):
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound), True, key=lambda v: not root.exists(_index_file(v))
    )


def partition_of(folder: str) -> str:
    """Return a folder's partition value, or an empty string for an unpartitioned write."""
    return (
        folder.rpartition(_PARTITION_MARKER)[2] if _PARTITION_MARKER in folder else ""
    )


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create an empty DataFrame with the table's schema."""
    null_columns = [
        lit(None).cast(dtype).alias(name) for name, dtype in table.types.items()
    ]
    return spark.range(0).select(*null_columns).where(lit(False))


class Snapshot:
    """A read-only view of a store at one point in time.

    A plain file or folder named ``<table name>.parquet`` is also treated as a table, so the same
    code reads both a warehouse and files written by an external system.
    """

    def __init__(self, spark: SparkSession, root: Folder, index: dict[str, list[str]]):
        self.spark = spark
        self._root = root
        self._index = index

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self._index or self._root.exists(f"{table.name}.parquet")

    def folders(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        """List a table's folders relative to the store root, optionally filtered by partition."""
        if not self.has(table):
            raise MissingTableError(
                f"There is no table {table.name} in {self._root.location}"
            )
        folders = self._index.get(table.name, [f"{table.name}.parquet"])
        return [
            path
            for path in folders
            if partitions is None or partition_of(path) in partitions
        ]

    def locations(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return :meth:`folders` as fully qualified paths that any Parquet reader can open."""
        return [self._root.locate(folder) for folder in self.folders(table, partitions)]

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table, or selected partitions of it, with its declared schema."""
        folders = self.folders(table, partitions)
        tombstones = table.replaced
        if not tombstones or not self._index.get(tombstones.name):
            return self._read_folders(table, folders)
        df = self._read_folders(
            Table.of(table.name, **table.types | tombstones.types), folders
        )
        return anti_join_keys(df, self.read(tombstones)).select(*table.columns)

    def _read_folders(self, table: Table, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, table)
        return self.spark.read.schema(table.schema).parquet(
            *map(self._root.locate, folders)
        )

    def register_views(self, declared_tables: Sequence[Table]) -> None:
        """Register a temp view per committed table. Undeclared tables expose all stored columns."""
        tables_by_name = {table.name: table for table in declared_tables}
        for table_name, folders in self._index.items():
            if table_name in tables_by_name:
                self.read(tables_by_name[table_name]).createOrReplaceTempView(
                    table_name
                )
            elif folders:
                locations = map(self._root.locate, folders)
                self.spark.read.parquet(*locations).createOrReplaceTempView(table_name)


class Draft(Snapshot):
    """Uncommitted changes to a store, visible only to the writer."""

    def __init__(self, store: "TableStore"):
        super().__init__(store.spark, store._root, dict(store._index))
        self.bookmarks = dict(store.bookmarks)
        self.when_published: set[Callable[[TableStore], None]] = set()

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the current tables that later changes do not affect."""
        return Snapshot(self.spark, self._root, dict(self._index))

    def write(
        self,
        table_name: str,
        df: DataFrame,
        partition: Column | str | None = None,
        sort_columns: Sequence[str] = (),
    ) -> list[str]:
        """Stage rows in new, unindexed folders, with each file sorted by ``sort_columns``.

        ``partition`` is either a per-row partition expression or one value for all rows.
        """
        if isinstance(partition, Column):
            partitioned_df = df.withColumn(
                PARTITION_COLUMN, partition
            ).sortWithinPartitions(PARTITION_COLUMN, *sort_columns)
            return self.write_arranged(table_name, partitioned_df)
        folder = _new_folder(table_name)
        if partition:
            folder += _PARTITION_MARKER + partition
        sorted_df = df.sortWithinPartitions(*sort_columns) if sort_columns else df
        sorted_df.write.parquet(self._root.locate(folder))
        return [folder]

    def write_arranged(self, table_name: str, df: DataFrame) -> list[str]:
        """Like :meth:`write`, for rows already sorted by ``PARTITION_COLUMN`` within each task."""
        folder = _new_folder(table_name)
        df.write.partitionBy(PARTITION_COLUMN).parquet(self._root.locate(folder))
        return self._root.names(f"{folder}{_PARTITION_MARKER}*")

    def assign(self, table: Table, folders: Sequence[str]) -> None:
        """Set a table's index entry to exactly these folders."""
        self._index[table.name] = list(folders)

    def create_if_absent(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.has(table):
            self.assign(table, [])

    def extend(
        self, table: Table, folders: Sequence[str], dropping: Collection[str] = ()
    ) -> None:
        """Add folders to a table, replacing the partitions listed in ``dropping``."""
        self.create_if_absent(table)
        retained = [
            path for path in self.folders(table) if partition_of(path) not in dropping
        ]
        self.assign(table, [*retained, *folders])

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table with the given rows."""
        self.assign(table, self.write(table.name, df.select(*table.columns)))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        self.extend(table, self.write(table.name, df.select(*table.columns)))

    def split(
        self,
        df: DataFrame,
        condition: Column,
        main_table: Table,
        other_table: Table,
        append: bool = False,
    ) -> DataFrame:
        """Overwrite or append to two tables in one pass, and return the new ``main_table`` rows.

        Rows matching ``condition`` go to ``main_table`` and the rest to ``other_table``. ``df`` has
        the columns of both, and each table's rows are written to a partition named after it.
        A table overwritten with no rows gets an empty file that preserves its schema.
        """
        staged_folders = self.write(
            main_table.name,
            df,
            when(condition, main_table.name).otherwise(other_table.name),
        )
        folders_by_table = {
            table: [
                folder
                for folder in staged_folders
                if partition_of(folder) == table.name
            ]
            for table in (main_table, other_table)
        }
        for table, folders in folders_by_table.items():
            if append:
                self.extend(table, folders)
            else:
                self.assign(
                    table,
                    folders
                    or self.write(table.name, create_empty_df(self.spark, table)),
                )
        return self._read_folders(main_table, folders_by_table[main_table])


class TableStore(Snapshot):
    """The tables under one location, as of when the store was opened or last updated.

    ``bookmarks`` are named integers committed together with the tables, such as the ID of the
    last batch that a stream has written.
    """

    def __init__(self, spark: SparkSession, location: str):
        root = Folder(spark, location)
        version = _find_latest_version(root)
        state = json.loads(root.read_text(_index_file(version))) if version else {}
        super().__init__(spark, root, state.get("tables", {}))
        self.location = root.location
        self.bookmarks: dict[str, int] = state.get("bookmarks", {})
        self._version = version

    def unused_locations(self) -> list[str]:
        """List folders orphaned by overwrites and failed runs, for a retention job to delete.

        Call this only while no job is writing, because uncommitted folders also appear orphaned.
        """
        referenced = {folder for folders in self._index.values() for folder in folders}
        partitions = self._root.names(f"*/write-*{_PARTITION_MARKER}*")
        partitioned = {folder.rpartition("/")[0] for folder in partitions}
        unpartitioned = [
            folder
            for folder in self._root.names("*/write-*")
            if folder not in partitioned
        ]
        return [
            self._root.locate(folder)
            for folder in unpartitioned + partitions
            if folder not in referenced
        ]

    @contextmanager
    def update(self) -> Iterator[Draft]:
        """Open a transaction and commit it if the block exits without an error.

        A store supports one writer at a time. Conflicts are usually detected, but there is no lock.
        """
        transaction = Draft(self)
        version = self._version + 1
        yield transaction
        state = {
            "version": version,
            "tables": transaction._index,
            "bookmarks": transaction.bookmarks,
        }
        try:
            self._root.create_text(_index_file(version), json.dumps(state, indent=1))
        except FileExistsError as error:
            raise ConcurrentUpdateError(
                f"Another job has changed {self.location}"
            ) from error
        self._version, self._index, self.bookmarks = (
            version,
            transaction._index,
            transaction.bookmarks,
        )
        for callback in transaction.when_published:
            callback(self)
