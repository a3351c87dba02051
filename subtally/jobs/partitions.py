"""Merge-on-read updates to large partitioned tables, at a cost proportional to the change.

Updates never rewrite stored data. New rows are appended with the writing job's ``write_id``.
The rows they replace are recorded as tombstones, by key and ``write_id``, in a small regular table
that readers anti-join. :func:`compact` applies the tombstones to the partitions in a separate job.

A *changes* DataFrame has a ``weight`` column: 1 for an added row and -1 for a removed row.
"""

import logging
from collections import Counter
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from subtally.schemas import Table
from subtally.session import run_concurrently
from subtally.storage.store import PARTITION_COLUMN, Draft, partition_of

logger = logging.getLogger(__name__)


def get_added_rows(changes: DataFrame) -> DataFrame:
    """Return the rows that the changes add."""
    return changes.where(col("weight") > 0)


def get_removed_rows(changes: DataFrame) -> DataFrame:
    """Return the rows that the changes remove."""
    return changes.where(col("weight") < 0)


def partitions_in(rows: DataFrame, partition: Column | str) -> set[str]:
    """Collect the distinct partition values. They are calendar months, so the result is small."""
    return {name for (name,) in rows.select(partition).distinct().collect()}


def with_write_id(rows: DataFrame) -> DataFrame:
    """Assign the same new ``write_id`` to all rows."""
    return rows.withColumn("write_id", lit(uuid4().int >> 65).cast("long"))


def write_partitions(
    draft: Draft,
    table: Table,
    rows: DataFrame,
    partition: Column,
    order: Sequence[str] = (),
) -> list[str]:
    """Write rows with a new ``write_id``, and return their folders.

    The rebalance hint coalesces a small partition into one task and splits a large one across many.
    """
    output = with_write_id(rows).select(
        *table.columns, partition.alias(PARTITION_COLUMN)
    )
    return draft.write(
        table.name,
        output.hint("rebalance", PARTITION_COLUMN),
        col(PARTITION_COLUMN),
        order,
    )


def apply_changes(
    draft: Draft,
    table: Table,
    changes: DataFrame,
    partition: Column,
    order: Sequence[str],
) -> None:
    """Append the added rows to the table, and write tombstones for the removed rows."""

    def append_rows() -> None:
        draft.extend(
            table,
            write_partitions(draft, table, get_added_rows(changes), partition, order),
        )

    def append_tombstones() -> None:
        if not get_removed_rows(changes).isEmpty():
            draft.append(table.replaced, get_removed_rows(changes))

    run_concurrently(draft.spark, [append_rows, append_tombstones])


def compact(
    draft: Draft, table: Table, partition: Column, order: Sequence[str]
) -> None:
    """Rewrite only the partitions that contain replaced rows or span multiple folders."""
    folder_counts = Counter(map(partition_of, draft.folders(table)))
    to_compact = {name for name, count in folder_counts.items() if count > 1}
    if draft.has(table.replaced):
        to_compact |= partitions_in(draft.read(table.replaced), partition)
    folders = write_partitions(
        draft, table, draft.read(table, to_compact), partition, order
    )
    draft.extend(table, folders, dropping=to_compact)
    draft.assign(table.replaced, [])
    logger.info("Compacted %d partitions of %s", len(to_compact), table.name)
