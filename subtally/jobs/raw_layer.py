"""The raw layer: every landed row, unchanged, including duplicates."""

import logging
from collections.abc import Sequence
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame

from subtally.schemas import RAW_TABLES, Table
from subtally.session import run_concurrently
from subtally.sources.files import enforce_schema
from subtally.storage.store import Draft, Snapshot

logger = logging.getLogger(__name__)


class LoadMode(Enum):
    """``REFRESH`` overwrites, so source deletions propagate; ``APPEND`` keeps all history."""

    REFRESH = "refresh"
    APPEND = "append"


def _load_raw_table(
    draft: Draft, table: Table, rows: DataFrame, mode: LoadMode
) -> None:
    if mode is LoadMode.REFRESH:
        draft.replace(table, rows)
    else:
        draft.append(table, rows)
    logger.info("Loaded %d rows into %s (%s)", rows.count(), table.name, mode.value)


def load_raw(
    draft: Draft,
    landing: Snapshot,
    mode: LoadMode = LoadMode.REFRESH,
    tables: Sequence[Table] = RAW_TABLES,
) -> None:
    """Copy landing tables into the raw tables of the same names, creating them if needed.

    A missing landing table or column fails the load before anything is written.
    """
    landed = [
        (
            table,
            enforce_schema(
                landing.spark.read.parquet(*landing.locations(table)), table
            ),
        )
        for table in tables
    ]
    run_concurrently(
        draft.spark,
        [partial(_load_raw_table, draft, table, rows, mode) for table, rows in landed],
    )


def attach_history(draft: Draft, history: Snapshot) -> None:
    """Register existing Parquet tables as part of the raw tables, without copying the data.

    The warehouse never modifies these files, but they must stay in place.
    """
    for table in RAW_TABLES:
        draft.extend(table, history.locations(table))
