"""Row-level validation: cast valid rows and quarantine invalid ones instead of failing the load."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from subtally.schemas import Table
from subtally.sources.records import Source
from subtally.sources.text_rows import cast_rows
from subtally.storage.store import Draft, TableStore

logger = logging.getLogger(__name__)


def _quarantine_table(source: Source, typed_rows: DataFrame) -> Table:
    return Table(f"{source.name}_quarantine", typed_rows.schema)


def _log_quarantined_rows(quarantined: DataFrame, source: Source) -> DataFrame:
    if count := quarantined.count():
        logger.warning("Quarantined %d rows of %s", count, source.name)
    return quarantined


def store_valid_rows(draft: Draft, text_rows: DataFrame, source: Source) -> DataFrame:
    """Overwrite a source's landing table with valid rows, and its quarantine table with the rest.

    Returns the quarantined rows, with their errors in ``faults`` and original text in ``sent``.
    """
    typed_rows = cast_rows(text_rows, source)
    quarantine = _quarantine_table(source, typed_rows)
    draft.split(typed_rows, size("faults") == 0, source.raw, quarantine)
    return draft.read(quarantine)


def land_valid_rows(
    landing: TableStore, text_rows: DataFrame, source: Source
) -> DataFrame:
    """Run :func:`store_valid_rows` in its own transaction."""
    with landing.update() as draft:
        quarantined = store_valid_rows(draft, text_rows, source)
    return _log_quarantined_rows(quarantined, source)


def land_bulk_files(
    landing: TableStore, location: str, source: Source, multi_line: bool | None = None
) -> DataFrame:
    """Load large JSON or CSV files with :func:`land_valid_rows`.

    A malformed file or a missing column fails the job and leaves the landing tables unchanged.
    ``multi_line`` sets whether a record can span lines; if ``None``, it is auto-detected.
    """
    rows = source.wire.read_files(landing.spark, location, source.raw, multi_line)
    return land_valid_rows(landing, rows, source)


def quarantine_invalid_rows(
    landing: TableStore, text_rows: DataFrame, source: Source
) -> DataFrame:
    """Like :func:`land_valid_rows`, but write only the quarantined rows, for the sender to fix."""
    typed_rows = cast_rows(text_rows, source)
    quarantine = _quarantine_table(source, typed_rows)
    with landing.update() as draft:
        draft.replace(quarantine, typed_rows.where(size("faults") > 0))
    return _log_quarantined_rows(landing.read(quarantine), source)
