"""Incremental updates of the unified events and the summaries derived from them.

The stored table is the only state. A state store would keep a second copy of every event
indefinitely, and still could not identify which version a new one supersedes.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from subtally.jobs.cleaned_layer import (
    merge_events,
    get_latest_versions,
    store_clean_rates,
)
from subtally.jobs.summaries import REPORT, Summary, enable_summary
from subtally.operators.cleaning import FEEDS, union_event_versions
from subtally.operators.reshaping import union_by_name
from subtally.schemas import CLEAN_RATES, RAW_RATES, STORED_EVENTS, Table
from subtally.session import run_concurrently
from subtally.storage.store import Draft, Snapshot, TableStore
from subtally.streaming.deliveries import compact_batches
from subtally.streaming.runner import StreamJob


def read_event_versions(job: StreamJob) -> DataFrame:
    """Read the eligible raw rows of both platforms as one stream with the stored event schema."""
    return union_event_versions(*[job.read(feed.raw) for feed in FEEDS])


def _read_raw_rows(job: StreamJob) -> DataFrame:
    """Union both raw feeds into one stream, wrapping each row in a struct named after its table."""
    return union_by_name(
        job.read(feed.raw).select(struct("*").alias(feed.raw.name)) for feed in FEEDS
    )


def _merge_batch(copied: Sequence[Table], draft: Draft, batch: DataFrame) -> None:
    def extract_rows(table: Table) -> DataFrame:
        return batch.where(col(table.name).isNotNull()).select(f"{table.name}.*")

    def upsert_events() -> None:
        merge_events(
            draft,
            get_latest_versions(
                union_event_versions(*[extract_rows(feed.raw) for feed in FEEDS])
            ),
        )

    def append_raw(table: Table) -> None:
        draft.extend(table, draft.write(table.name, extract_rows(table), table.name))
        compact_batches(draft, table)

    run_concurrently(
        draft.spark, [upsert_events, *[partial(append_raw, table) for table in copied]]
    )


def _needs_copy(job: StreamJob, warehouse: Snapshot, table: Table) -> bool:
    """Return whether the warehouse has this raw table without referencing all its input paths."""
    if not warehouse.has(table):
        return False
    input_locations = TableStore(job.spark, job.input_location).locations(table)
    return not set(input_locations) <= set(warehouse.locations(table))


def start_event_merge(
    job: StreamJob, summaries: Sequence[Summary] = ()
) -> StreamingQuery:
    """Upsert raw rows into the unified events as they arrive, in any order.

    Each of ``summaries`` is updated in the same transaction, retracting the contributions of
    superseded versions. The report uses the warehouse's rates, falling back to the input's. If the
    warehouse keeps raw history, the rows are also appended there so that a rebuild includes them.
    """
    with job.warehouse().update() as draft:
        draft.create_if_absent(STORED_EVENTS)
        if REPORT in summaries and not draft.has(CLEAN_RATES):
            store_clean_rates(draft, job.read_static(RAW_RATES))
        for summary in summaries:
            enable_summary(draft, summary)
        tables_to_copy = [
            feed.raw for feed in FEEDS if _needs_copy(job, draft, feed.raw)
        ]
    return job.start(
        "events", _read_raw_rows(job), partial(_merge_batch, tables_to_copy)
    )
