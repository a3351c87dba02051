"""Streaming ingestion of event deliveries."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from subtally.jobs.cleaned_layer import merge_events, get_latest_versions
from subtally.jobs.ingest import delivery_log_table, store_deliveries
from subtally.operators.cleaning import union_event_versions
from subtally.operators.reshaping import union_by_name
from subtally.schemas import UNIFIED_EVENTS, Table
from subtally.session import run_concurrently
from subtally.sources.deliveries import repartition_if_small
from subtally.sources.records import EVENT_SOURCES, Source
from subtally.storage.store import Draft
from subtally.streaming.runner import StreamJob

BATCHES_PER_FOLDER = 64


def compact_batches(draft: Draft, table: Table) -> None:
    """Compact small per-batch folders once enough accumulate. No row is rewritten twice."""
    uncompacted = [table.name]
    if len(draft.folders(table, uncompacted)) >= BATCHES_PER_FOLDER:
        draft.extend(
            table,
            draft.write(table.name, draft.read(table, uncompacted)),
            dropping=uncompacted,
        )


def _append_source(draft: Draft, batch: DataFrame, source: Source) -> DataFrame:
    deliveries_df = repartition_if_small(batch.where(col("source") == source.name))
    records_df = store_deliveries(draft, deliveries_df, source, append=True)
    for table in (source.landing, delivery_log_table(source)):
        compact_batches(draft, table)
    return records_df


def _append_batch(draft: Draft, batch: DataFrame) -> None:
    append_tasks = [
        partial(_append_source, draft, batch, source) for source in EVENT_SOURCES
    ]
    new_a_df, new_b_df = run_concurrently(draft.spark, append_tasks)
    if draft.has(UNIFIED_EVENTS):
        merge_events(
            draft, get_latest_versions(union_event_versions(new_a_df, new_b_df))
        )


def start_ingest(job: StreamJob) -> StreamingQuery:
    """Append the records of accepted deliveries to each feed's raw table as they arrive.

    Rejected deliveries go to the feed's delivery log with their rejection reason and payload. If
    the warehouse has a cleaned layer, accepted records are also upserted into it.
    """
    deliveries_df = union_by_name(
        job.read(source.deliveries).withColumn("source", lit(source.name))
        for source in EVENT_SOURCES
    )
    return job.start("ingest", deliveries_df, _append_batch)
