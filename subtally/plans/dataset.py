"""Query input tables and store setup helpers for queries that run jobs."""

from collections.abc import Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from subtally.jobs.cleaned_layer import rebuild_cleaned_layer, store_clean_rates
from subtally.jobs.ingest import delivery_log_table, ingest
from subtally.jobs.raw_layer import attach_history
from subtally.jobs.report_layer import (
    REPORT_VIEW,
    set_report_view_name,
    refresh_report_view,
)
from subtally.jobs.summaries import Summary, enable_summary
from subtally.operators.cleaning import unify_feeds
from subtally.operators.joins import look_up
from subtally.operators.rates import clean_rates
from subtally.operators.report import REPORT_INPUT_COLUMNS
from subtally.operators.reshaping import union_by_name
from subtally.schemas import (
    CLEAN_RATES,
    EVENT_VERSIONS,
    RAW_A_EVENTS,
    RAW_B_EVENTS,
    RAW_RATES,
    RAW_TABLES,
    UNIFIED_EVENTS,
    Table,
)
from subtally.session import run_concurrently
from subtally.sources.records import SOURCES, Source
from subtally.storage.scratch import new_scratch_location
from subtally.storage.store import TableStore


class Dataset(TableStore):
    """Input tables. Cleaned tables are read if stored, and otherwise derived from raw tables."""

    def events(self, *columns: str) -> DataFrame:
        """Return the given columns of the unified events."""
        if self.has(EVENT_VERSIONS):
            return self.read(EVENT_VERSIONS).select(*columns)
        return unify_feeds(self.read(RAW_A_EVENTS), self.read(RAW_B_EVENTS), columns)

    def rates(self) -> DataFrame:
        """Return the cleaned exchange rates."""
        if self.has(CLEAN_RATES):
            return self.read(CLEAN_RATES)
        return clean_rates(self.read(RAW_RATES))


def new_store(spark: SparkSession, label: str) -> TableStore:
    """Create an empty store in the session's checkpoint directory."""
    return TableStore(spark, new_scratch_location(spark, label))


def assign_unique_view_name(warehouse: TableStore) -> None:
    """Give a new warehouse a unique view name so jobs on other warehouses cannot replace it."""
    set_report_view_name(warehouse, f"{REPORT_VIEW}_{uuid4().hex}")


def report_tables(
    spark: SparkSession, data_dir: str, own_view: bool = False
) -> TableStore:
    """Return a store of cleaned tables with the report view defined over them.

    An existing warehouse is reused. Raw input is cleaned into a new store, keeping only the
    columns the report needs.
    """
    data = Dataset(spark, data_dir)
    if data.has(UNIFIED_EVENTS) and data.has(CLEAN_RATES):
        refresh_report_view(data)
        return data
    report_store = new_store(spark, "report")
    if own_view:
        assign_unique_view_name(report_store)
    with report_store.update() as txn:

        def write_events() -> None:
            events = data.events(*REPORT_INPUT_COLUMNS)
            txn.replace(Table(UNIFIED_EVENTS.name, events.schema), events)

        run_concurrently(
            spark, [write_events, partial(store_clean_rates, txn, data.read(RAW_RATES))]
        )
    return report_store


def warehouse_with_history(spark: SparkSession, data_dir: str) -> TableStore:
    """Create a warehouse seeded with the input's raw tables."""
    warehouse = new_store(spark, "warehouse")
    with warehouse.update() as txn:
        attach_history(txn, Dataset(spark, data_dir))
    return warehouse


def clean_and_land(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[Source],
    summaries: Sequence[Summary] = (),
) -> tuple[TableStore, TableStore]:
    """Build a warehouse from the raw history and ingest ``sources`` into a new landing store."""
    warehouse = warehouse_with_history(spark, data_dir)

    def build_cleaned_layer() -> None:
        with warehouse.update() as txn:
            rebuild_cleaned_layer(txn, *map(txn.read, RAW_TABLES))
            for summary in summaries:
                enable_summary(txn, summary)

    ingest_sources = partial(
        ingest, spark, data_dir, new_scratch_location(spark, "landing"), sources
    )
    _, ingest_result = run_concurrently(spark, [build_cleaned_layer, ingest_sources])
    return warehouse, ingest_result.tables


def read_rows_with_provenance(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Union each source's history with its ingested rows, which have a delivery id and arrival time."""
    data = Dataset(spark, data_dir)
    landing = ingest(spark, data_dir, new_scratch_location(spark, "landing")).tables

    def read_ingested_rows(source: Source) -> DataFrame:
        arrival_times = landing.read(delivery_log_table(source)).select(
            "delivery_id", "received_at"
        )
        return look_up(landing.read(source.landing), arrival_times, ["delivery_id"])

    return [
        union_by_name([data.read(source.raw), read_ingested_rows(source)])
        for source in SOURCES
    ]
