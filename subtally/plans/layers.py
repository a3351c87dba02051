"""Queries that build warehouse layers and return the stored results."""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from subtally.errors import RunStoppedError
from subtally.jobs import runs
from subtally.jobs.cleaned_layer import (
    rebuild_cleaned_layer,
    store_clean_feed,
    store_clean_rates,
)
from subtally.jobs.ingest import ingest
from subtally.jobs.raw_layer import LoadMode, load_raw
from subtally.jobs.report_layer import read_report
from subtally.operators.cleaning import CSV_FEED, JSON_FEED, Feed
from subtally.operators.reshaping import union_by_name
from subtally.plans.dataset import (
    Dataset,
    clean_and_land,
    new_store,
    warehouse_with_history,
)
from subtally.schemas import CLEAN_RATES, RAW_TABLES, UNIFIED_EVENTS
from subtally.sources.records import FEED_A, FEED_B, RATES, SOURCES
from subtally.storage.scratch import new_scratch_location
from subtally.storage.store import TableStore

# Select expressions that map each source's raw id, time, currency and amount to a common schema.
_RAW_ROW_SUMMARY = (
    (FEED_A, ("event_id", "event_timestamp as event_time", "currency", "amount")),
    (
        FEED_B,
        ("id as event_id", "ts as event_time", "ccy as currency", "price as amount"),
    ),
    (RATES, ("date as event_time", "currency", "rate_to_eur as amount")),
)


def _raw_rows_after_load(
    spark: SparkSession, data_dir: str, mode: LoadMode
) -> DataFrame:
    warehouse = warehouse_with_history(spark, data_dir)
    ingest_result = ingest(spark, data_dir, new_scratch_location(spark, "landing"))
    with warehouse.update() as txn:
        load_raw(txn, ingest_result.tables, mode)
    return union_by_name(
        warehouse.read(source.raw).select(
            lit(source.name).alias("source"), *map(expr, columns)
        )
        for source, columns in _RAW_ROW_SUMMARY
    )


def _materialize_clean_feed(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    warehouse = new_store(spark, "warehouse")
    with warehouse.update() as txn:
        store_clean_feed(txn, feed, Dataset(spark, data_dir).read(feed.raw))
    return warehouse.read(feed.cleaned)


def load_raw_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the accepted deliveries to the raw history, keeping all existing rows."""
    return _raw_rows_after_load(spark, data_dir, LoadMode.APPEND)


def load_raw_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw history with the accepted deliveries, so upstream deletes take effect."""
    return _raw_rows_after_load(spark, data_dir, LoadMode.REFRESH)


def clean_feed_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest completed version of each JSON platform event."""
    return _materialize_clean_feed(spark, data_dir, JSON_FEED)


def clean_feed_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest version of each CSV platform event, normalized to canonical values."""
    return _materialize_clean_feed(spark, data_dir, CSV_FEED)


def clean_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one exchange rate per date and currency."""
    warehouse = new_store(spark, "warehouse")
    with warehouse.update() as txn:
        store_clean_rates(txn, Dataset(spark, data_dir).read(RATES.raw))
    return warehouse.read(CLEAN_RATES)


def unified_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full cleaned layer and return the unified events of both platforms."""
    warehouse = new_store(spark, "warehouse")
    with warehouse.update() as txn:
        rebuild_cleaned_layer(txn, *map(Dataset(spark, data_dir).read, RAW_TABLES))
    return warehouse.read(UNIFIED_EVENTS)


def run_transformations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every layer using the raw tables as landed input, and return the row counts."""
    return runs.run_transformations(
        spark, data_dir, new_scratch_location(spark, "warehouse")
    ).row_counts


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end from the deliveries alone and return the monthly report."""
    landing = new_scratch_location(spark, "landing")
    warehouse = new_scratch_location(spark, "warehouse")
    return runs.run_from_deliveries(spark, data_dir, landing, warehouse).report


def idempotent_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the deliveries to the history twice; the report matches that of a single run."""
    landing = new_scratch_location(spark, "landing")
    warehouse = warehouse_with_history(spark, data_dir)
    run_pipeline = partial(
        runs.run_from_deliveries,
        spark,
        data_dir,
        landing,
        warehouse.location,
        LoadMode.APPEND,
    )
    run_pipeline()
    return run_pipeline().report


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery from a stopped run and return the report before and after the restart."""
    warehouse, landing = (
        store.location for store in clean_and_land(spark, data_dir, SOURCES)
    )
    with suppress(RunStoppedError):
        runs.run_transformations(
            spark, landing, warehouse, LoadMode.APPEND, stop_requested=lambda: True
        )
    reports = {
        "stopped": read_report(TableStore(spark, warehouse)),
        "restarted": runs.finish_run(spark, warehouse).report,
    }
    return union_by_name(
        report.select(lit(phase).alias("phase"), "*")
        for phase, report in reports.items()
    )
