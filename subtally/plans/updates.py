"""Queries that build a warehouse from historical data, apply an update and return the result."""

from pyspark.sql import DataFrame, SparkSession

from subtally.jobs.cleaned_layer import rebuild_cleaned_layer
from subtally.jobs.increments import load_after_watermark, merge_landed_events
from subtally.jobs.partitions import get_added_rows, get_removed_rows
from subtally.jobs.raw_layer import LoadMode, load_raw
from subtally.jobs.report_layer import get_report_view_name
from subtally.jobs.restatements import backfill_rates, roll_back
from subtally.jobs.summaries import REPORT, STORED_REPORT
from subtally.operators.joins import null_safe_join, semi_join_keys, split_by_keys
from subtally.operators.report import REPORT_METRICS, REPORT_KEY
from subtally.operators.reshaping import classify_changes, union_by_name
from subtally.plans.dataset import (
    clean_and_land,
    assign_unique_view_name,
    warehouse_with_history,
)
from subtally.schemas import EVENT_KEY, RAW_RATES, RAW_TABLES, UNIFIED_EVENTS
from subtally.sources.records import EVENT_SOURCES, RATES, SOURCES
from subtally.storage.scratch import materialize


def upsert_unified_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delivered events and label each stored event as inserted, updated or unchanged."""
    warehouse, landing = clean_and_land(spark, data_dir, EVENT_SOURCES)
    before_df = warehouse.read(UNIFIED_EVENTS)
    changes = merge_landed_events(warehouse, landing)
    replaced_df = semi_join_keys(
        before_df, get_removed_rows(changes).select(*EVENT_KEY)
    )
    added_df = get_added_rows(changes).select(UNIFIED_EVENTS.columns)
    change_types = classify_changes(replaced_df, added_df, EVENT_KEY).select(
        *EVENT_KEY, "change_type"
    )
    change_types = materialize(change_types, "changed")
    changed_df, unchanged_df = split_by_keys(
        warehouse.read(UNIFIED_EVENTS), change_types.select(*EVENT_KEY)
    )
    events = union_by_name(
        [null_safe_join(changed_df, change_types, EVENT_KEY, "left"), unchanged_df]
    )
    return events.fillna({"change_type": "unchanged"})


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh only the months of the stored report that are affected by the deliveries."""
    warehouse, landing = clean_and_land(
        spark, data_dir, EVENT_SOURCES, summaries=[REPORT]
    )
    before_df = warehouse.read(STORED_REPORT).select(*REPORT_KEY, *REPORT_METRICS)
    merge_landed_events(warehouse, landing)
    return classify_changes(
        before_df, warehouse.read(STORED_REPORT).select(before_df.columns), REPORT_KEY
    )


def watermark_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivered events newer than the high watermark and separate out the rest."""
    return load_after_watermark(*clean_and_land(spark, data_dir, EVENT_SOURCES))


def rate_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the delivered exchange rates and return the changed report rows."""
    return backfill_rates(*clean_and_land(spark, data_dir, [RATES]))


def batch_rollback(
    spark: SparkSession,
    data_dir: str,
    faulty_release: str = "5.2.1",
    last_good_batch: str = "batch_20251130",
) -> DataFrame:
    """Rebuild the report without data from ``faulty_release`` or after ``last_good_batch``."""
    return roll_back(
        warehouse_with_history(spark, data_dir), faulty_release, last_good_batch
    )


def live_report_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the report view from a separate session after a build, a merge and a rebuild."""
    warehouse, landing = clean_and_land(spark, data_dir, SOURCES)
    assign_unique_view_name(warehouse)
    reader_session = spark.newSession()
    view_name = get_report_view_name(warehouse)

    def snapshot_view(phase: str) -> DataFrame:
        return materialize(
            reader_session.sql(f"SELECT '{phase}' AS phase, * FROM {view_name}"), phase
        )

    initial_snapshot = snapshot_view("built")
    merge_landed_events(warehouse, landing)
    merged_snapshot = snapshot_view("merged")
    with warehouse.update() as transaction:
        load_raw(transaction, landing, LoadMode.APPEND, [RAW_RATES])
        rebuild_cleaned_layer(transaction, *map(transaction.read, RAW_TABLES))
    return union_by_name([initial_snapshot, merged_snapshot, snapshot_view("rebuilt")])
