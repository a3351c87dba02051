"""Queries for ingesting, validating and monitoring source deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, inline

from subtally.jobs.export import write_json_events
from subtally.jobs.ingest import IngestResult, ingest, read_deliveries
from subtally.jobs.quarantine import land_valid_rows, quarantine_invalid_rows
from subtally.operators.reshaping import union_by_name
from subtally.plans.dataset import Dataset, new_store
from subtally.schemas import FEED_A_EXPORT
from subtally.sources import monitoring
from subtally.sources.deliveries import extract_raw_records
from subtally.sources.records import (
    EVENT_SOURCES,
    FEED_A,
    FEED_B,
    RATES,
    SOURCES,
    Source,
)
from subtally.sources.text_rows import export_to_json, localize_leniently
from subtally.storage.scratch import new_scratch_location


def _land_sources(spark: SparkSession, data_dir: str, *sources: Source) -> IngestResult:
    return ingest(spark, data_dir, new_scratch_location(spark, "landing"), sources)


def _feed_b_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_raw_records(
        read_deliveries(Dataset(spark, data_dir), FEED_B), FEED_B
    )


def ingest_feed_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON platform's valid deliveries as typed events."""
    return _land_sources(spark, data_dir, FEED_A).tables.read(FEED_A.landing)


def ingest_feed_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV platform's valid deliveries as typed events, converting local times to UTC."""
    return _land_sources(spark, data_dir, FEED_B).tables.read(FEED_B.landing)


def ingest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the valid exchange-rate deliveries as typed rows."""
    return _land_sources(spark, data_dir, RATES).tables.read(RATES.landing)


def ingest_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all three sources and return each delivery's row count or rejection reason."""
    deliveries = _land_sources(spark, data_dir, *SOURCES).deliveries
    return deliveries.select(
        "source", "delivery_id", "accepted", "rows_landed", "error"
    )


def csv_to_json_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the JSON platform's text export as JSON events, with parseable amounts as numbers."""
    events = export_to_json(Dataset(spark, data_dir).read(FEED_A_EXPORT))
    write_json_events(events, new_scratch_location(spark, "json-events"))
    return events


def quarantine_feed_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the valid rows of the JSON platform's text export and quarantine the rest."""
    landing = new_store(spark, "landing")
    quarantined = land_valid_rows(
        landing, Dataset(spark, data_dir).read(FEED_A_EXPORT), FEED_A
    )
    return union_by_name([landing.read(FEED_A.raw), quarantined]).select(
        "event_id",
        "event_timestamp",
        "customer_created_at",
        "amount",
        "tax_amount",
        col("faults").isNotNull().alias("quarantined"),
        array_join("faults.column_name", ",").alias("bad_columns"),
    )


def quarantine_feed_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV platform's invalid time zones, timestamps and numbers for correction upstream."""
    records = _feed_b_records(spark, data_dir)
    quarantined = quarantine_invalid_rows(new_store(spark, "landing"), records, FEED_B)
    return quarantined.select("delivery_id", "record_no", inline("faults"))


def localize_with_zone_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the CSV platform's local times leniently, also accepting full time zone names."""
    return localize_leniently(_feed_b_records(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing and unexpected columns in each delivery."""
    data = Dataset(spark, data_dir)
    return union_by_name(
        monitoring.detect_schema_drift(read_deliveries(data, source), source)
        for source in SOURCES
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily volume and late-arriving data of each event feed."""
    data = Dataset(spark, data_dir)
    return union_by_name(
        monitoring.compute_source_freshness(read_deliveries(data, source), source)
        for source in EVENT_SOURCES
    )


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the deliveries that duplicate an earlier one, a sign of a stuck sender or fetcher."""
    data = Dataset(spark, data_dir)
    return union_by_name(
        monitoring.find_duplicate_deliveries(read_deliveries(data, source), source)
        for source in SOURCES
    )
