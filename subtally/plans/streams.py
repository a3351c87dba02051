"""Queries that run a stream over all available input and return its sink table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from subtally.jobs.summaries import ACCOUNTS, REPORT
from subtally.operators.report import REPORT_METRICS, REPORT_KEY
from subtally.operators.reshaping import union_by_name
from subtally.schemas import UNIFIED_EVENTS
from subtally.sources.records import FEED_A, FEED_B
from subtally.storage.scratch import new_scratch_location
from subtally.storage.store import TableStore
from subtally.streaming.deliveries import start_ingest
from subtally.streaming.events import start_event_merge
from subtally.streaming.payment_failures import PAYMENT_FAILURES, start_payment_failures
from subtally.streaming.rate_alerts import RATE_GAPS, start_missing_rate_alerts
from subtally.streaming.runner import StreamJob

_A_COLUMNS = (
    "event_id",
    "event_timestamp",
    "event_type",
    "customer_uuid",
    "currency",
    "amount",
)
_B_COLUMNS = ("id", "ts", "type", "cid", "ccy", "price")


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, start: Callable[[StreamJob], StreamingQuery]
) -> TableStore:
    job = StreamJob(spark, data_dir, new_scratch_location(spark, "warehouse"))
    start(job).awaitTermination()
    return job.warehouse()


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest accepted records from both event feeds exactly once, as deliveries arrive."""
    warehouse = _run_stream_to_completion(spark, data_dir, start_ingest)
    lineage_columns = ("delivery_id", "record_no")
    return union_by_name(
        warehouse.read(source.landing)
        .select(lit(source.name), *lineage_columns, *columns)
        .toDF("source", *lineage_columns, *_A_COLUMNS)
        for source, columns in ((FEED_A, _A_COLUMNS), (FEED_B, _B_COLUMNS))
    )


def stream_unified_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into the unified events table as raw rows arrive from both platforms."""
    return _run_stream_to_completion(spark, data_dir, start_event_merge).read(
        UNIFIED_EVENTS
    )


def stream_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the monthly report, retracting superseded event versions."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, partial(start_event_merge, summaries=[REPORT])
    )
    return warehouse.read(REPORT.table).select(*REPORT_KEY, *REPORT_METRICS)


def stream_subscription_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each account's status and paid-through month."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, partial(start_event_merge, summaries=[ACCOUNTS])
    )
    return warehouse.read(ACCOUNTS.table)


def stream_missing_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert as soon as events arrive for a currency and month with no exchange rate."""
    return _run_stream_to_completion(spark, data_dir, start_missing_rate_alerts).read(
        RATE_GAPS
    )


def stream_payment_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily payment failure rate per app release."""
    return _run_stream_to_completion(spark, data_dir, start_payment_failures).read(
        PAYMENT_FAILURES
    )
