"""Alerts for incoming events whose currency and month have no exchange rate."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from subtally.operators.joins import null_safe_join
from subtally.operators.rates import (
    RATE_KEY,
    attach_rate_to_totals,
    clean_rates,
    is_foreign_currency,
    with_report_month,
)
from subtally.operators.reshaping import union_by_name
from subtally.schemas import TIMESTAMP, LONG, RAW_RATES, STRING, Table
from subtally.storage.scratch import materialize
from subtally.storage.store import Draft
from subtally.streaming.events import read_event_versions
from subtally.streaming.runner import StreamJob

logger = logging.getLogger(__name__)

_GAP_KEY = ("platform", *RATE_KEY)

# RATE_GAPS holds current totals per gap. RATE_ALERTS gets one row when a gap is first detected.
RATE_GAPS = Table.of(
    "rate_gaps",
    platform=STRING,
    currency=STRING,
    report_month=TIMESTAMP,
    affected_rows=LONG,
    first_event_at=TIMESTAMP,
    last_event_at=TIMESTAMP,
)
RATE_ALERTS = Table.of("rate_alerts", **RATE_GAPS.types, raised_at=TIMESTAMP)


def _record_gaps(rates: DataFrame, draft: Draft, running_totals: DataFrame) -> None:
    missing_rate_df = attach_rate_to_totals(running_totals, rates).where(
        col("rate").isNull()
    )
    gaps_df = materialize(missing_rate_df, "gaps")
    existing_df = draft.read(RATE_GAPS)
    new_df = null_safe_join(
        gaps_df, existing_df.select(*_GAP_KEY), _GAP_KEY, "left_anti"
    )
    if new_gap_count := new_df.count():
        logger.warning(
            "Events arrived in %d more currency months without a rate", new_gap_count
        )
        draft.append(RATE_ALERTS, new_df.withColumn("raised_at", current_timestamp()))
    unchanged_df = null_safe_join(
        existing_df, gaps_df.select(*_GAP_KEY), _GAP_KEY, "left_anti"
    )
    draft.replace(RATE_GAPS, union_by_name([unchanged_df, gaps_df]))


def start_missing_rate_alerts(job: StreamJob) -> StreamingQuery:
    """Count incoming rows that cannot be converted to EUR, and alert once per rate gap.

    Every version of an event is counted. The state has one row per platform, currency and month.
    """
    with job.warehouse().update() as draft:
        draft.create_if_absent(RATE_GAPS)
        draft.create_if_absent(RATE_ALERTS)
    running_totals = (
        with_report_month(read_event_versions(job).where(is_foreign_currency()))
        .groupBy(*_GAP_KEY)
        .agg(
            count("*").alias("affected_rows"),
            F.min("event_timestamp").alias("first_event_at"),
            F.max("event_timestamp").alias("last_event_at"),
        )
    )
    process_batch = partial(_record_gaps, clean_rates(job.read_static(RAW_RATES)))
    return job.start("rate_alerts", running_totals, process_batch, output_mode="update")
