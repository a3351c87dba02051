"""Derive states, plan changes and anomalies from each account's event sequence.

There is no subscription ID, so an account (a platform and customer) holds one subscription.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from subtally.functions import vocabulary as words
from subtally.functions.calendar import (
    month_number,
    month_start,
    month_start_from_number,
    seconds_between,
)
from subtally.functions.vocabulary import (
    CANCELLED,
    RENEWED,
    STARTED,
    is_payment,
    is_type,
)
from subtally.operators.joins import join_salted
from subtally.operators.sequences import Sequences
from subtally.operators.skew import hot_keys_from_counts
from subtally.schemas import ACCOUNT_KEY, EVENT_ORDER
from subtally.storage.scratch import materialize

PLAN_COLUMNS = ("subscription_type", "renewal_period")

# The event columns that describe an account's lifecycle, excluding monetary columns.
LIFECYCLE_INPUT_COLUMNS = (*ACCOUNT_KEY, *EVENT_ORDER, "event_type", *PLAN_COLUMNS)

DOUBLE_CHARGE_SECONDS = 600


def lifecycle_events(events: DataFrame) -> DataFrame:
    """Filter to starts, renewals and cancellations with a non-null customer and timestamp."""
    has_required_fields = (
        col("customer_uuid").isNotNull() & col("event_timestamp").isNotNull()
    )
    return events.where(
        has_required_fields & col("event_type").isin(*words.LIFECYCLE_TYPES)
    )


def _status() -> Column:
    return when(is_type(CANCELLED), "cancelled").otherwise("subscribed")


def _sequence_events(
    events: DataFrame, keys: Sequence[str], carried: Sequence[str]
) -> Sequences:
    projected = events.select(*keys, *EVENT_ORDER, *carried)
    return Sequences.of(projected, keys, EVENT_ORDER).with_places(carried)


def _differs_from_previous(columns: Sequence[str]) -> Column:
    return struct(*columns) != struct(*[col(f"previous.{name}") for name in columns])


def account_states(events: DataFrame) -> DataFrame:
    """Return the account's status and ``paid_through_month`` after each lifecycle event."""
    last_month = month_start_from_number(
        month_number("event_timestamp") + words.months_paid() - 1
    )
    return lifecycle_events(events).select(
        *ACCOUNT_KEY,
        _status().alias("status"),
        "event_id",
        "event_timestamp",
        *PLAN_COLUMNS,
        when(~is_type(CANCELLED), last_month).alias("paid_through_month"),
    )


def subscription_history(events: DataFrame) -> DataFrame:
    """Build each account's SCD Type 2 history: one row per run of the same status and plan."""
    state_columns = ["status", *PLAN_COLUMNS]
    states = lifecycle_events(events).withColumn("status", _status())

    def filter_run_starts(df: DataFrame) -> DataFrame:
        events_left = col("length") - col("position") + 1
        return df.where(_differs_from_previous(state_columns)).withColumn(
            "events_left", events_left
        )

    run_starts = _sequence_events(states, ACCOUNT_KEY, state_columns).transform(
        filter_run_starts
    )
    runs = run_starts.with_places(["events_left"]).rows()
    return runs.select(
        *ACCOUNT_KEY,
        col("position").alias("version_no"),
        *state_columns,
        col("event_timestamp").alias("valid_from"),
        col("next.event_timestamp").alias("valid_to"),
        (col("events_left") - coalesce("next.events_left", lit(0))).alias("events"),
    )


def lifecycle_anomalies(events: DataFrame) -> DataFrame:
    """Find events that violate an account's expected order of start, renewals and cancellation."""
    post_cancel_anomaly = when(is_type(RENEWED), "renewal_after_cancel").when(
        is_type(CANCELLED), "double_cancel"
    )
    anomaly = (
        when(col("previous").isNull(), when(~is_type(STARTED), "no_start"))
        .when(col("previous.event_type") == CANCELLED, post_cancel_anomaly)
        .when(is_type(STARTED), "start_without_cancel")
    )
    return (
        _sequence_events(lifecycle_events(events), ACCOUNT_KEY, ["event_type"])
        .rows()
        .select(
            "platform",
            "event_id",
            "customer_uuid",
            "event_timestamp",
            anomaly.alias("anomaly"),
            col("previous.event_id").alias("previous_event_id"),
        )
        .where(col("anomaly").isNotNull())
    )


def plan_transitions(events: DataFrame) -> DataFrame:
    """Count plan changes between an account's consecutive payments, per month and platform."""
    payments = lifecycle_events(events).where(is_payment())
    return (
        _sequence_events(payments, ACCOUNT_KEY, PLAN_COLUMNS)
        .rows()
        .where(col("previous").isNotNull() & _differs_from_previous(PLAN_COLUMNS))
        .groupBy(
            month_start("event_timestamp").alias("report_month"),
            "platform",
            col("previous.subscription_type").alias("from_tier"),
            col("previous.renewal_period").alias("from_period"),
            col("subscription_type").alias("to_tier"),
            col("renewal_period").alias("to_period"),
        )
        .agg(
            count("*").alias("changes"),
            count_distinct("customer_uuid").alias("accounts"),
        )
    )


def double_charges(
    events: DataFrame, within_seconds: float = DOUBLE_CHARGE_SECONDS
) -> DataFrame:
    """Find payments made shortly after another with the same account, currency and amount."""
    is_charge = is_payment() & col("currency").isNotNull() & (col("amount") > 0)
    charge_key = (*ACCOUNT_KEY, "currency", "amount")
    gap_seconds = seconds_between("previous.event_timestamp", "event_timestamp")
    return (
        _sequence_events(
            lifecycle_events(events).where(is_charge), charge_key, carried=()
        )
        .rows()
        .where(gap_seconds <= within_seconds)
        .select(
            "platform",
            "event_id",
            "customer_uuid",
            "event_timestamp",
            "currency",
            "amount",
            col("previous.event_id").alias("previous_event_id"),
            gap_seconds.alias("gap_seconds"),
        )
    )


def payment_recovery(raw_a: DataFrame) -> DataFrame:
    """Report whether and how quickly each failed payment on the JSON platform later completed."""
    event_time = col("event_timestamp")
    is_failed = col("failed")
    attempts = (
        raw_a.dropna(subset=["event_id", "event_timestamp"])
        .where(words.has_status(words.FAILED) | words.has_status(words.COMPLETED))
        .select("event_id", event_time, words.has_status(words.FAILED).alias("failed"))
    )
    failed_at = when(is_failed, event_time)
    failures = attempts.groupBy("event_id").agg(
        F.min(failed_at).alias("first_failed_at"),
        count_distinct(failed_at).alias("failed_attempts"),
        count("*").alias("count"),
    )
    failures = materialize(failures.where("failed_attempts > 0"), "failures")
    is_recovery = ~is_failed & (event_time > col("first_failed_at"))
    return (
        join_salted(
            attempts,
            failures,
            ["event_id"],
            "inner",
            hot_keys_from_counts(failures, ["event_id"]),
        )
        .groupBy("event_id", "first_failed_at", "failed_attempts")
        .agg(F.min(when(is_recovery, event_time)).alias("recovered_at"))
        .withColumn(
            "seconds_to_recover", seconds_between("first_failed_at", "recovered_at")
        )
    )
