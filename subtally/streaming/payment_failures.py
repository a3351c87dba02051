"""The daily payment failure rate per app version.

Processed attempts are partitioned by month and sorted by time, so deduplicating a batch scans only
the time ranges it covers. Streaming ``dropDuplicates`` would keep every attempt in the state store
and shuffle all duplicates of an attempt to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros, upper
from pyspark.sql.streaming import StreamingQuery

from subtally.functions.calendar import day_start, month_label
from subtally.functions.money import safe_divide
from subtally.functions.vocabulary import COMPLETED, FAILED, has_status
from subtally.jobs.partitions import write_partitions
from subtally.operators.joins import null_safe_join, look_up
from subtally.operators.reshaping import union_by_name
from subtally.schemas import TIMESTAMP, LONG, DOUBLE, RAW_A_EVENTS, STRING, Table
from subtally.storage.scratch import materialize
from subtally.storage.store import Draft, Snapshot
from subtally.streaming.runner import StreamJob

# A batch covering more months than this scans them without predicate pushdown; results are equal.
MAX_PUSHED_SPANS = 60

PAYMENT_ATTEMPTS = Table.of(
    "payment_attempts",
    event_id=STRING,
    event_timestamp=TIMESTAMP,
    app_version=STRING,
    processing_status=STRING,
)
PAYMENT_FAILURES = Table.of(
    "payment_failures",
    event_day=TIMESTAMP,
    app_version=STRING,
    attempts=LONG,
    completed=LONG,
    failed=LONG,
    failure_rate=DOUBLE,
)


def _update_daily_metrics(metrics_df: DataFrame, attempts_df: DataFrame) -> DataFrame:
    increments_df = attempts_df.select(
        day_start("event_timestamp").alias("event_day"),
        "app_version",
        lit(1).alias("attempts"),
        has_status(COMPLETED).cast("long").alias("completed"),
        has_status(FAILED).cast("long").alias("failed"),
    )
    return (
        union_by_name([metrics_df, increments_df])
        .groupBy("event_day", "app_version")
        .agg(*[F.sum(name).alias(name) for name in ("attempts", "completed", "failed")])
        .withColumn("failure_rate", safe_divide(col("failed"), col("attempts")))
    )


def find_duplicate_attempts(snapshot: Snapshot, attempts_df: DataFrame) -> DataFrame:
    """Return the stored attempts that also appear in the batch.

    The batch is the join's build side, so stored rows are shuffled only if the batch is also large.
    """
    event_time = col("event_timestamp")
    micros = unix_micros(event_time)
    time_ranges_df = attempts_df.groupBy(month_label(event_time)).agg(
        F.min(micros), F.max(micros)
    )
    months, time_filter = [], lit(False)
    for month, start, end in time_ranges_df.collect():
        months.append(month)
        time_filter |= event_time.between(
            timestamp_micros(lit(start)), timestamp_micros(lit(end))
        )
    stored_df = snapshot.read(PAYMENT_ATTEMPTS, months)
    if len(months) <= MAX_PUSHED_SPANS:
        stored_df = stored_df.where(time_filter)
    # Joining on a struct makes the field comparison null-safe.
    join_key = struct(*PAYMENT_ATTEMPTS.columns).alias("attempt")
    duplicates_df = look_up(
        stored_df.select(join_key),
        attempts_df.select(join_key),
        ["attempt"],
        "left_semi",
    )
    return duplicates_df.select("attempt.*")


def _aggregate_batch(draft: Draft, batch: DataFrame) -> None:
    join_keys = PAYMENT_ATTEMPTS.columns
    month = month_label("event_timestamp")
    attempts_df = materialize(batch.distinct(), "attempts")
    new_df = null_safe_join(
        attempts_df, find_duplicate_attempts(draft, attempts_df), join_keys, "left_anti"
    )
    new_df = materialize(new_df, "new-attempts")
    folders = write_partitions(
        draft, PAYMENT_ATTEMPTS, new_df, month, ["event_timestamp"]
    )
    draft.extend(PAYMENT_ATTEMPTS, folders)
    draft.replace(
        PAYMENT_FAILURES, _update_daily_metrics(draft.read(PAYMENT_FAILURES), new_df)
    )


def start_payment_failures(job: StreamJob) -> StreamingQuery:
    """Maintain the JSON platform's daily counts of distinct, completed and failed attempts."""
    with job.warehouse().update() as draft:
        draft.create_if_absent(PAYMENT_ATTEMPTS)
        draft.create_if_absent(PAYMENT_FAILURES)
    attempts_df = (
        job.read(RAW_A_EVENTS)
        .dropna(subset=["event_id", "event_timestamp"])
        .withColumn("processing_status", upper("processing_status"))
        .select(*PAYMENT_ATTEMPTS.columns)
    )
    return job.start("payment_failures", attempts_df, _aggregate_batch)
