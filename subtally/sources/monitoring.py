"""Monitor deliveries for volume, freshness, schema drift and duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_min,
    col,
    concat,
    count,
    inline,
    lit,
    sha2,
    size,
    struct,
    transform,
    unhex,
)

from subtally.functions.arrays import evaluate_once
from subtally.functions.calendar import SECONDS_PER_DAY, day_start, seconds_between
from subtally.operators.joins import join_salted
from subtally.sources.deliveries import validate_deliveries
from subtally.sources.records import Source
from subtally.storage.scratch import materialize


def compute_source_freshness(
    deliveries: DataFrame, source: Source, late_after_seconds: float = SECONDS_PER_DAY
) -> DataFrame:
    """Aggregate deliveries, rejections, landed rows and event-time lag by day received.

    Each delivery is summarised within its own row, so records are never exploded or shuffled.
    """
    event_times = col("records")[source.time_column]

    def is_late(event_time: Column) -> Column:
        return seconds_between(event_time, "received_at") > late_after_seconds

    return (
        validate_deliveries(deliveries, source)
        .groupBy(
            lit(source.name).alias("source"),
            day_start("received_at").alias("received_day"),
        )
        .agg(
            count("*").alias("deliveries"),
            count("error").alias("rejected"),
            F.sum(size(event_times)).alias("rows_landed"),
            F.sum(size(F.filter(event_times, is_late))).alias("late_rows"),
            F.max(seconds_between(array_min(event_times), "received_at")).alias(
                "max_lag_seconds"
            ),
            F.max(array_max(event_times)).alias("newest_event"),
        )
    )


def detect_schema_drift(deliveries: DataFrame, source: Source) -> DataFrame:
    """Return one row for each missing or unexpected column in each delivery."""
    expected_columns = lit(source.raw.columns)

    def label_columns(names: Column, drift_type: str) -> Column:
        return transform(
            names,
            lambda name: struct(
                name.alias("column_name"), lit(drift_type).alias("drift")
            ),
        )

    def diff_columns(actual_columns: Column) -> Column:
        return concat(
            label_columns(array_except(expected_columns, actual_columns), "missing"),
            label_columns(array_except(actual_columns, expected_columns), "extra"),
        )

    drift = evaluate_once(source.wire.column_names(col("body")), diff_columns)
    return deliveries.select(
        lit(source.name).alias("source"), "delivery_id", inline(drift)
    )


def find_duplicate_deliveries(deliveries: DataFrame, source: Source) -> DataFrame:
    """Return deliveries with a duplicate body, each with the ID of its first occurrence.

    Bodies are read once; only their SHA-256 fingerprints are grouped and joined.
    """
    hashed_df = deliveries.where(col("body").isNotNull()).select(
        "delivery_id", "received_at", unhex(sha2("body", 256)).alias("fingerprint")
    )
    fingerprints = materialize(hashed_df, "fingerprints")
    first_deliveries = (
        fingerprints.groupBy("fingerprint")
        .agg(
            F.min(struct("received_at", "delivery_id")).alias("first"),
            count("*").alias("n"),
        )
        .where(col("n") > 1)
    )
    return (
        join_salted(fingerprints, first_deliveries, ["fingerprint"], "inner")
        .where(col("delivery_id") != col("first.delivery_id"))
        .select(
            lit(source.name).alias("source"),
            "delivery_id",
            "received_at",
            col("first.delivery_id").alias("first_delivery_id"),
            seconds_between("first.received_at", "received_at").alias("seconds_later"),
        )
    )
