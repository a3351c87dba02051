"""Data profiling queries for the raw tables."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from subtally.operators import profiling, sketches
from subtally.operators.profiling import KeyCheck
from subtally.operators.reshaping import union_by_name
from subtally.plans.dataset import Dataset
from subtally.schemas import (
    FEED_A_EXPORT,
    RAW_A_EVENTS,
    RAW_B_EVENTS,
    RAW_TABLES,
    Table,
)

_FEEDS = (RAW_A_EVENTS, RAW_B_EVENTS)

_CATEGORICAL_COLUMNS = {
    RAW_A_EVENTS: (
        "subscription_type",
        "event_type",
        "renewal_period",
        "currency",
        "processing_status",
    ),
    RAW_B_EVENTS: ("plan", "type", "ccy"),
}

_KEY_CHECKS = {
    RAW_A_EVENTS: (
        KeyCheck("session_id"),
        KeyCheck("customer_uuid", 2),
        KeyCheck("event_id"),
    ),
    RAW_B_EVENTS: (KeyCheck("id", counted="row_hash"),),
}

# The columns that summarize an event, using each feed's source column names.
_PREVIEW_COLUMNS = {
    RAW_A_EVENTS: (
        "event_id",
        "event_timestamp",
        "event_type",
        "customer_uuid",
        "amount",
    ),
    RAW_B_EVENTS: ("id", "ts", "type", "cid", "price"),
}

_CUSTOMER_ID_COLUMNS = {RAW_A_EVENTS: "customer_uuid", RAW_B_EVENTS: "cid"}


def _profile_tables(
    tables: Iterable[Table], profile_func: Callable[[Table], DataFrame]
) -> DataFrame:
    return union_by_name(
        profile_func(table).select(lit(table.name).alias("table_name"), "*")
        for table in tables
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape, data types and completeness of every raw table."""
    data = Dataset(spark, data_dir)
    return _profile_tables(
        RAW_TABLES, lambda table: profiling.column_profile(data.read(table))
    )


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of raw numeric and time columns."""
    data = Dataset(spark, data_dir)
    values = _profile_tables(
        RAW_TABLES, lambda table: profiling.unpivot_numeric_values(data.read(table))
    )
    return profiling.numeric_summary(values, ["table_name", "column_name"])


def profile_text_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the populated, empty, distinct and most frequent values of the untyped export."""
    return profiling.text_summary(Dataset(spark, data_dir).read(FEED_A_EXPORT))


def profile_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of every column in both feeds."""
    data = Dataset(spark, data_dir)
    return _profile_tables(_FEEDS, lambda feed: profiling.cardinality(data.read(feed)))


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column in both feeds."""
    data = Dataset(spark, data_dir)
    return _profile_tables(
        _FEEDS, lambda feed: sketches.approx_cardinality(data.read(feed))
    )


def value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each raw value in the categorical columns of both feeds."""
    data = Dataset(spark, data_dir)
    return _profile_tables(
        _FEEDS,
        lambda feed: profiling.value_domains(
            data.read(feed), _CATEGORICAL_COLUMNS[feed]
        ),
    )


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the session, customer and event ids that occur more often than expected."""
    data = Dataset(spark, data_dir)
    return _profile_tables(
        _FEEDS,
        lambda feed: profiling.find_duplicate_keys(data.read(feed), _KEY_CHECKS[feed]),
    )


def rows_with_repeated_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with a duplicate session, customer or event id."""
    data = Dataset(spark, data_dir)

    def find_duplicates(feed: Table) -> DataFrame:
        columns = [
            col(name).alias(alias)
            for name, alias in zip(
                _PREVIEW_COLUMNS[feed], _PREVIEW_COLUMNS[RAW_A_EVENTS]
            )
        ]
        return profiling.find_rows_with_duplicate_keys(
            data.read(feed), _KEY_CHECKS[feed], columns
        )

    return _profile_tables(_FEEDS, find_duplicates)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct versions of each duplicated event from the JSON platform."""
    return profiling.distinct_versions(
        Dataset(spark, data_dir).read(RAW_A_EVENTS), "event_id"
    )


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact duplicate rows in each feed."""
    data = Dataset(spark, data_dir)
    return _profile_tables(
        _FEEDS, lambda feed: profiling.duplicate_row_count(data.read(feed))
    )


def rows_with_value(
    spark: SparkSession, data_dir: str, column: str = "currency", value: object = "GBP"
) -> DataFrame:
    """Filter the JSON platform's raw rows by a column value; defaults to rows billed in GBP."""
    return profiling.rows_with_value(
        Dataset(spark, data_dir).read(RAW_A_EVENTS), column, value
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer ids, such as resellers, with about 1% or more of a feed's rows."""
    data = Dataset(spark, data_dir)
    heavy_hitters = _profile_tables(
        _FEEDS,
        lambda feed: sketches.heavy_hitters(
            data.read(feed), _CUSTOMER_ID_COLUMNS[feed]
        ),
    )
    return heavy_hitters.withColumnRenamed("value", "customer_id")
