"""Lineage of the report's metrics, and their revision history across deliveries.

The inputs are raw rows with ``PROVENANCE_COLUMNS``, which are null for the historical load.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc_nulls_last,
    explode,
    lag,
    lit,
    struct,
    timestamp_seconds,
    unix_date,
    upper,
    when,
)

from subtally.functions.calendar import SECONDS_PER_DAY, month_start, utc_date
from subtally.functions.money import Money, finite, convert_to_eur
from subtally.functions.vocabulary import CANCELLED, is_type, months_paid
from subtally.operators.cleaning import (
    FEEDS,
    clean_feed,
    required_tie_break_columns,
    get_latest_raw_records,
    latest_version_order,
)
from subtally.operators.joins import null_safe_join, look_up
from subtally.operators.rates import RATE_KEY, effective_eur_rate, with_report_month
from subtally.operators.report import (
    REPORT_METRICS,
    REPORT_INPUT_COLUMNS,
    REPORT_KEY,
    convert_totals,
    currency_totals,
    format_report_totals,
)
from subtally.operators.reshaping import first_per_group, union_by_name
from subtally.schemas import EVENT_KEY
from subtally.storage.scratch import materialize

PROVENANCE_COLUMNS = ("received_at", "delivery_id", "record_no")

# Sentinel arrival day for the historical load; sorts before any delivery.
MIN_ARRIVAL_DAY = -(2**31)


def _normalize_rate_quotes(raw_rates: DataFrame) -> DataFrame:
    cleaned = {"currency": upper("currency"), "rate_to_eur": finite(col("rate_to_eur"))}
    return raw_rates.withColumns(cleaned | {"report_month": month_start("date")})


def report_lineage(
    raw_a: DataFrame, raw_b: DataFrame, raw_rates: DataFrame
) -> DataFrame:
    """Trace each reported event and its rate to the delivery records they first arrived in.

    Returns one row for each time the report counts an event.
    """
    columns = ["event_id", *REPORT_INPUT_COLUMNS, "delivery_id", "record_no"]
    events = union_by_name(
        get_latest_raw_records(raw, feed, columns, then=PROVENANCE_COLUMNS)
        for raw, feed in zip((raw_a, raw_b), FEEDS)
    )
    highest_rate_first = [desc_nulls_last("rate_to_eur"), *PROVENANCE_COLUMNS]
    rates = first_per_group(
        _normalize_rate_quotes(raw_rates), ["date", "currency"], highest_rate_first
    ).select(
        *RATE_KEY,
        struct("date", "rate_to_eur", "delivery_id", "record_no").alias("quote"),
    )
    mrr_eur = when(is_type(CANCELLED), 0.0).otherwise(
        convert_to_eur("amount").value() / months_paid()
    )
    return (
        look_up(with_report_month(events), rates, RATE_KEY)
        .withColumn("rate", effective_eur_rate("quote.rate_to_eur"))
        .where(col("rate").isNotNull())
        .select(
            *EVENT_KEY,
            col("quote.date").alias("rate_date"),
            "report_month",
            "subscription_type",
            col("country_code").alias("country"),
            Money.of("rate").value().alias("rate"),
            mrr_eur.alias("mrr_eur"),
            "delivery_id",
            "record_no",
            col("quote.delivery_id").alias("rate_delivery_id"),
            col("quote.record_no").alias("rate_record_no"),
        )
    )


def _with_arrival_day(df: DataFrame) -> DataFrame:
    arrival_day = coalesce(unix_date(utc_date("received_at")), lit(MIN_ARRIVAL_DAY))
    return df.withColumn("since", arrival_day)


def _version_validity_intervals(raw_feeds: Sequence[DataFrame]) -> DataFrame:
    """Return every event version that was ever current, with its ``[since, until)`` day interval.

    ``until`` is null for the current version. Events are first deduplicated to one version per
    arrival day to keep the window partitions small.
    """
    tie_break_cols = required_tie_break_columns(REPORT_INPUT_COLUMNS)
    columns = list(
        dict.fromkeys(["event_id", "since", *REPORT_INPUT_COLUMNS, *tie_break_cols])
    )
    versions = union_by_name(
        clean_feed(_with_arrival_day(raw), feed, columns, per=["since"])
        for raw, feed in zip(raw_feeds, FEEDS)
    )
    version_window = Window.partitionBy(*EVENT_KEY).orderBy(
        *latest_version_order(tie_break_cols), "since"
    )
    superseded_on = F.min("since").over(
        version_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return versions.withColumn("until", superseded_on).where(
        "until is null or since < until"
    )


def _daily_reports(totals: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each report row's ``figures``, or null, for every ``day`` they may have changed.

    The joins process only a few rows per report row and day, regardless of event volume.
    """
    event_days = totals.select(
        *REPORT_KEY, explode(array("since", "until")).alias("day")
    )
    rate_days = quotes.select(*RATE_KEY, col("since").alias("day")).distinct()
    rate_days = (
        totals.select(*REPORT_KEY, "currency").distinct().join(rate_days, RATE_KEY)
    )
    change_days = (
        union_by_name([event_days, rate_days])
        .where("day is not null")
        .select(*REPORT_KEY, "day")
    )
    change_days = materialize(change_days.distinct(), "days")

    effective_totals = null_safe_join(totals, change_days, REPORT_KEY, "inner")
    effective_totals = effective_totals.where(
        "since <= day and (until is null or day < until)"
    )
    rates = (
        quotes.join(
            change_days.select("report_month", "day").distinct(), "report_month"
        )
        .where("since <= day")
        .groupBy("day", "date", "currency")
        .agg(F.max("rate_to_eur").alias("rate_to_eur"))
    )
    reports = format_report_totals(
        convert_totals(effective_totals, rates, per=["day"]), extra=["day"]
    )
    reports = reports.select(
        *change_days.columns, struct(*REPORT_METRICS).alias("figures")
    )
    return null_safe_join(change_days, reports, change_days.columns, "left")


def _change_type(before: Column, after: Column) -> Column:
    return (
        when(before.isNull(), "inserted")
        .when(after.isNull(), "deleted")
        .otherwise("updated")
    )


def report_revisions(
    raw_a: DataFrame, raw_b: DataFrame, raw_rates: DataFrame
) -> DataFrame:
    """Return the report rows inserted, updated or deleted by each day's deliveries.

    Events are read once for all days and aggregated by validity interval.
    """
    totals = materialize(
        currency_totals(
            _version_validity_intervals([raw_a, raw_b]), per=["since", "until"]
        ),
        "totals",
    )
    before, after = col("before"), col("figures")
    return (
        _daily_reports(totals, _with_arrival_day(_normalize_rate_quotes(raw_rates)))
        .withColumn(
            "before", lag(after).over(Window.partitionBy(*REPORT_KEY).orderBy("day"))
        )
        .where((col("day") > MIN_ARRIVAL_DAY) & ~before.eqNullSafe(after))
        .select(
            timestamp_seconds(col("day").cast("long") * SECONDS_PER_DAY).alias(
                "revised_on"
            ),
            *REPORT_KEY,
            _change_type(before, after).alias("change_type"),
            "figures.*",
        )
    )
