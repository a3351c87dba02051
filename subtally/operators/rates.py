"""Exchange rate cleaning and lookup by currency and month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    upper,
    when,
)

from subtally.functions.calendar import month_start
from subtally.functions.money import Money, finite, safe_divide, total
from subtally.functions.vocabulary import EUR
from subtally.operators.joins import look_up
from subtally.operators.reshaping import union_by_name

RATE_KEY = ["currency", "report_month"]


def is_foreign_currency() -> Column:
    """Return whether ``currency`` is not EUR and so needs a rate; null for a null currency."""
    return col("currency") != EUR


def effective_eur_rate(rate: Column | str) -> Column:
    """Return 1 for EUR, ignoring any rate delivered for it, and the given rate otherwise."""
    return coalesce(when(col("currency") == EUR, 1.0), rate)


def clean_rates(raw_rates: DataFrame) -> DataFrame:
    """Deduplicate by date and upper-cased currency, keeping the highest finite rate."""
    return raw_rates.groupBy("date", upper("currency").alias("currency")).agg(
        F.max(finite(col("rate_to_eur"))).alias("rate_to_eur")
    )


def monthly_rates(rates: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate cleaned rates to one row per currency and month to prevent join fan-out.

    ``rate`` is the latest-dated non-null rate. ``quotes`` counts the month's rows,
    ``usable_quotes`` counts those with a rate, and ``rate_sum`` is their exact sum. ``per``
    lists additional grouping columns that distinguish multiple sets of rates.
    """
    rate = col("rate_to_eur")
    return rates.groupBy(
        "currency", month_start("date").alias("report_month"), *per
    ).agg(
        max_by(rate, when(rate.isNotNull(), col("date"))).alias("rate"),
        count("*").alias("quotes"),
        count(rate).alias("usable_quotes"),
        *Money.of(rate).map(F.sum).named("rate_sum"),
    )


def with_report_month(events: DataFrame) -> DataFrame:
    """Add ``report_month``, the start of each event's UTC month."""
    return events.withColumn("report_month", month_start("event_timestamp"))


def attach_rate(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the ``rate`` for each row's ``currency`` and ``report_month``; null if there is none."""
    rate_lookup = monthly_rates(rates).select(*RATE_KEY, "rate")
    return look_up(df, rate_lookup, RATE_KEY).withColumn(
        "rate", effective_eur_rate("rate")
    )


def attach_rate_to_totals(totals: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``rate`` like :func:`attach_rate`, for pre-aggregated rows that have no key skew."""
    rate_lookup = monthly_rates(rates).select(*RATE_KEY, "rate")
    return totals.join(rate_lookup, RATE_KEY, "left").withColumn(
        "rate", effective_eur_rate("rate")
    )


def events_missing_rate(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Return foreign-currency events with no rate for their month, adding ``report_month``."""
    foreign_events = with_report_month(events.where(is_foreign_currency()))
    return attach_rate(foreign_events, rates).where(col("rate").isNull()).drop("rate")


def rate_timeline(event_counts: DataFrame, rates: DataFrame) -> DataFrame:
    """Return one row per foreign currency and month that has rates or ``events``.

    ``previous_rate`` is the last non-null rate from an earlier month. Each window partition holds
    one row per month, regardless of event volume.
    """
    quoted_rates = monthly_rates(rates).select(*RATE_KEY, "rate")
    prior_months_window = (
        Window.partitionBy("currency")
        .orderBy("report_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_by_name([quoted_rates, event_counts.select(*RATE_KEY, "events")])
        .where(is_foreign_currency() & col("report_month").isNotNull())
        .groupBy(*RATE_KEY)
        .agg(F.max("rate").alias("rate"), total("events").alias("events"))
        .withColumn(
            "previous_rate", last("rate", ignorenulls=True).over(prior_months_window)
        )
    )


def rate_evolution(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each foreign currency's monthly rate, ratio to the previous rate and event count."""
    event_counts = with_report_month(events).withColumn("events", lit(1))
    rate_ratio = safe_divide(col("rate"), col("previous_rate"))
    return rate_timeline(event_counts, rates).select(
        *RATE_KEY, "rate", "previous_rate", rate_ratio.alias("rate_ratio"), "events"
    )


def base_rates(rates: DataFrame) -> DataFrame:
    """Return each currency's earliest-dated non-null rate as ``base_rate``."""
    valid_rates = rates.dropna(subset=["date", "rate_to_eur"])
    return valid_rates.groupBy("currency").agg(
        min_by("rate_to_eur", "date").alias("base_rate")
    )


def rate_conflicts(raw_rates: DataFrame, events: DataFrame) -> DataFrame:
    """Return the currency-month pairs with multiple quote dates or multiple distinct rates.

    The report counts such a month's ``events`` once per date, using each date's highest rate.
    """
    rate = finite(col("rate_to_eur"))
    conflicts = (
        raw_rates.dropna(subset=["date", "currency"])
        .groupBy(
            upper("currency").alias("currency"),
            month_start("date").alias("report_month"),
        )
        .agg(
            count_distinct("date").alias("quote_dates"),
            count_distinct(rate).alias("different_rates"),
            F.min(rate).alias("lowest_rate"),
            F.max(rate).alias("highest_rate"),
        )
        .where(greatest("quote_dates", "different_rates") > 1)
    )
    event_counts = (
        with_report_month(events).groupBy(*RATE_KEY).agg(count("*").alias("events"))
    )
    return conflicts.join(event_counts, RATE_KEY, "left").fillna({"events": 0})
