"""The monthly finance report and its audit.

Events are pre-aggregated per currency before the rate join. The join then processes a few rows per
month instead of every event, and exact decimal arithmetic keeps the result identical.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    lead,
    lit,
    row_number,
    when,
)

from subtally.functions.money import Money, total
from subtally.functions.vocabulary import (
    CANCELLED,
    EUR,
    RENEWED,
    STARTED,
    is_type,
    is_yearly,
)
from subtally.operators.rates import (
    RATE_KEY,
    is_foreign_currency,
    monthly_rates,
    effective_eur_rate,
    with_report_month,
)
from subtally.operators.reshaping import named

# Event columns required by the report.
REPORT_INPUT_COLUMNS = (
    "platform",
    "event_timestamp",
    "event_type",
    "country_code",
    "subscription_type",
    "renewal_period",
    "currency",
    "amount",
)

REPORT_KEY = ("report_month", "platform", "subscription_type", "country")
REPORT_ORDER = ("report_month", "platform", "country", "subscription_type")
LIFECYCLE_COUNTS = {
    "acquisitions": STARTED,
    "renewals": RENEWED,
    "cancellations": CANCELLED,
}
REPORT_METRICS = (*LIFECYCLE_COUNTS, "mrr_eur")

# Additive counts for a report row. Like annual_eur, they can be summed and retracted exactly.
TOTAL_COUNTS = ("events", "priced_events", *LIFECYCLE_COUNTS)

DEFAULT_PREVIEW_ROWS = 100


def lifecycle_event_count() -> Column:
    """Return the sum of acquisitions, renewals and cancellations."""
    return col("acquisitions") + col("renewals") + col("cancellations")


def currency_totals(
    events: DataFrame,
    weight: Column | None = None,
    per: Sequence[str] = (),
    **extra_aggs: Column
) -> DataFrame:
    """Aggregate event counts and ``annual_amount`` by report key and currency.

    A cancellation contributes 0; any other event its annualised amount. ``priced_events`` counts
    those with a non-null contribution. Each event counts ``weight`` times, so -1 retracts it.
    ``per`` lists additional grouping columns, and ``extra_aggs`` additional aggregates.
    """
    weight = lit(1) if weight is None else weight
    weighted_amount = when(is_type(CANCELLED), 0.0).otherwise(col("amount") * weight)
    annual_amount = Money.of(weighted_amount).times(when(is_yearly(), 1).otherwise(12))

    def weighted_count_if(condition: Column) -> Column:
        return F.sum(when(condition, weight).otherwise(0))

    return (
        with_report_month(events)
        .withColumnRenamed("country_code", "country")
        .groupBy(*REPORT_KEY, "currency", *per)
        .agg(
            F.sum(weight).alias("events"),
            weighted_count_if(weighted_amount.isNotNull()).alias("priced_events"),
            *[
                weighted_count_if(is_type(event_type)).alias(name)
                for name, event_type in LIFECYCLE_COUNTS.items()
            ],
            *annual_amount.map(F.sum).named("annual_amount"),
            *named(extra_aggs),
        )
    )


def annual_eur(rate: Money) -> list[Column]:
    """Build aggregates that sum :func:`currency_totals`' ``annual_amount`` at the given rate."""
    return Money.column("annual_amount").at(rate).map(F.sum).named("annual_eur")


def convert_totals(
    totals: DataFrame, rates: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Convert :func:`currency_totals` into counts and ``annual_eur`` per report row.

    An event counts once for each usable rate of its currency and month: not at all without one,
    and twice in a month that is quoted on two dates. EUR counts at least once, always at rate 1.
    ``per`` lists additional join and grouping columns, giving a separate report for each value.
    """
    eur_multiplier = when(col("currency") == EUR, coalesce("quotes", lit(1)))
    multiplier = coalesce(eur_multiplier, "usable_quotes")
    rate = Money(
        coalesce(eur_multiplier, "rate_sum"),
        coalesce(eur_multiplier * 0.0, "rate_sum_rough"),
    )
    return (
        totals.join(monthly_rates(rates, per), [*RATE_KEY, *per], "left")
        .where(multiplier > 0)
        .groupBy(*REPORT_KEY, *per)
        .agg(
            *[F.sum(col(name) * multiplier).alias(name) for name in TOTAL_COUNTS],
            *annual_eur(rate),
        )
    )


def format_report_totals(totals: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Select the report columns from :func:`convert_totals`. Amounts are rounded only here."""
    mrr_eur = when(
        col("priced_events") > 0, Money.column("annual_eur").cents_per_month()
    )
    return totals.select(
        *REPORT_KEY, *LIFECYCLE_COUNTS, mrr_eur.alias("mrr_eur"), *extra
    )


def report_from_totals(totals: DataFrame, rates: DataFrame) -> DataFrame:
    """Build the report from :func:`currency_totals`, which are independent of the rates."""
    return format_report_totals(convert_totals(totals, rates))


def monthly_report(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute lifecycle event counts and ``mrr_eur`` per month, platform, tier and country.

    ``mrr_eur`` is the monthly value of that month's events only. For the MRR of all subscriptions
    active at month end, see :func:`subtally.operators.recurring.active_mrr`.
    """
    return report_from_totals(currency_totals(events), rates)


def report_with_rate_fallback(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Build the report counting each event once, at the latest rate as of its month end.

    ``fallback_events`` counts the events whose rate comes from an earlier month.
    """
    currency_window = Window.partitionBy("currency").orderBy("report_month")
    rate_intervals = (
        monthly_rates(rates)
        .where(is_foreign_currency())
        .dropna(subset=["report_month", "rate"])
        .select(
            col("currency").alias("rate_currency"),
            col("report_month").alias("valid_from"),
            lead("report_month").over(currency_window).alias("valid_to"),
            "rate",
        )
    )
    month = col("report_month")
    valid_from = col("valid_from")
    valid_to = col("valid_to")
    join_condition = (
        (col("currency") == col("rate_currency"))
        & (month >= valid_from)
        & (valid_to.isNull() | (month < valid_to))
    )
    converted = (
        currency_totals(events)
        .join(rate_intervals, join_condition, "left")
        .withColumn("rate", effective_eur_rate("rate"))
        .where(col("rate").isNotNull())
        .groupBy(*REPORT_KEY)
        .agg(
            *[F.sum(name).alias(name) for name in TOTAL_COUNTS],
            *annual_eur(Money.of("rate")),
            total(when(valid_from < month, col("events"))).alias("fallback_events"),
        )
    )
    return format_report_totals(converted, extra=["fallback_events"])


def count_dropped(totals: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute :func:`dropped_record_count` from ``events`` counts per currency and month."""
    missing_rate_count = coalesce(col("quotes") - col("usable_quotes"), lit(1))
    return (
        totals.where(is_foreign_currency())
        .join(monthly_rates(rates), RATE_KEY, "left")
        .agg(total(col("events") * missing_rate_count).alias("dropped_count"))
    )


def dropped_record_count(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Return one row with ``dropped_count``: how often an event is dropped for a missing rate.

    Events with a null currency are also dropped, but are not counted since no rate could match.
    """
    totals = (
        with_report_month(events).groupBy(*RATE_KEY).agg(count("*").alias("events"))
    )
    return count_dropped(totals, rates)


def _report_order() -> list[Column]:
    return [asc_nulls_last(name) for name in REPORT_ORDER]


def sort_report(report: DataFrame) -> DataFrame:
    """Sort the report by month, platform, country and tier, with nulls last."""
    return report.orderBy(*_report_order())


def preview_report(report: DataFrame, limit: int = DEFAULT_PREVIEW_ROWS) -> DataFrame:
    """Return the first ``limit`` rows in report order, numbered from 1 in ``row_no``.

    Spark plans this as a top-k, and the window processes only the returned rows.
    """
    row_no = row_number().over(Window.orderBy(*_report_order()))
    return sort_report(report).limit(limit).select(row_no.alias("row_no"), "*")
