"""Accounting reports: revenue recognition, tax by country and ageing of unsettled payments."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    first,
    lead,
    least,
    lit,
    sequence,
    upper,
    when,
)

from subtally.functions.calendar import (
    month_number,
    month_start_from_number,
    quarter_start,
)
from subtally.functions.money import Money, total
from subtally.functions.vocabulary import (
    CANCELLED,
    COMPLETED,
    has_status,
    is_payment,
    is_type,
    months_paid,
)
from subtally.operators.cleaning import JSON_FEED, get_latest_raw_records
from subtally.operators.rates import RATE_KEY, attach_rate_to_totals, with_report_month


def revenue_recognition(events_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Compute billed, recognised and deferred revenue per platform and month.

    Future months are included. A yearly payment is recognised straight-line over twelve months, at
    the exchange rate of the payment month.
    """
    payments_df = events_df.where(is_payment()).dropna(
        subset=["event_timestamp", "amount"]
    )
    totals_df = (
        with_report_month(payments_df)
        .groupBy("platform", *RATE_KEY, months_paid().alias("months_paid"))
        .agg(*Money.of("amount").map(F.sum).named("billed"))
    )
    term_months = col("months_paid")
    elapsed_months = col("elapsed")
    twelfths_by_metric = {
        "billed_eur": when(elapsed_months == 0, 12).otherwise(0),
        "recognised_eur": (12 / term_months).cast("int"),
        "deferred_eur": term_months - 1 - elapsed_months,
    }
    billed = Money.column("billed")
    rate = Money.of("rate")
    agg_exprs = [
        (billed.times(twelfths).at(rate).map(F.sum).value() / 12).alias(name)
        for name, twelfths in twelfths_by_metric.items()
    ]
    recognition_month = month_start_from_number(
        month_number("report_month") + elapsed_months
    )
    return (
        attach_rate_to_totals(totals_df, rates_df)
        .where(col("rate").isNotNull())
        .withColumn("elapsed", explode(sequence(lit(0), term_months - 1)))
        .groupBy("platform", recognition_month.alias("report_month"))
        .agg(*agg_exprs)
    )


def tax_by_country(events_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Aggregate billed amounts and tax in EUR per quarter, platform and country.

    Also counts events with no exchange rate, and converted events with no tax amount.
    """
    billed_df = events_df.where(
        col("event_timestamp").isNotNull() & ~is_type(CANCELLED)
    )
    totals_df = (
        with_report_month(billed_df)
        .groupBy("platform", col("country_code").alias("country"), *RATE_KEY)
        .agg(
            count("*").alias("count"),
            count_if(col("tax_amount").isNull()).alias("untaxed"),
            *Money.of("amount").map(F.sum).named("amount"),
            *Money.of("tax_amount").map(F.sum).named("tax"),
        )
    )
    rate = col("rate")
    return (
        attach_rate_to_totals(totals_df, rates_df)
        .groupBy(
            quarter_start("report_month").alias("quarter_start"), "platform", "country"
        )
        .agg(
            F.sum("count").alias("events"),
            total(when(rate.isNull(), col("count"))).alias("unconverted_events"),
            total(when(rate.isNotNull(), col("untaxed"))).alias("missing_tax_events"),
            Money.column("amount")
            .at(Money.of(rate))
            .map(total)
            .value()
            .alias("amount_eur"),
            Money.column("tax").at(Money.of(rate)).map(total).value().alias("tax_eur"),
        )
    )


def _unsettled_payment_months(raw_a_df: DataFrame) -> DataFrame:
    """Return each event ID's latest record as of every ``month`` that ends before it completes."""
    events_df = raw_a_df.dropna(subset=["event_id", "event_timestamp"]).withColumns(
        {"month": month_number("event_timestamp"), "status": upper("processing_status")}
    )
    completions_df = events_df.where(has_status(COMPLETED)).groupBy("event_id")
    completions_df = completions_df.agg(F.min("month").alias("completed_in"))
    unsettled_feed = replace(JSON_FEED, counts=lambda: ~has_status(COMPLETED))
    columns = ["event_id", "month", "status", "event_type", "currency", "amount"]
    window = Window.partitionBy("event_id").orderBy("month")
    end_month = least(
        lead("month").over(window) - 1, col("completed_in") - 1, "final_month"
    )
    return (
        get_latest_raw_records(events_df, unsettled_feed, columns, per=["month"])
        .join(completions_df, "event_id", "left")
        .withColumn("final_month", events_df.agg(F.max("month")).scalar())
        .withColumns({"opened_in": first("month").over(window), "until": end_month})
        .where("month <= until")
        .withColumn("month", explode(sequence("month", "until")))
    )


def unsettled_payments(raw_a_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Aggregate the JSON platform's outstanding payments at each month end, by status and age."""
    ageing_keys = ["report_month", "processing_status", "age_months"]
    totals_df = (
        _unsettled_payment_months(raw_a_df)
        .where(is_payment())
        .groupBy(
            month_start_from_number("month").alias("report_month"),
            col("status").alias("processing_status"),
            (col("month") - col("opened_in")).alias("age_months"),
            "currency",
        )
        .agg(
            count("*").alias("count"),
            count("amount").alias("with_amount"),
            *Money.of("amount").map(F.sum).named("amount"),
        )
    )
    priced_count = total(when(col("rate").isNotNull(), col("with_amount")))
    return (
        attach_rate_to_totals(totals_df, rates_df)
        .groupBy(*ageing_keys)
        .agg(
            F.sum("count").alias("payments"),
            (F.sum("count") - priced_count).alias("unpriced_payments"),
            Money.column("amount")
            .at(Money.of("rate"))
            .map(total)
            .value()
            .alias("amount_eur"),
        )
    )
