"""Month-end active subscriptions and their monthly recurring revenue (MRR).

Events are first reduced to the latest one per account and month with a map-side aggregate.
After that even the largest account has one row per calendar month, so per-account windows are
safe from skew, and they all share one shuffle by account.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    lag,
    lead,
    least,
    lit,
    min_by,
    product,
    row_number,
    sequence,
    struct,
    when,
)

from subtally.functions.calendar import month_number, month_start_from_number
from subtally.functions.money import safe_divide, total
from subtally.functions.vocabulary import CANCELLED, is_type, months_paid
from subtally.operators.lifecycle import LIFECYCLE_INPUT_COLUMNS, lifecycle_events
from subtally.operators.rates import attach_rate, base_rates, effective_eur_rate
from subtally.operators.reshaping import named, with_key_hash
from subtally.schemas import ACCOUNT_KEY, EVENT_ORDER

# Event columns required by active_months_with_revenue.
RECURRING_INPUT_COLUMNS = (
    *LIFECYCLE_INPUT_COLUMNS,
    "country_code",
    "currency",
    "amount",
)

_ACCOUNT_PARTITION_KEY = ("key_hash", *ACCOUNT_KEY)
_SEGMENT_KEY = ("platform", "subscription_type", "country")


def account_month_window() -> WindowSpec:
    """Return a window partitioned by account and ordered by ``month``."""
    return Window.partitionBy(*_ACCOUNT_PARTITION_KEY).orderBy("month")


def next_month_value(value: Column | str) -> Column:
    """Return the value in the account's next calendar month; null if it is inactive then."""
    is_consecutive = lead("month").over(account_month_window()) == col("month") + 1
    return when(is_consecutive, lead(value).over(account_month_window()))


def previous_month_value(value: Column | str) -> Column:
    """Return the value in the account's previous calendar month; null if it was inactive then."""
    is_consecutive = lag("month").over(account_month_window()) == col("month") - 1
    return when(is_consecutive, lag(value).over(account_month_window()))


def active_months(events: DataFrame) -> DataFrame:
    """Return one row per account and ``month`` (a month number) in which it is active.

    A payment covers its own month, or twelve if yearly, until another lifecycle event replaces it.
    Each row carries that payment's columns. Coverage is capped at ``final_month``, the month of the
    latest lifecycle event across all accounts.
    """
    payload_cols = [
        name for name in events.columns if name not in (*ACCOUNT_KEY, *EVENT_ORDER)
    ]
    month_end_events = (
        with_key_hash(lifecycle_events(events), ACCOUNT_KEY)
        .groupBy(
            *_ACCOUNT_PARTITION_KEY, month_number("event_timestamp").alias("month")
        )
        .agg(F.max(struct(*EVENT_ORDER, *payload_cols)).alias("last"))
        .select(*_ACCOUNT_PARTITION_KEY, "month", "last.*")
    )
    # Use the aggregated timestamp rather than ``month`` so the subquery reuses the shuffle above.
    final_month = month_end_events.agg(month_number(F.max("event_timestamp"))).scalar()
    covered_until = least(
        col("month") + months_paid() - 1,
        lead("month").over(account_month_window()) - 1,
        "final_month",
    )
    return (
        month_end_events.withColumn("final_month", final_month)
        .withColumn("covered_until", covered_until)
        .where(~is_type(CANCELLED))
        .withColumn("month", explode(sequence("month", "covered_until")))
        .drop("covered_until")
    )


def active_months_with_revenue(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Return :func:`active_months` with ``monthly_amount`` and ``monthly_eur`` added.

    Each month is converted at its own rate; ``monthly_eur`` is null without one. Nothing is
    rounded: rounding a very small rate to six decimal places could change it by several per cent.
    """
    account_months = (
        active_months(events)
        .withColumn("report_month", month_start_from_number("month"))
        .withColumn("monthly_amount", col("amount") / months_paid())
        .withColumnRenamed("country_code", "country")
    )
    monthly_eur = col("monthly_amount") * col("rate")
    return attach_rate(account_months, rates).withColumn("monthly_eur", monthly_eur)


def subscriber_snapshot(account_mrr: DataFrame) -> DataFrame:
    """Return the subscriptions active at each month end, with their MRR."""
    return account_mrr.select(
        "report_month",
        *ACCOUNT_KEY,
        "event_id",
        "subscription_type",
        "renewal_period",
        "country",
        "currency",
        "monthly_amount",
        col("monthly_eur").alias("mrr_eur"),
    )


def active_mrr(account_mrr: DataFrame) -> DataFrame:
    """Aggregate the MRR of subscriptions active at month end by platform, tier and country."""
    return account_mrr.groupBy("report_month", *_SEGMENT_KEY).agg(
        count("*").alias("active_subscriptions"),
        count_if(col("monthly_eur").isNull()).alias("unpriced_subscriptions"),
        F.sum("monthly_eur").alias("active_mrr_eur"),
    )


def constant_currency_mrr(account_mrr: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute active MRR per currency at each month's rate and at the currency's earliest rate."""
    return (
        account_mrr.where(col("monthly_eur").isNotNull())
        .groupBy("report_month", "platform", "currency")
        .agg(
            count("*").alias("subscriptions"),
            F.sum("monthly_amount").alias("local_mrr"),
            F.sum("monthly_eur").alias("mrr_eur"),
        )
        .join(base_rates(rates), "currency", "left")
        .select(
            "report_month",
            "platform",
            "currency",
            "subscriptions",
            "local_mrr",
            "mrr_eur",
            effective_eur_rate("base_rate").alias("base_rate"),
            (col("local_mrr") * effective_eur_rate("base_rate")).alias(
                "constant_mrr_eur"
            ),
        )
    )


def mrr_movements(account_mrr: DataFrame) -> DataFrame:
    """Build the monthly bridge from opening to closing MRR for each platform.

    Opening plus new, reactivated and expansion, less contraction and churned, equals closing.
    """
    current_mrr = col("now")
    previous_mrr = col("before")
    account_months = account_mrr.withColumn(
        "now", coalesce("monthly_eur", lit(0))
    ).select(
        "platform",
        "month",
        "final_month",
        current_mrr,
        previous_month_value(current_mrr).alias("before"),
        lag("month").over(account_month_window()).isNull().alias("is_new"),
        next_month_value("month").isNull().alias("leaves"),
    )

    def sum_mrr_change(condition: Column) -> Column:
        return total(when(condition, current_mrr - previous_mrr))

    monthly_totals = account_months.groupBy("platform", "month", "final_month").agg(
        total(current_mrr).alias("active"),
        total(when(col("is_new"), current_mrr)).alias("new"),
        total(when(~col("is_new") & previous_mrr.isNull(), current_mrr)).alias(
            "reactivated"
        ),
        sum_mrr_change(current_mrr > previous_mrr).alias("expansion"),
        F.abs(sum_mrr_change(current_mrr < previous_mrr)).alias("contraction"),
        total(when(col("leaves"), current_mrr)).alias("leaving"),
    )

    # Each month's totals also supply the next month's opening and churned MRR.
    def sum_at_lag(months_ago: int, metric: str) -> Column:
        return total(when(col("months_ago") == months_ago, col(metric)))

    bridge_metrics = {
        "opening_mrr": sum_at_lag(1, "active"),
        "new_mrr": sum_at_lag(0, "new"),
        "reactivated_mrr": sum_at_lag(0, "reactivated"),
        "expansion_mrr": sum_at_lag(0, "expansion"),
        "contraction_mrr": sum_at_lag(0, "contraction"),
        "churned_mrr": sum_at_lag(1, "leaving"),
        "closing_mrr": sum_at_lag(0, "active"),
    }
    target_month = col("month") + col("months_ago")
    return (
        monthly_totals.withColumn("months_ago", explode(lit([0, 1])))
        .where(target_month <= col("final_month"))
        .groupBy(
            "platform", month_start_from_number(target_month).alias("report_month")
        )
        .agg(*named(bridge_metrics))
    )


def churn_rates(account_mrr: DataFrame) -> DataFrame:
    """Compute churn rate and net revenue retention for each month's opening subscriptions."""
    opening_mrr = total("monthly_eur")
    retained_mrr = total("next_monthly_eur")
    churned_count = count_if("leaves")
    return (
        account_mrr.withColumn("leaves", next_month_value("month").isNull())
        .withColumn("next_monthly_eur", next_month_value("monthly_eur"))
        .where(col("month") < col("final_month"))
        .groupBy(
            month_start_from_number(col("month") + 1).alias("report_month"),
            *_SEGMENT_KEY,
        )
        .agg(
            count("*").alias("opening_subscriptions"),
            churned_count.alias("churned"),
            safe_divide(churned_count, count("*")).alias("churn_rate"),
            opening_mrr.alias("opening_mrr"),
            retained_mrr.alias("retained_mrr"),
            safe_divide(retained_mrr, opening_mrr).alias("net_retention"),
        )
    )


def cohort_retention(account_mrr: DataFrame) -> DataFrame:
    """Compute monthly account retention and MRR for cohorts defined by first active month."""
    cohort_window = Window.partitionBy("platform", "cohort").orderBy("months_since")
    cohort_size = first("active_accounts").over(cohort_window)
    return (
        account_mrr.withColumn("cohort", first("month").over(account_month_window()))
        .groupBy(
            "platform", "cohort", (col("month") - col("cohort")).alias("months_since")
        )
        .agg(count("*").alias("active_accounts"), total("monthly_eur").alias("mrr_eur"))
        .select(
            "platform",
            month_start_from_number("cohort").alias("cohort_month"),
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_accounts",
            safe_divide(col("active_accounts"), cohort_size).alias("retention"),
            "mrr_eur",
        )
    )


def subscription_survival(account_months: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of continuous activity spells per platform and starting tier.

    A spell that reaches the final month is right-censored: its duration is a lower bound.
    """
    group_keys = ("platform", "subscription_type")
    # Gaps and islands: month minus row number is constant within a run of consecutive months.
    spell_id = col("month") - row_number().over(account_month_window())
    spells = (
        account_months.withColumn("spell", spell_id)
        .groupBy(*_ACCOUNT_PARTITION_KEY, "spell")
        .agg(
            min_by("subscription_type", "month").alias("subscription_type"),
            count("*").cast("int").alias("months"),
            bool_or(col("month") == col("final_month")).alias("running"),
        )
    )
    duration_counts = spells.groupBy(*group_keys, "months").agg(
        count_if(~col("running")).alias("ended"), count_if("running").alias("censored")
    )
    at_risk_window = Window.partitionBy(*group_keys).orderBy(desc("months"))
    survival_window = Window.partitionBy(*group_keys).orderBy("months")
    at_risk = F.sum(col("ended") + col("censored")).over(at_risk_window)
    survival = product(1 - col("ended") / col("at_risk")).over(survival_window)
    return duration_counts.withColumn("at_risk", at_risk).select(
        *group_keys,
        "months",
        "at_risk",
        "ended",
        "censored",
        survival.alias("survival"),
    )
