"""Forecasts from active subscriptions. Each model gets its statistics from one aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count_if,
    explode,
    lead,
    lit,
    map_from_arrays,
    sequence,
    transform,
    try_divide,
    when,
    zip_with,
)

from subtally.functions.calendar import month_number, month_start_from_number
from subtally.functions.money import safe_divide, total
from subtally.functions.vocabulary import TIERS, months_paid
from subtally.operators.recurring import account_month_window, next_month_value
from subtally.operators.reshaping import explode_rows

STATES = (*TIERS, "other", "inactive")
PROJECTION_MONTHS = 12
FORECAST_MONTHS = 3


def _count_state_transitions(active_months: DataFrame) -> DataFrame:
    """Count transitions (``moves``) from each ``origin`` state to each ``target``, per platform.

    Inactive months have no rows, so they are inferred from the gaps between active ones. Accounts
    in their final month have a null target.
    """
    tier = col("subscription_type")
    inactive = lit("inactive")
    state = col("state")
    next_state = col("resumes_as")
    idle_months = col("idle_months")
    next_month = coalesce(
        lead("month").over(account_month_window()), col("final_month") + 1
    )
    gaps = (
        active_months.withColumn(
            "state", when(tier.isin(*TIERS), tier).otherwise("other")
        )
        .withColumn("resumes_as", lead(state).over(account_month_window()))
        .withColumn("idle_months", next_month - col("month") - 1)
        .groupBy("platform", state, next_state, idle_months)
        .count()
    )
    count, has_gap = col("count"), idle_months > 0
    transitions = [
        {
            "origin": state,
            "target": when(has_gap, inactive).otherwise(next_state),
            "moves": count,
        },
        {
            "origin": inactive,
            "target": inactive,
            "moves": when(has_gap, count * (idle_months - 1)),
        },
        {"origin": inactive, "target": next_state, "moves": when(has_gap, count)},
    ]
    return gaps.select("platform", explode_rows(transitions))


def subscriber_projection(
    active_months: DataFrame, horizon: int = PROJECTION_MONTHS
) -> DataFrame:
    """Project expected accounts per state for ``horizon`` months with a Markov chain per platform."""

    def transition_count(origin: str, target: str | None) -> Column:
        matches = (col("origin") == origin) & col("target").eqNullSafe(target)
        return total(when(matches, col("moves"))).cast("double")

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, value: acc + value)

    def to_probabilities(row: Column, origin: Column) -> Column:
        # Treat a state with no observed outgoing transitions as absorbing.
        return transform(
            row,
            lambda count, target: coalesce(
                try_divide(count, array_sum(row)), (target == origin).cast("double")
            ),
        )

    def advance_month(accounts: Column, _: Column) -> Column:
        def inflow(_: Column, target: Column) -> Column:
            return array_sum(
                zip_with(accounts, "chances", lambda count, row: count * row[target])
            )

        return transform(accounts, inflow)

    matrix = array(
        *[array(*[transition_count(src, dst) for dst in STATES]) for src in STATES]
    )
    chains = (
        _count_state_transitions(active_months)
        .groupBy("platform")
        .agg(
            matrix.alias("moves"),
            array(*[transition_count(src, None) for src in STATES]).alias("start"),
        )
        .withColumn("chances", transform("moves", to_probabilities))
        .withColumn("months_ahead", explode(sequence(lit(1), lit(horizon))))
    )
    expected = aggregate(sequence(lit(1), "months_ahead"), "start", advance_month)
    by_state = explode(map_from_arrays(lit(list(STATES)), expected))
    return chains.select(
        "platform", "months_ahead", by_state.alias("state", "expected_accounts")
    )


def mrr_forecast(account_mrr: DataFrame, horizon: int = FORECAST_MONTHS) -> DataFrame:
    """Forecast each market's active MRR for ``horizon`` months with a least-squares linear trend.

    The series runs from the market's first month to the final one. Its months are consecutive, so
    their mean and sum of squared deviations depend only on their count, and months without revenue
    need no rows.
    """
    market_key = ("platform", "country", "final_month")
    offset = col("month") - col("final_month")
    sums = (
        account_mrr.groupBy(*market_key, "month")
        .agg(total("monthly_eur").alias("mrr_eur"))
        .groupBy(*market_key)
        .agg(
            (1 - F.min(offset)).alias("months_used"),
            F.sum("mrr_eur").alias("sum_y"),
            F.sum(offset * col("mrr_eur")).alias("sum_xy"),
        )
    )
    n = col("months_used").cast("double")
    sum_y = col("sum_y")
    months_ahead = col("months_ahead")
    mean_x, ss_x = (1 - n) / 2, n * (n * n - 1) / 12
    slope = coalesce(try_divide(col("sum_xy") - mean_x * sum_y, ss_x), lit(0.0))
    return sums.withColumn(
        "months_ahead", explode(sequence(lit(1), lit(horizon)))
    ).select(
        "platform",
        "country",
        month_start_from_number(col("final_month") + months_ahead).alias(
            "forecast_month"
        ),
        "months_used",
        (sum_y / n + slope * (months_ahead - mean_x)).alias("forecast_mrr_eur"),
    )


def renewal_schedule(account_mrr: DataFrame) -> DataFrame:
    """Aggregate renewals and amounts by due month for subscriptions active in the final month.

    Assumes each subscription renews at its last price and the final month's exchange rate.
    """
    due_month = month_start_from_number(month_number("event_timestamp") + months_paid())
    return (
        account_mrr.where(col("month") == col("final_month"))
        .groupBy(due_month.alias("due_month"), "platform", "renewal_period")
        .agg(
            F.count("*").alias("subscriptions"),
            count_if(col("monthly_eur").isNull()).alias("unpriced_subscriptions"),
            total(col("amount") * col("rate")).alias("due_eur"),
        )
    )


def lifetime_value(account_mrr: DataFrame) -> DataFrame:
    """Estimate lifetime value per platform and plan as average MRR divided by monthly churn rate.

    The value is null for plans with no observed churn.
    """
    return (
        account_mrr.withColumn("leaves", next_month_value("month").isNull())
        .where(col("month") < col("final_month"))
        .groupBy("platform", "subscription_type", "renewal_period")
        .agg(
            F.count("*").alias("subscriber_months"),
            safe_divide(count_if("leaves"), F.count("*")).alias("churn_rate"),
            safe_divide(F.sum("monthly_eur"), F.count("monthly_eur")).alias(
                "average_mrr_eur"
            ),
        )
        .withColumn(
            "lifetime_value_eur", safe_divide(col("average_mrr_eur"), col("churn_rate"))
        )
    )
