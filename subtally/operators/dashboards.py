"""Dashboard views over the final monthly report. Its rounded amounts are summed exactly."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, struct, when, year

from subtally.functions.calendar import month_number, utc_date
from subtally.functions.money import Money, safe_divide, total
from subtally.functions.vocabulary import PLATFORM_A, PLATFORM_B
from subtally.operators.joins import null_safe_join
from subtally.operators.report import (
    LIFECYCLE_COUNTS,
    REPORT_METRICS,
    REPORT_KEY,
    lifecycle_event_count,
)

_TOTAL_FLAGS = {
    "platform": "all_platforms",
    "subscription_type": "all_tiers",
    "country": "all_countries",
}


def report_rollup(report: DataFrame) -> DataFrame:
    """Compute monthly subtotals for every subset of platform, tier and country.

    A rolled-up dimension is null and has its ``all_*`` flag set, which distinguishes a subtotal
    from a tier that is null in the data.
    """
    grouping_sets = [
        ["report_month", *subset]
        for size in range(len(_TOTAL_FLAGS) + 1)
        for subset in combinations(_TOTAL_FLAGS, size)
    ]
    return report.groupingSets(grouping_sets, *REPORT_KEY).agg(
        *[(grouping(name) == 1).alias(flag) for name, flag in _TOTAL_FLAGS.items()],
        *[F.sum(name).alias(name) for name in LIFECYCLE_COUNTS],
        Money.of("mrr_eur").map(F.sum).value().alias("mrr_eur"),
    )


def report_growth(report: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year MRR ratios and year-to-date MRR per market."""
    market_key = ("platform", "country")
    revenue = Money.column("revenue")
    mrr_eur = revenue.value()
    month_window = Window.partitionBy(*market_key).orderBy("month")
    ytd_window = Window.partitionBy(
        *market_key, year(utc_date("report_month"))
    ).orderBy("month")

    def growth_ratio(lag: int) -> Column:
        return safe_divide(
            mrr_eur, F.max(mrr_eur).over(month_window.rangeBetween(-lag, -lag))
        )

    return (
        report.where(col("report_month").isNotNull())
        .groupBy("report_month", *market_key)
        .agg(
            F.sum(col("acquisitions") - col("cancellations")).alias("net_additions"),
            *Money.of("mrr_eur").map(total).named("revenue"),
        )
        .withColumn("month", month_number("report_month"))
        .select(
            "report_month",
            *market_key,
            "net_additions",
            mrr_eur.alias("mrr_eur"),
            growth_ratio(1).alias("month_ratio"),
            growth_ratio(12).alias("year_ratio"),
            revenue.map(lambda part: F.sum(part).over(ytd_window))
            .value()
            .alias("ytd_mrr_eur"),
        )
    )


def platform_comparison(report: DataFrame) -> DataFrame:
    """Compare both platforms by month and country, including the JSON platform's share of MRR."""

    def platform_metrics(prefix: str, platform: str) -> list[Column]:
        is_platform = col("platform") == platform
        return [
            total(when(is_platform, col("acquisitions"))).alias(
                f"{prefix}_acquisitions"
            ),
            total(when(is_platform, col("cancellations"))).alias(
                f"{prefix}_cancellations"
            ),
            Money.of("mrr_eur")
            .where(is_platform)
            .map(total)
            .value()
            .alias(f"{prefix}_mrr_eur"),
        ]

    a_mrr = col("a_mrr_eur")
    b_mrr = col("b_mrr_eur")
    return (
        report.groupBy("report_month", "country")
        .agg(*platform_metrics("a", PLATFORM_A), *platform_metrics("b", PLATFORM_B))
        .withColumn("a_share", safe_divide(a_mrr, a_mrr + b_mrr))
    )


def report_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows that were added, removed or changed between two reports."""

    def pack_metrics(report: DataFrame, alias: str) -> DataFrame:
        metrics = struct(*REPORT_METRICS, lifecycle_event_count().alias("events"))
        return report.select(*REPORT_KEY, metrics.alias(alias))

    return (
        null_safe_join(
            pack_metrics(old, "old"), pack_metrics(new, "new"), REPORT_KEY, "full"
        )
        .where(~col("old").eqNullSafe(col("new")))
        .select(
            *REPORT_KEY,
            col("old.events").alias("old_events"),
            col("new.events").alias("new_events"),
            col("old.mrr_eur").alias("old_mrr_eur"),
            col("new.mrr_eur").alias("new_mrr_eur"),
        )
    )
