"""Single-pass approximate aggregations that shuffle only mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat_ws,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)

from subtally.functions.calendar import month_number, month_start_from_number
from subtally.functions.money import convert_to_eur
from subtally.functions.vocabulary import is_payment
from subtally.operators.lifecycle import lifecycle_events
from subtally.operators.profiling import to_comparable_string
from subtally.operators.rates import attach_rate, with_report_month
from subtally.schemas import ACCOUNT_KEY

# 2^14 HyperLogLog registers give a standard error of 0.8%, a sixth of the documented 5% bound.
HLL_PRECISION = 14

# The rank error is at most 0.1% of the group size.
QUANTILE_ACCURACY = 1_000
PERCENTILES = (25, 50, 75, 95, 99)

HEAVY_HITTER_THRESHOLD = 0.01


def approx_cardinality(df: DataFrame) -> DataFrame:
    """Estimate each column's distinct count to within 5%, excluding null and NaN."""

    def estimate_distinct(value: Column) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        hashed = when(value.isNotNull(), xxhash64(value))
        return hll_sketch_estimate(hll_sketch_agg(hashed, HLL_PRECISION))

    estimates = array(
        *[estimate_distinct(to_comparable_string(field)) for field in df.schema]
    )
    return (
        df.agg(estimates.alias("estimates"))
        .select(posexplode("estimates").alias("position", "approx_distinct"))
        .select(
            lit(df.columns)[col("position")].alias("column_name"), "approx_distinct"
        )
    )


def approx_amount_quantiles(
    events: DataFrame, rates: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate payment percentiles in EUR per month and platform, without interpolation."""
    payments = events.where(is_payment()).dropna(subset=["event_timestamp", "amount"])
    amount_eur = convert_to_eur("amount").value()
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        attach_rate(with_report_month(payments), rates)
        .where(col("rate").isNotNull())
        .groupBy("report_month", "platform")
        .agg(
            count("*").alias("payments"),
            percentile_approx(amount_eur, probabilities, QUANTILE_ACCURACY).alias(
                "amounts"
            ),
        )
        .select("*", posexplode("amounts").alias("position", "amount_eur"))
        .withColumn("percentile", lit(list(percentiles))[col("position")])
        .select("report_month", "platform", "percentile", "payments", "amount_eur")
    )


def approx_paying_customers(events: DataFrame) -> DataFrame:
    """Estimate monthly and trailing-twelve-month paying accounts per country, to within 5%.

    The yearly estimate merges twelve monthly sketches, so no event is read twice.
    """
    monthly_sketches = (
        lifecycle_events(events)
        .where(is_payment())
        .groupBy(month_number("event_timestamp").alias("month"), "country_code")
        .agg(
            count("*").alias("payments"),
            hll_sketch_agg(concat_ws(":", *ACCOUNT_KEY), HLL_PRECISION).alias(
                "accounts"
            ),
        )
    )

    def get_report_month_value(metric: Column) -> Column:
        return F.max(when(col("months_ago") == 0, metric))

    return (
        monthly_sketches.withColumn("months_ago", explode(lit(list(range(12)))))
        .groupBy(
            month_start_from_number(col("month") + col("months_ago")).alias(
                "report_month"
            ),
            col("country_code").alias("country"),
        )
        .agg(
            get_report_month_value(col("payments")).alias("payments"),
            get_report_month_value(hll_sketch_estimate("accounts")).alias(
                "month_accounts"
            ),
            hll_sketch_estimate(hll_union_agg("accounts")).alias("year_accounts"),
        )
        .where(col("payments").isNotNull())
    )


def heavy_hitters(
    df: DataFrame, column: str, threshold: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Return each ``value`` whose fraction of a column's non-null rows is at least ``threshold``.

    Values below half the threshold are never returned. The frequent-items sketch is sized to keep
    its error under a tenth of the threshold, and the cutoff is midway between the two bounds.
    """
    cutoff = 0.75 * threshold
    top_k = int(2 / threshold)
    max_tracked = int(50 / threshold)
    frequent_items = call_function(
        "approx_top_k", col(column), lit(top_k), lit(max_tracked)
    )
    return (
        df.where(col(column).isNotNull())
        .agg(frequent_items.alias("frequent"), count("*").alias("total_rows"))
        .select(inline("frequent").alias("value", "approx_rows"), "total_rows")
        .where(col("approx_rows") >= cutoff * col("total_rows"))
    )
