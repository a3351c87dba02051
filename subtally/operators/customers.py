"""Revenue by account, country and acquisition channel.

Additional account attributes are computed in the same aggregation as revenue, which avoids joins
between per-account tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, struct, when

from subtally.functions.money import Money, convert_to_eur, safe_divide, total
from subtally.functions.vocabulary import RENEWED, STARTED, is_payment, is_type
from subtally.operators.rates import attach_rate, with_report_month
from subtally.operators.reshaping import named, top_per_group, with_key_hash
from subtally.operators.star import last_known_country
from subtally.schemas import ACCOUNT_KEY, EVENT_ORDER

# The event columns that customer_revenue reads.
REVENUE_INPUT_COLUMNS = (*ACCOUNT_KEY, *EVENT_ORDER, "event_type", "currency", "amount")

TOP_CUSTOMERS = 10


def customer_revenue(
    events: DataFrame, rates: DataFrame, **extra_aggs: Column
) -> DataFrame:
    """Aggregate payments and EUR revenue, rounded to cents, for each paying account.

    ``extra_aggs`` adds named aggregates, computed over all of the account's events.
    """
    amount_eur = convert_to_eur("amount").where(is_payment())
    paid_at = when(is_payment(), col("event_timestamp"))
    account_events = with_report_month(events.where(col("customer_uuid").isNotNull()))
    return (
        with_key_hash(attach_rate(account_events, rates), ACCOUNT_KEY)
        .select("*", *amount_eur.named("amount_eur"))
        .groupBy("key_hash", *ACCOUNT_KEY)
        .agg(
            count_if(is_payment()).alias("payments"),
            count_if(is_type(RENEWED)).alias("renewals"),
            (count_if(is_payment()) - count("amount_eur")).alias("unpriced_payments"),
            Money.column("amount_eur").map(total).cents().alias("revenue_eur"),
            F.min(paid_at).alias("first_paid_at"),
            F.max(paid_at).alias("last_paid_at"),
            *named(extra_aggs),
        )
        .where(col("payments") > 0)
        .drop("key_hash")
    )


def top_customers(
    events: DataFrame, rates: DataFrame, top_n: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return each country's top accounts by revenue, with their share of the country total."""
    accounts = customer_revenue(events, rates, country=last_known_country())
    revenue = col("revenue_eur")
    top_accounts = top_per_group(
        accounts, ["country"], [revenue.desc(), *ACCOUNT_KEY], top_n
    )
    country_revenue = Money.of(revenue).map(F.sum).value()
    totals = accounts.groupBy("country").agg(country_revenue.alias("country_revenue"))
    return top_accounts.join(totals, "country").select(
        "country",
        "rank_no",
        *ACCOUNT_KEY,
        revenue,
        safe_divide(revenue, col("country_revenue")).alias("country_share"),
    )


def acquisition_channels(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Aggregate accounts, renewals and revenue by the channel of each account's first start."""
    # The channel is the affiliate or the campaign; each platform populates only one of the two.
    channel = coalesce("affiliate_id", "campaign_src").alias("channel")
    is_timestamped_start = is_type(STARTED) & col("event_timestamp").isNotNull()
    first_start = F.min(when(is_timestamped_start, struct(*EVENT_ORDER, channel)))
    revenue = Money.of("revenue_eur").map(F.sum).value()
    return (
        customer_revenue(events, rates, first_start=first_start)
        .where(col("first_start").isNotNull())
        .groupBy("platform", col("first_start.channel").alias("channel"))
        .agg(
            count("*").alias("accounts"),
            count_if(col("renewals") > 0).alias("renewed_accounts"),
            revenue.alias("revenue_eur"),
            safe_divide(revenue, count("*")).alias("revenue_per_account"),
        )
    )
