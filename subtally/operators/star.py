"""The star schema: an event fact table and its customer, plan, country and currency dimensions.

A dimension key is the natural key encoded as a single string. It is collision-free and
deterministic, and can be derived from the fact columns without joining the dimension.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    max_by,
    nullif,
    struct,
    when,
)

from subtally.functions.money import convert_to_eur, total
from subtally.functions.vocabulary import CANCELLED, UNKNOWN, is_type, months_paid
from subtally.operators.rates import attach_rate, with_report_month
from subtally.operators.reshaping import union_by_name, with_key_hash
from subtally.schemas import ACCOUNT_KEY, EVENT_ORDER

# The fact columns that form the natural key of each small dimension.
DIMENSIONS = {
    "plan": ("subscription_type", "renewal_period"),
    "country": ("country",),
    "currency": ("currency",),
}


def dimension_key(*columns: str) -> Column:
    """Encode string columns as a length-prefixed key, with a dash for null: ``7:premium|-``."""
    parts = [concat(length(name).cast("string"), lit(":"), name) for name in columns]
    return concat_ws("|", *[coalesce(part, lit("-")) for part in parts])


def event_facts(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Build one fact per event, with EUR amounts at the monthly rate (null if there is no rate)."""
    rate = col("rate")
    amount_eur = convert_to_eur("amount").value()
    mrr_eur = when(is_type(CANCELLED), 0.0).otherwise(amount_eur / months_paid())
    return attach_rate(with_report_month(events), rates).select(
        "platform",
        "event_id",
        "event_timestamp",
        "report_month",
        "event_type",
        "customer_uuid",
        "subscription_type",
        "renewal_period",
        col("country_code").alias("country"),
        "currency",
        "amount",
        "rate",
        amount_eur.alias("amount_eur"),
        convert_to_eur("tax_amount").value().alias("tax_eur"),
        when(rate.isNotNull(), mrr_eur).alias("mrr_eur"),
    )


def with_dimension_keys(facts: DataFrame) -> DataFrame:
    """Add ``customer_key``, ``plan_key``, ``country_key`` and ``currency_key`` to event facts."""
    customer_key = when(col("customer_uuid").isNotNull(), dimension_key(*ACCOUNT_KEY))
    small_dim_keys = {
        f"{name}_key": dimension_key(*columns) for name, columns in DIMENSIONS.items()
    }
    return facts.withColumns({"customer_key": customer_key} | small_dim_keys)


def _last_known(value: Column) -> Column:
    return max_by(value, when(value.isNotNull(), struct(*EVENT_ORDER)))


def last_known_country() -> Column:
    """Return an aggregate for an account's latest known country, defaulting to ``unknown``."""
    return coalesce(_last_known(nullif("country_code", lit(UNKNOWN))), lit(UNKNOWN))


def customer_dimension(events: DataFrame) -> DataFrame:
    """Build one row per account, with its latest known attributes and event time range."""
    return (
        with_key_hash(events.where(col("customer_uuid").isNotNull()), ACCOUNT_KEY)
        .groupBy("key_hash", *ACCOUNT_KEY)
        .agg(
            _last_known(col("customer_email")).alias("customer_email"),
            last_known_country().alias("country"),
            F.min("customer_created_at").alias("customer_created_at"),
            F.min("event_timestamp").alias("first_event_at"),
            F.max("event_timestamp").alias("last_event_at"),
            count("*").alias("events"),
        )
        .drop("key_hash")
        .select(dimension_key(*ACCOUNT_KEY).alias("customer_key"), "*")
    )


def count_dimension_combinations(events: DataFrame) -> DataFrame:
    """Count ``events`` per combination of plan, country and currency in a single pass."""
    columns = [column for key_columns in DIMENSIONS.values() for column in key_columns]
    renamed = events.withColumnRenamed("country_code", "country")
    return renamed.groupBy(*columns).agg(count("*").alias("events"))


def build_small_dimension(
    name: str, combinations: DataFrame, rates: DataFrame
) -> DataFrame:
    """Build one of ``DIMENSIONS``, with each member's key and ``events`` count.

    Null values and currencies that appear only in ``rates`` are included as members.
    """
    columns = DIMENSIONS[name]
    if name == "currency":
        combinations = union_by_name([combinations, rates.select("currency")])
    members = combinations.groupBy(*columns).agg(total("events").alias("events"))
    return members.select(dimension_key(*columns).alias(f"{name}_key"), "*")
