"""Queries that write and return the star schema tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from subtally.jobs import star_layer
from subtally.operators.recurring import RECURRING_INPUT_COLUMNS
from subtally.operators.reshaping import union_by_name
from subtally.operators.star import DIMENSIONS
from subtally.plans.dataset import Dataset, new_store
from subtally.schemas import ACCOUNT_KEY, EVENT_ORDER


def _store_star_tables(
    spark: SparkSession, contents: dict[str, DataFrame]
) -> list[DataFrame]:
    return star_layer.store_tables(new_store(spark, "star"), contents)


def event_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event fact table: one row per cleaned event, with amounts in EUR."""
    dataset = Dataset(spark, data_dir)
    events = dataset.events(*RECURRING_INPUT_COLUMNS, "tax_amount")
    (facts,) = _store_star_tables(
        spark, star_layer.build_event_facts(events, dataset.rates())
    )
    return facts.drop("customer_key", *[f"{name}_key" for name in DIMENSIONS])


def rate_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rate fact table: the rate, its change and the event count by currency and month."""
    dataset = Dataset(spark, data_dir)
    events = dataset.events("event_timestamp", "currency")
    (facts,) = _store_star_tables(
        spark, star_layer.build_rate_facts(events, dataset.rates())
    )
    return facts.drop("currency_key")


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from each account's latest known attributes."""
    attribute_columns = ("customer_email", "customer_created_at", "country_code")
    events = Dataset(spark, data_dir).events(
        *ACCOUNT_KEY, *EVENT_ORDER, *attribute_columns
    )
    (customers,) = _store_star_tables(
        spark, star_layer.build_customer_dimension(events)
    )
    return customers


def star_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the plan, country and currency dimensions and return the union of their members."""
    dataset = Dataset(spark, data_dir)
    events = dataset.events(
        "subscription_type", "renewal_period", "country_code", "currency"
    )
    tables = _store_star_tables(
        spark, star_layer.build_small_dimensions(events, dataset.rates())
    )
    return union_by_name(
        dimension_df.select(
            lit(name).alias("dimension"),
            col(f"{name}_key").alias("member_key"),
            *[
                col(column).alias(alias)
                for column, alias in zip(columns, ("member", "detail"))
            ],
            "events",
        )
        for (name, columns), dimension_df in zip(DIMENSIONS.items(), tables)
    )
