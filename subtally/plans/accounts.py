"""Customer queries: revenue, acquisition, segmentation and identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from subtally.operators import customers, identity, segments, sketches
from subtally.operators.customers import REVENUE_INPUT_COLUMNS
from subtally.operators.lifecycle import LIFECYCLE_INPUT_COLUMNS
from subtally.plans.dataset import Dataset
from subtally.schemas import ACCOUNT_KEY, RAW_B_EVENTS


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's revenue to date in EUR."""
    data = Dataset(spark, data_dir)
    return customers.customer_revenue(data.events(*REVENUE_INPUT_COLUMNS), data.rates())


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top ten accounts and their share of its revenue."""
    data = Dataset(spark, data_dir)
    return customers.top_customers(
        data.events(*REVENUE_INPUT_COLUMNS, "country_code"), data.rates()
    )


def acquisition_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize acquired accounts, renewing accounts and revenue by affiliate and campaign."""
    data = Dataset(spark, data_dir)
    events = data.events(*REVENUE_INPUT_COLUMNS, "affiliate_id", "campaign_src")
    return customers.acquisition_channels(events, data.rates())


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster paying accounts into five RFM (recency, frequency, monetary) segments."""
    return segments.customer_segments(customer_revenue(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts from both platforms into customers by shared email address."""
    events = Dataset(spark, data_dir).events(*ACCOUNT_KEY, "customer_email")
    return identity.identity_clusters(events)


def migration_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each migrated account to its original, so it is not counted as a new customer."""
    return identity.migration_chains(Dataset(spark, data_dir).read(RAW_B_EVENTS))


def acquisition_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly subscription starts by origin: new account, migration or restart."""
    data = Dataset(spark, data_dir)
    return identity.acquisition_origins(
        data.events(*LIFECYCLE_INPUT_COLUMNS), data.read(RAW_B_EVENTS)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment percentiles in EUR per month and platform."""
    data = Dataset(spark, data_dir)
    return sketches.approx_amount_quantiles(
        data.events(*REVENUE_INPUT_COLUMNS), data.rates()
    )


def approx_paying_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and trailing-twelve-month paying accounts per country."""
    columns = (*ACCOUNT_KEY, "event_timestamp", "event_type", "country_code")
    return sketches.approx_paying_customers(Dataset(spark, data_dir).events(*columns))
