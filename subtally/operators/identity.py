"""Identity resolution: link accounts that belong to the same customer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc_nulls_last,
    lit,
    lower,
    nullif,
    row_number,
    struct,
    substring_index,
    trim,
    when,
)

from subtally.functions.vocabulary import PLATFORM_B, STARTED, is_type
from subtally.operators.graphs import connected_components, trace_origins
from subtally.operators.joins import join_salted
from subtally.operators.lifecycle import lifecycle_events
from subtally.operators.rates import with_report_month
from subtally.operators.reshaping import first_per_group, with_key_hash
from subtally.schemas import ACCOUNT_KEY, EVENT_ORDER
from subtally.storage.scratch import materialize


def identity_clusters(events: DataFrame) -> DataFrame:
    """Cluster accounts that are transitively linked by shared email addresses.

    Returns one row per account. The cluster ID is its smallest ``platform:customer_uuid``.
    """
    email = nullif(trim(lower("customer_email")), lit(""))
    event_emails = events.where(col("customer_uuid").isNotNull()).select(
        *ACCOUNT_KEY, email.alias("address")
    )
    node = concat_ws(":", *ACCOUNT_KEY)
    account_emails = materialize(event_emails.distinct(), "addresses").withColumn(
        "node", node
    )

    # Link accounts that share an email to one hub account instead of pairwise, giving n - 1 edges.
    email_nodes = account_emails.where(col("address").isNotNull()).select(
        "address", "node"
    )
    hubs = (
        email_nodes.groupBy("address")
        .agg(F.min("node").alias("hub"), count("*").alias("accounts"))
        .where(col("accounts") > 1)
    )
    edges = (
        join_salted(email_nodes, hubs, ["address"], "inner")
        .where(col("node") != col("hub"))
        .select(col("hub").alias("one"), col("node").alias("other"))
    )
    components = materialize(connected_components(edges), "components")

    platform = substring_index("node", ":", 1)
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        count("*").alias("cluster_size"),
        (F.min(platform) != F.max(platform)).alias("cross_platform"),
    )
    accounts = account_emails.select(*ACCOUNT_KEY, "node").distinct()
    return accounts.join(
        join_salted(components, clusters, ["component"]), "node", "left"
    ).select(
        *ACCOUNT_KEY,
        coalesce("cluster_id", "node").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
        coalesce("cross_platform", lit(False)).alias("cross_platform"),
    )


def _find_predecessors(raw_b: DataFrame) -> DataFrame:
    """Return each CSV platform account with its latest non-empty ``migrated_from``, if any."""
    candidates = raw_b.where(col("cid").isNotNull()).select(
        "cid", "ts", nullif("migrated_from", lit("")).alias("predecessor")
    )
    latest_non_null_first = [
        col("predecessor").isNull(),
        desc_nulls_last("ts"),
        "predecessor",
    ]
    return first_per_group(candidates, ["cid"], latest_non_null_first).drop("ts")


def migration_chains(raw_b: DataFrame) -> DataFrame:
    """Trace each CSV platform account back to the root of its migration chain.

    Accounts whose chain reaches a cycle are flagged ``in_loop`` and have a null origin.
    """
    is_root = col("predecessor").isNull()
    accounts = materialize(_find_predecessors(raw_b), "accounts")
    links = accounts.where(~is_root).select(
        col("cid").alias("node"), col("predecessor").alias("parent")
    )
    origins = trace_origins(links).withColumnRenamed("node", "cid")
    return accounts.join(origins, "cid", "left").select(
        "cid",
        "predecessor",
        when(is_root, col("cid")).otherwise(col("origin")).alias("origin_id"),
        when(is_root, 0).otherwise(col("hops")).alias("hops"),
        (~is_root & col("origin").isNull()).alias("in_loop"),
    )


def acquisition_origins(events: DataFrame, raw_b: DataFrame) -> DataFrame:
    """Split each month's ``starts`` into new accounts, migrated accounts and restarts.

    A start is a restart unless it is the first lifecycle event of its account.
    """
    first_is_start = F.min(struct(*EVENT_ORDER, is_type(STARTED).alias("is_start")))[
        "is_start"
    ]
    account_months = (
        with_key_hash(with_report_month(lifecycle_events(events)), ACCOUNT_KEY)
        .groupBy("key_hash", *ACCOUNT_KEY, "report_month")
        .agg(
            count_if(is_type(STARTED)).alias("starts"),
            first_is_start.alias("opens_with_start"),
        )
    )
    predecessors = _find_predecessors(raw_b).select(
        lit(PLATFORM_B).alias("platform"),
        col("cid").alias("customer_uuid"),
        "predecessor",
    )
    is_first_month = (
        row_number().over(Window.partitionBy(*ACCOUNT_KEY).orderBy("report_month")) == 1
    )
    opens_account = col("opens_account")
    is_migrated = col("predecessor").isNotNull()
    return (
        account_months.withColumn(
            "opens_account", is_first_month & col("opens_with_start")
        )
        .where(col("starts") > 0)
        .join(predecessors, list(ACCOUNT_KEY), "left")
        .groupBy("report_month", "platform")
        .agg(
            F.sum("starts").alias("starts"),
            count_if(opens_account & ~is_migrated).alias("new_accounts"),
            count_if(opens_account & is_migrated).alias("migrated_accounts"),
            (F.sum("starts") - count_if(opens_account)).alias("restarts"),
        )
    )
