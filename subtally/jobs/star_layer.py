"""Builders for the star schema tables, keyed by table name, and the job that writes them."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from subtally.operators import star
from subtally.operators.rates import rate_evolution
from subtally.schemas import Table
from subtally.session import run_concurrently
from subtally.storage.scratch import materialize
from subtally.storage.store import TableStore


def build_event_facts(events: DataFrame, rates: DataFrame) -> dict[str, DataFrame]:
    """Build the event fact table, with foreign keys to the four dimensions."""
    return {"event_facts": star.with_dimension_keys(star.event_facts(events, rates))}


def build_rate_facts(events: DataFrame, rates: DataFrame) -> dict[str, DataFrame]:
    """Build the monthly exchange-rate fact table, with a foreign key to the currency dimension."""
    facts = rate_evolution(events, rates)
    return {
        "rate_facts": facts.withColumn("currency_key", star.dimension_key("currency"))
    }


def build_customer_dimension(events: DataFrame) -> dict[str, DataFrame]:
    """Build the customer dimension."""
    return {"customer_dimension": star.customer_dimension(events)}


def build_small_dimensions(events: DataFrame, rates: DataFrame) -> dict[str, DataFrame]:
    """Build the plan, country and currency dimensions in one pass over the events."""
    combinations = materialize(star.count_dimension_combinations(events), "members")
    return {
        f"{name}_dimension": star.build_small_dimension(name, combinations, rates)
        for name in star.DIMENSIONS
    }


def store_tables(
    store: TableStore, dfs_by_name: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Overwrite the named tables in one transaction, and return them as stored."""
    tables = [Table(name, df.schema) for name, df in dfs_by_name.items()]
    with store.update() as draft:
        writes = [
            partial(draft.replace, table, dfs_by_name[table.name]) for table in tables
        ]
        run_concurrently(store.spark, writes)
    return [store.read(table) for table in tables]


def build_star_schema(store: TableStore, events: DataFrame, rates: DataFrame) -> None:
    """Overwrite both fact tables and all four dimensions in one transaction."""
    store_tables(
        store,
        build_event_facts(events, rates)
        | build_rate_facts(events, rates)
        | build_customer_dimension(events)
        | build_small_dimensions(events, rates),
    )
