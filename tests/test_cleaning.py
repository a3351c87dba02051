"""Tests for event deduplication and tie-breaking between versions."""

import math
from datetime import datetime

import pytest

from subtally.operators.cleaning import (
    CSV_FEED,
    FEEDS,
    JSON_FEED,
    TIE_BREAK_COLUMNS,
    clean_feed,
    unify_feeds,
)
from subtally.schemas import TIMESTAMP, DOUBLE, RAW_A_EVENTS, RAW_B_EVENTS
from subtally.storage.store import TableStore
from tests.support import a_row, b_row, create_df, values


def collect_cleaned_values(spark, rows, *columns):
    return values(clean_feed(create_df(spark, RAW_A_EVENTS, rows), JSON_FEED), *columns)


def test_newer_failed_row_does_not_supersede_completed_row(spark):
    rows = [
        a_row("e", "2025-01-01", amount=1.0),
        a_row("e", "2025-02-01", amount=2.0, processing_status="Completed"),
        a_row("e", "2025-03-01", amount=3.0, processing_status="failed"),
        a_row("e", None, amount=4.0),
        a_row("never", "2025-01-01", processing_status=None),
    ]
    assert collect_cleaned_values(spark, rows, "event_id", "amount") == [("e", 2.0)]


def test_null_ids_are_deduplicated_and_tie_break_prefers_finite_amounts(spark):
    rows = [
        a_row(None, "2025-01-01", amount=x)
        for x in (-math.inf, math.nan, 7.0, 8.0, None)
    ]
    assert collect_cleaned_values(
        spark, [*rows, a_row("", None)], "event_id", "amount"
    ) == [(None, 7.0), ("", 10.0)]


def test_case_normalization_is_unicode_aware(spark):
    rows = [
        a_row(
            "e", None, event_type="straße", subscription_type="ÉLITE", currency="złoty"
        )
    ]
    cleaned = collect_cleaned_values(
        spark, rows, "event_type", "subscription_type", "currency"
    )
    assert cleaned == [("STRASSE", "élite", "ZŁOTY")]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.raw.name)
def test_tie_break_follows_source_column_order(feed):
    source_columns = [feed.renames.get(name, name) for name in feed.raw.columns]
    source_columns = [
        name for name in source_columns if name not in ("event_id", "event_timestamp")
    ]
    tie_break_columns = [name for name in TIE_BREAK_COLUMNS if name in source_columns]
    assert tie_break_columns == source_columns[: len(tie_break_columns)]


def test_first_differing_column_breaks_tie(spark):
    """For each column, build two versions where it favors one and all later columns the other."""
    columns = RAW_B_EVENTS.columns[2 : RAW_B_EVENTS.columns.index("browser")]
    values_by_type = {
        DOUBLE: (1.0, 2.0),
        TIMESTAMP: (datetime(2020, 1, 1), datetime(2021, 1, 1)),
    }
    low, high = (
        {
            name: values_by_type.get(dtype, ("Z", "a"))[i]
            for name, dtype in RAW_B_EVENTS.types.items()
        }
        for i in (0, 1)
    )
    rows = []
    for position, column in enumerate(columns):
        later_columns = columns[position + 1 :]
        winner = {column: low[column], "browser": "winner"} | {
            n: high[n] for n in later_columns
        }
        loser = {column: high[column], "browser": "loser"} | {
            n: low[n] for n in later_columns
        }
        rows += [
            b_row(column, "2025-01-01", **loser),
            b_row(column, "2025-01-01", **winner),
        ]

    cleaned_df = clean_feed(
        create_df(spark, RAW_B_EVENTS, rows), CSV_FEED, ["device_type"]
    )
    assert values(cleaned_df) == [("winner",)] * len(columns)


@pytest.mark.parametrize(
    "columns",
    [("event_timestamp",), ("event_type",), ("renewal_period", "country_code")],
)
def test_unify_feeds_is_invariant_to_column_pruning_duplicates_and_row_order(
    spark, awkward_dir, columns
):
    raw_dfs = [TableStore(spark, awkward_dir).read(feed.raw) for feed in FEEDS]
    duplicated_dfs = [df.union(df).repartition(7) for df in raw_dfs]
    assert values(unify_feeds(*duplicated_dfs, columns)) == values(
        unify_feeds(*raw_dfs), *columns
    )
