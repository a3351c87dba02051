"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from subtally.operators import report
from subtally.plans import accounts, exploration, reporting, subscriptions
from subtally.plans.dataset import Dataset
from subtally.sources.deliveries import validate_deliveries
from subtally.sources.records import FEED_A, FEED_B
from subtally.storage.store import TableStore
from subtally.streaming.payment_failures import (
    PAYMENT_ATTEMPTS,
    find_duplicate_attempts,
)
from tests.support import a_row, create_df, values


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_operators(plan, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def test_report_shuffles_events_once_and_prunes_free_text_columns(
    spark, sample_dir, plan_of
):
    events_df = Dataset(spark, sample_dir).events(*report.REPORT_INPUT_COLUMNS)
    plan = plan_of(report.currency_totals(events_df))

    # One shuffle per feed, plus one for the partial aggregates.
    assert count_plan_operators(plan, "Exchange") == 3
    assert len(re.findall(r"row_number\(\), 1, Partial", plan)) == 2
    assert "internal_ref" not in plan and "utm_campaign" not in plan


def test_small_batch_deduplication_does_not_shuffle_stored_attempts(
    spark, tmp_path, plan_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    attempts = [a_row(f"e{day}", f"2025-01-{day}") for day in range(10, 30)]
    store = TableStore(session, str(tmp_path))
    with store.update() as txn:
        stored_df = create_df(session, PAYMENT_ATTEMPTS, attempts)
        txn.assign(
            PAYMENT_ATTEMPTS, txn.write(PAYMENT_ATTEMPTS.name, stored_df, "2025-01")
        )

    batch_df = create_df(
        session, PAYMENT_ATTEMPTS, [attempts[0], a_row("new", "2025-01-11")]
    )
    duplicates_df = find_duplicate_attempts(store, batch_df)

    assert values(duplicates_df, "event_id") == [("e10",)]
    plan = plan_of(duplicates_df)
    assert (
        count_plan_operators(plan, "Exchange") == 0
        and "LessThanOrEqual(event_timestamp" in plan
    )


@pytest.mark.parametrize(
    ("source", "parser"), [(FEED_A, "from_json("), (FEED_B, "regexp_extract_all(body")]
)
def test_deliveries_are_parsed_once_without_a_shuffle(
    spark, sample_dir, plan_of, source, parser
):
    plan = plan_of(
        validate_deliveries(Dataset(spark, sample_dir).read(source.deliveries), source)
    )
    assert plan.count(parser) == 1
    assert count_plan_operators(plan, "Exchange") == 0 and "Python" not in plan


def test_value_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    assert "EqualTo(currency,GBP)" in plan_of(
        exploration.rows_with_value(spark, sample_dir)
    )


def test_final_month_lookup_reuses_snapshot_exchange(spark, sample_dir, plan_of):
    result_df = subscriptions.active_mrr(spark, sample_dir)
    result_df.collect()
    assert count_plan_operators(plan_of(result_df), "ReusedExchange") == 1


@pytest.mark.parametrize(
    "query",
    [
        reporting.report_with_rate_fallback,
        subscriptions.mrr_movements,
        subscriptions.subscriber_projection,
        accounts.top_customers,
        exploration.profile_cardinality,
        exploration.rows_with_repeated_key,
    ],
)
def test_plan_avoids_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, sample_dir, plan_of, query
):
    assert not re.search(
        "Python|Cartesian|NestedLoop", plan_of(query(spark, sample_dir))
    )
