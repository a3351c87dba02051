"""Tests for active MRR and subscription history on synthetic events with hand-calculated results."""

import pytest

from subtally.functions.calendar import month_label
from subtally.functions.vocabulary import CANCELLED, STARTED
from subtally.operators import accounting, forecasts, lifecycle, recurring
from subtally.schemas import CLEAN_RATES, UNIFIED_EVENTS
from tests.support import at, event_row, create_df, rate_row, values

YEARLY_IN_USD = {"renewal_period": "yearly", "currency": "USD", "amount": 240.0}
LIFECYCLE_EVENTS = [
    # Yearly subscription paid in USD. The USD rate halves in February and is missing for March.
    event_row("y1", "2025-01-31", STARTED, customer_uuid="yearly", **YEARLY_IN_USD),
    # Upgrades in February, cancels in March right after paying, and reactivates in April.
    event_row("m1", "2025-01-05", STARTED),
    event_row("m2", "2025-02-05", subscription_type="premium", amount=15.0),
    event_row("m3", "2025-03-05", subscription_type="premium", amount=15.0),
    event_row("m4", "2025-03-05", CANCELLED, subscription_type="premium"),
    event_row("m5", "2025-04-05"),
]
RATES = [
    rate_row("2025-01-01", "USD", 1.0),
    rate_row("2025-02-01", "USD", 0.5),
    rate_row("2025-04-01", "USD", 0.5),
]


@pytest.fixture
def events(spark):
    return create_df(spark, UNIFIED_EVENTS, LIFECYCLE_EVENTS)


@pytest.fixture
def rates(spark):
    return create_df(spark, CLEAN_RATES, RATES)


def test_mrr_movements_reconcile_opening_and_closing_mrr(events, rates):
    movements_df = recurring.mrr_movements(
        recurring.active_months_with_revenue(events, rates)
    )
    # Opening, new, reactivated, expansion, contraction, churned, closing.
    assert values(
        movements_df, month_label("report_month"), *movements_df.columns[2:]
    ) == [
        ("2025-01", 0, 30, 0, 0, 0, 0, 30),
        ("2025-02", 30, 0, 0, 5, 10, 0, 25),
        ("2025-03", 25, 0, 0, 0, 10, 15, 0),
        ("2025-04", 0, 0, 10, 10, 0, 0, 20),
    ]


def test_renewals_are_due_at_end_of_billing_period(events, rates):
    schedule_df = forecasts.renewal_schedule(
        recurring.active_months_with_revenue(events, rates)
    )
    expected = [(at("2025-05-01"), 10), (at("2026-01-01"), 120)]
    assert values(schedule_df, "due_month", "due_eur") == expected


def test_yearly_payment_is_recognised_at_payment_month_exchange_rate(events, rates):
    monthly_rows = values(
        accounting.revenue_recognition(events, rates).drop("platform")
    )
    assert monthly_rows[:2] == [
        (at("2025-01-01"), 250, 30, 220),
        (at("2025-02-01"), 15, 35, 200),
    ]
    assert monthly_rows[-1] == (at("2025-12-01"), 0, 20, 0)


def test_history_collapses_consecutive_events_with_same_state(events):
    history_df = lifecycle.subscription_history(events.where("customer_uuid = 'u1'"))
    assert values(
        history_df, "version_no", "status", "subscription_type", "valid_to", "events"
    ) == [
        (1, "subscribed", "standard", at("2025-02-05"), 1),
        (2, "subscribed", "premium", at("2025-03-05"), 2),
        (3, "cancelled", "premium", at("2025-04-05"), 1),
        (4, "subscribed", "standard", None, 1),
    ]


def test_events_with_same_timestamp_are_ordered_by_event_id(spark, small_keys_are_hot):
    ids = [None, *[f"e{n:03}" for n in range(200)]]
    events_df = create_df(
        spark,
        UNIFIED_EVENTS,
        [event_row(event_id, "2025-01-01") for event_id in reversed(ids)],
    )
    pairs = values(lifecycle.double_charges(events_df), "previous_event_id", "event_id")
    assert pairs == list(zip(ids, ids[1:]))
