"""Query tests on one quarter of synthetic data, with expected results calculated by hand rather than in SQL."""

import pytest

from subtally import schemas
from subtally.functions.vocabulary import CANCELLED, RENEWED
from subtally.functions.vocabulary import PLATFORM_B as B
from subtally.jobs.restatements import backfill_rates
from subtally.jobs.star_layer import build_event_facts, store_tables
from subtally.plans.dataset import Dataset, clean_and_land
from subtally.sources.records import RATES
from subtally.storage.store import TableStore
from tests.support import (
    a_row,
    at,
    b_row,
    delivery_row,
    rate_row,
    values,
    write_dataset,
)

JAN, FEB, MAR, APR, JUN = (at(f"2025-0{month}-01") for month in (1, 2, 3, 4, 6))
PREMIUM = {"event_type": RENEWED, "subscription_type": "premium", "amount": 15.0}
YEARLY = {
    "country_code": "US",
    "currency": "USD",
    "renewal_period": "yearly",
    "amount": 240.0,
}

TABLES = {
    schemas.RAW_A_EVENTS: [
        # u1 subscribes (duplicate event), upgrades (date corrected to February), and renews after one retry.
        a_row("a1", "2025-01-05", session_id="s1"),
        a_row("a1", "2025-01-05", session_id="s1"),
        a_row("a2", "2025-01-31", event_type=RENEWED),
        a_row("a2", "2025-02-05", **PREMIUM),
        a_row("a3", "2025-03-04 00:00", **PREMIUM, processing_status="failed"),
        a_row("a3", "2025-03-04 00:01", **PREMIUM),
        # u2 pays for a yearly subscription in USD.
        a_row("a4", "2025-01-10", customer_uuid="u2", tax_amount=24.0, **YEARLY),
        # u3 subscribes, cancels and reactivates.
        a_row("a5", "2025-01-20", customer_uuid="u3", currency="Euro"),
        a_row("a6", "2025-02-10", customer_uuid="u3", event_type=CANCELLED),
        a_row("a7", "2025-03-15", customer_uuid="u3"),
    ],
    schemas.RAW_B_EVENTS: [
        # c1 was migrated from a legacy system, and its renewal event ID collides with one on platform A.
        b_row("b1", "2025-02-01", migrated_from="old", row_hash="h"),
        b_row("b1", "2025-02-01", migrated_from="old"),
        b_row("a1", "2025-03-01", type="renew"),
    ],
    # The USD rate is quoted twice for January, halves in February and is missing for March.
    schemas.RAW_RATES: [
        rate_row("2025-01-01", "USD", 1.0),
        rate_row("2025-01-01", "usd", 0.9),
        rate_row("2025-02-01", "USD", 0.5),
    ],
    schemas.FEED_A_PAYLOADS: [
        delivery_row(1, "{}"),
        delivery_row(2, "{}", "2026-01-02"),
        delivery_row(3, ""),
    ],
    schemas.RATE_FILES: [
        delivery_row(
            1, "date,currency,rate_to_eur\n2025-02-01,USD,0.6\n2025-03-01,USD,0.7"
        )
    ],
}


@pytest.fixture(scope="module")
def quarter(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("quarter"), TABLES)


def test_rate_backfill_refreshes_report_without_rebuilding_events(spark, quarter):
    warehouse, landing = clean_and_land(spark, quarter, [RATES])
    event_folders = warehouse.folders(schemas.UNIFIED_EVENTS)

    backfill_rates(warehouse, landing)

    assert warehouse.read(schemas.RAW_RATES).count() == 5
    assert values(warehouse.read(schemas.CLEAN_RATES), "rate_to_eur") == [
        (0.6,),
        (0.7,),
        (1.0,),
    ]
    assert warehouse.folders(schemas.UNIFIED_EVENTS) == event_folders
    platform_b_df = spark.table("monthly_report").where(f"platform = '{B}'")
    assert values(platform_b_df, "mrr_eur") == [(6,), (7,)]


def test_fact_table_is_overwritten_on_rebuild(spark, quarter, tmp_path):
    dataset = Dataset(spark, quarter)
    store = TableStore(spark, str(tmp_path))
    events_df = dataset.events(*schemas.UNIFIED_EVENTS.columns)
    row_counts = [
        store_tables(store, build_event_facts(df, dataset.rates()))[0].count()
        for df in (events_df, events_df.where(f"platform = '{B}'"))
    ]
    assert row_counts == [9, 2]
