"""Test that extreme amounts and rates give correct results and typical values lose no precision."""

import pytest

from subtally import schemas
from subtally.jobs.increments import merge_landed_events
from subtally.jobs.summaries import REPORT
from subtally.plans import reporting, subscriptions
from subtally.storage.store import TableStore
from subtally.streaming.events import start_event_merge
from subtally.streaming.runner import StreamJob
from tests.support import a_row, rate_row, values, write_dataset

# One test case per country: its payments as (amount, currency) pairs and its expected revenue.
CASES = {
    "huge": ([(1e17, "EUR"), (1e17, "USD"), (10.0, "EUR")], 1.5e17),
    "vast": ([(1e30, "EUR"), (1e17, "EUR"), (10.005, "EUR")], 1e30 + 1e17),
    "many": ([(9e13, "EUR")] * 3, 2.7e14),
    "dear": ([(0.000001, "XAU"), (0.005, "EUR")], 10.01),
    "both": ([(1e13, "XAU"), (2.0, "XXX")], 3e20),
    "half": ([(0.01, "USD"), (1.0, "EUR")], 1.01),
    "owed": ([(-0.01, "USD"), (1e20, "EUR"), (-1e20, "EUR")], -0.01),
}
PAYMENTS = [
    a_row(f"{country}{n}", "2025-01-10", amount=amount, currency=currency)
    | {"country_code": country, "customer_uuid": f"{country}{n}"}
    for country, (payments, _) in CASES.items()
    for n, (amount, currency) in enumerate(payments)
]
EXCHANGE_RATES = {"USD": 0.5, "XAU": 1e7, "XXX": 1e20, "unused": 1e300}
TABLES = {
    schemas.RAW_A_EVENTS: PAYMENTS,
    schemas.RAW_RATES: [
        rate_row("2025-01-01", *quote) for quote in EXCHANGE_RATES.items()
    ],
}
EXPECTED_REVENUE = {country: revenue for country, (_, revenue) in CASES.items()}


def assert_revenue(report_df, expected):
    assert dict(values(report_df, "country", "mrr_eur")) == pytest.approx(
        expected, rel=1e-15, abs=0
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def session(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def test_report_and_view_sum_amounts_of_any_magnitude(session, tmp_path):
    assert_revenue(
        reporting.monthly_report(session, write_dataset(tmp_path, TABLES)),
        EXPECTED_REVENUE,
    )
    assert_revenue(session.table("monthly_report"), EXPECTED_REVENUE)


def test_correcting_large_streamed_amount_leaves_no_rounding_error(session, tmp_path):
    job = StreamJob(
        session, write_dataset(tmp_path / "in", TABLES), str(tmp_path / "warehouse")
    )
    start_event_merge(job, [REPORT]).awaitTermination()
    assert_revenue(job.warehouse().read(REPORT.table), EXPECTED_REVENUE)

    corrections = [
        a_row(f"vast{n}", "2025-01-11", country_code="vast", amount=1.0) for n in (0, 1)
    ]
    corrections.append(a_row("huge0", "2025-01-11", country_code="huge", amount=3e17))
    landing_dir = write_dataset(
        tmp_path / "landing", {schemas.RAW_A_EVENTS: corrections}
    )
    merge_landed_events(job.warehouse(), TableStore(session, landing_dir))
    assert_revenue(
        job.warehouse().read(REPORT.table),
        EXPECTED_REVENUE | {"vast": 12.01, "huge": 3.5e17},
    )


def test_active_mrr_preserves_precision_of_small_exchange_rate(spark, tmp_path):
    idr_tables = {
        schemas.RAW_A_EVENTS: [
            a_row("e", "2025-01-10", amount=150_000.0, currency="IDR")
        ],
        schemas.RAW_RATES: [rate_row("2025-01-01", "IDR", 0.0000594)],
    }
    data_dir = write_dataset(tmp_path, idr_tables)
    actual = values(subscriptions.subscriber_snapshot(spark, data_dir), "mrr_eur")[0]
    constant_currency_df = subscriptions.constant_currency_mrr(spark, data_dir)
    actual += values(constant_currency_df, "mrr_eur", "constant_mrr_eur")[0]
    assert actual == pytest.approx([8.91] * 3, rel=1e-14)
