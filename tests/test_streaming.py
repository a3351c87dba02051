"""Tests that streaming results match the batch queries across micro-batches, a crash and a restart."""

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from subtally import schemas
from subtally.jobs.ingest import delivery_log_table
from subtally.jobs.runs import finish_run, run_transformations
from subtally.jobs.summaries import ACCOUNTS, REPORT, enable_summary
from subtally.plans.cross_checks import cross_check_sql
from subtally.sources.records import FEED_A, FEED_B
from subtally.storage.folders import Folder
from subtally.streaming.deliveries import start_ingest
from subtally.streaming.events import start_event_merge
from subtally.streaming.payment_failures import PAYMENT_FAILURES, start_payment_failures
from subtally.streaming.rate_alerts import (
    RATE_ALERTS,
    RATE_GAPS,
    start_missing_rate_alerts,
)
from subtally.streaming.runner import StreamJob
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    a_row,
    add_file,
    assert_same_rows,
    at,
    delivery_row,
    json_body,
    collect_dicts,
    run_sql,
    values,
    write_dataset,
)

STREAMED_TABLES = (
    schemas.RAW_A_EVENTS,
    schemas.RAW_B_EVENTS,
    FEED_A.deliveries,
    FEED_B.deliveries,
)


@pytest.fixture
def job(spark, tmp_path):
    return StreamJob(
        spark, str(tmp_path / "in"), str(tmp_path / "warehouse"), files_per_batch=1
    )


@pytest.fixture
def run_with_crash(job, monkeypatch):
    """Return a runner that streams shuffled rows in three micro-batches and crashes during the second.

    The crash is injected at the worst-case point: after the tables are committed but before Spark
    checkpoints the micro-batch as complete, so it is replayed on restart.
    """
    tables = generate_edge_case_tables(seed=3)
    for table in STREAMED_TABLES:
        random.Random(4).shuffle(tables[table])
    original_create_text = Folder.create_text

    def commit_then_crash(folder, name, text):
        previous_bookmarks = job.warehouse().bookmarks
        original_create_text(folder, name, text)
        if job.warehouse().bookmarks != previous_bookmarks:
            raise OSError("connection lost")

    def write_input_batch(batch_index):
        for table in STREAMED_TABLES:
            add_file(job.input_location, table, tables[table][batch_index::3])

    def run(start_stream):
        write_dataset(
            job.input_location,
            tables | {table: tables[table][::3] for table in STREAMED_TABLES},
        )
        start_stream(job).awaitTermination()
        write_input_batch(1)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Folder, "create_text", commit_then_crash)
            start_stream(job).awaitTermination()
        write_input_batch(2)
        start_stream(job).awaitTermination()
        assert list(job.warehouse().bookmarks.values()) == [2]
        return job.warehouse()

    return run


def assert_matches_query(job, df, query_name):
    expected = run_sql(job.input_location, cross_check_sql(query_name))
    assert_same_rows(collect_dicts(df.select(*expected[0])), expected)


def test_records_and_rejections_are_ingested_exactly_once(
    job, run_with_crash, monkeypatch
):
    monkeypatch.setattr("subtally.streaming.deliveries.BATCHES_PER_FOLDER", 2)
    warehouse = run_with_crash(start_ingest)
    for source in (FEED_A, FEED_B):
        assert_matches_query(
            job, warehouse.read(source.landing), f"ingest_{source.name}"
        )
        # The first two micro-batches have been compacted into one directory.
        assert len(warehouse.folders(source.landing)) == 2
        log_df = warehouse.read(delivery_log_table(source))
        deliveries_df = job.read_static(source.deliveries)
        assert values(log_df, "delivery_id") == values(deliveries_df, "delivery_id")


def test_events_report_and_accounts_match_batch_results(job, run_with_crash):
    warehouse = run_with_crash(partial(start_event_merge, summaries=[REPORT, ACCOUNTS]))
    assert_matches_query(job, warehouse.read(schemas.UNIFIED_EVENTS), "unified_events")
    assert_matches_query(job, warehouse.read(REPORT.table), "monthly_report")
    assert_matches_query(
        job, warehouse.read(ACCOUNTS.table), "stream_subscription_state"
    )


def test_each_rate_gap_raises_one_alert(job, run_with_crash):
    warehouse = run_with_crash(start_missing_rate_alerts)
    gaps_df = warehouse.read(RATE_GAPS)
    alerts_df = warehouse.read(RATE_ALERTS)
    assert_matches_query(job, gaps_df, "stream_missing_rate_alerts")
    key_columns = ("platform", "currency", "report_month")
    assert values(alerts_df, *key_columns) == values(gaps_df, *key_columns)
    assert alerts_df.select("raised_at").distinct().count() == 3


def test_duplicate_payment_attempts_are_counted_once(job, run_with_crash):
    warehouse = run_with_crash(start_payment_failures)
    assert_matches_query(
        job, warehouse.read(PAYMENT_FAILURES), "stream_payment_failures"
    )


def test_account_is_reverted_or_deleted_when_latest_event_is_reassigned(job):
    initial_rows = [
        a_row("start", "2025-01-01", customer_uuid="keeps_one"),
        a_row(
            "stop",
            "2025-02-01",
            customer_uuid="keeps_one",
            event_type="SUBSCRIPTION_CANCELLED",
        ),
        a_row("only", "2025-01-01", customer_uuid="loses_all"),
    ]
    corrections = [
        a_row(
            "stop",
            "2025-02-02",
            customer_uuid="gains",
            event_type="SUBSCRIPTION_CANCELLED",
        ),
        a_row("only", "2025-01-02", customer_uuid=None),
    ]
    for rows in (initial_rows, corrections):
        write_dataset(job.input_location, {schemas.RAW_A_EVENTS: rows})
        start_event_merge(job, [ACCOUNTS]).awaitTermination()

    states = values(
        job.warehouse().read(ACCOUNTS.table), "customer_uuid", "status", "event_id"
    )
    assert states == [
        ("gains", "cancelled", "stop"),
        ("keeps_one", "subscribed", "start"),
    ]


def test_ingested_deliveries_update_report_in_existing_warehouse(spark, job):
    correction = json_body([a_row("e", "2025-02-01", amount=7.0)])
    history = {schemas.RAW_A_EVENTS: [a_row("e", "2025-01-01")]}
    write_dataset(
        job.input_location, history | {FEED_A.deliveries: [delivery_row(1, correction)]}
    )
    run_transformations(spark, job.input_location, job.warehouse_location)
    with job.warehouse().update() as txn:
        enable_summary(txn, REPORT)

    start_ingest(job).awaitTermination()

    warehouse = job.warehouse()
    assert values(warehouse.read(FEED_A.raw), "amount") == [(7.0,), (10.0,)]
    report_rows = values(warehouse.read(REPORT.table), "report_month", "mrr_eur")
    assert report_rows == [(at("2025-02-01"), 7.0)]
    assert (
        values(spark.newSession().table("monthly_report"), "report_month", "mrr_eur")
        == report_rows
    )


def test_rebuild_preserves_events_merged_by_stream(spark, job, tmp_path):
    history = write_dataset(
        tmp_path / "old", {schemas.RAW_A_EVENTS: [a_row("old", "2025-01-01")]}
    )
    run_transformations(spark, history, job.warehouse_location)
    write_dataset(
        job.input_location, {schemas.RAW_A_EVENTS: [a_row("new", "2025-01-02")]}
    )

    start_event_merge(job).awaitTermination()

    assert values(spark.table("monthly_report"), "acquisitions") == [(2,)]
    assert values(finish_run(spark, job.warehouse_location).report, "acquisitions") == [
        (2,)
    ]
