"""End-to-end batch tests on synthetic data with a hand-calculated expected report."""

import logging

import pyarrow.parquet as pq
import pytest

from subtally import errors, schemas
from subtally.functions.vocabulary import PLATFORM_A, PLATFORM_B
from subtally.jobs import cleaned_layer, runs
from subtally.jobs.raw_layer import LoadMode, attach_history, load_raw
from subtally.jobs.report_layer import query_report, read_report
from subtally.jobs.restatements import roll_back
from subtally.storage.store import TableStore
from tests.support import (
    a_row,
    add_file,
    at,
    b_row,
    csv_body,
    delivery_row,
    json_body,
    local_path,
    rate_row,
    collect_dicts,
    values,
    write_dataset,
)

US_DOLLARS = {"country_code": "US", "currency": "USD"}
A_ROWS = [
    a_row("a1", "2025-03-05", subscription_type="premium"),
    a_row("a1", "2025-03-05", subscription_type="premium"),
    a_row(
        "a2",
        "2025-03-06",
        subscription_type="Premium",
        event_type="subscription_renewed",
    )
    | {"renewal_period": "YEARLY", "currency": "Euro", "amount": 120.0},
    a_row(
        "a3",
        "2025-03-20",
        subscription_type="premium",
        event_type="subscription_cancelled",
    ),
    a_row("a4", "2025-02-10", **US_DOLLARS, amount=5.0),
    a_row("a4", "2025-03-10", **US_DOLLARS, amount=6.0),
    a_row("a4", "2025-03-11", **US_DOLLARS, amount=7.0, processing_status="failed"),
    a_row("a5", "2025-03-12", currency="GBP"),
    a_row("a6", "2025-03-13", currency=""),
    a_row("a7", "2025-03-01T00:30:00+02:00", country_code="", amount=""),
    a_row(
        "a8",
        "2025-03-14",
        country_code="NA",
        event_type="subscription_paused",
        amount="4.00",
    ),
    a_row("a9", "2025-03-15", processing_status="pending"),
    a_row("a10", "2025-03-16", currency="euro"),
]
B_ROWS = [
    b_row("b1", "2025-02-28 20:00", tz="PST", plan="premium_monthly"),
    b_row("b1", "2025-02-28 20:00", tz="PST", plan="premium_monthly"),
    b_row("b2", "2025-03-01 08:00", tz="JST", type="RENEW", ctry="JP")
    | {"plan": "standard_yearly", "price": 100.0},
    b_row("b3", "2025-03-15 12:00", type="cancel", ctry="NA"),
    b_row(
        "b4",
        "2025-07-31 19:30",
        tz="EST",
        type="renew",
        plan="premium_monthly",
        ccy="usd",
    ),
    b_row("b5", "2025-01-15 12:00", tz="CST"),
    b_row(
        "b6",
        "2025-03-18 12:00",
        tz="AEST",
        ctry="AU",
        plan="Premium_Yearly",
        price=120.0,
    ),
    b_row("a1", "2025-03-19 12:00", tz="CET", ctry="DE", price=5.0),
]
RATE_ROWS = [
    rate_row("2025-02-01", "USD", 0.8),
    rate_row("2025-03-01", "USD", 0.9),
    rate_row("2025-03-01", "USD", 0.9),
    rate_row("2025-07-01", "usd", 0.75),
]
EXPECTED_REPORT = [
    (at("2025-02-01"), PLATFORM_A, "standard", "unknown", 1, 0, 0, None),
    (at("2025-02-01"), PLATFORM_B, "standard", "JP", 0, 1, 0, 6.67),
    (at("2025-03-01"), PLATFORM_A, "premium", "DE", 1, 1, 1, 20.0),
    (at("2025-03-01"), PLATFORM_A, "standard", "NA", 0, 0, 0, 4.0),
    (at("2025-03-01"), PLATFORM_A, "standard", "US", 1, 0, 0, 5.4),
    (at("2025-03-01"), PLATFORM_B, "unknown", "AU", 1, 0, 0, 108.0),
    (at("2025-03-01"), PLATFORM_B, "standard", "DE", 1, 0, 0, 4.5),
    (at("2025-03-01"), PLATFORM_B, "premium", "US", 1, 0, 0, 9.0),
    (at("2025-03-01"), PLATFORM_B, "standard", "unknown", 0, 0, 1, 0.0),
    (at("2025-07-01"), PLATFORM_B, "premium", "US", 0, 1, 0, 7.5),
]


def collect_tuples(df):
    return [tuple(row.values()) for row in collect_dicts(df)]


def write_raw_tables(directory, *a_rows, rates=()):
    return write_dataset(
        directory, {schemas.RAW_A_EVENTS: a_rows, schemas.RAW_RATES: rates}
    )


def read_stored_mrr(spark, warehouse):
    return values(read_report(TableStore(spark, warehouse)), "mrr_eur")


@pytest.fixture
def warehouse(spark, tmp_path):
    """Build a warehouse with a single report row of 10 EUR and return its location."""
    location = str(tmp_path / "warehouse")
    runs.run_transformations(
        spark, write_raw_tables(tmp_path / "first", a_row("e", "2025-01-01")), location
    )
    return location


def test_run_builds_expected_report_and_rerun_leaves_it_unchanged(
    spark, tmp_path, caplog
):
    bodies = {
        schemas.FEED_A_PAYLOADS: json_body(A_ROWS),
        schemas.FEED_B_FILES: csv_body(B_ROWS),
        schemas.RATE_FILES: csv_body(RATE_ROWS, schemas.RAW_RATES.columns),
    }
    inputs = write_dataset(
        tmp_path, {table: [delivery_row(1, body)] for table, body in bodies.items()}
    )
    locations = inputs, str(tmp_path / "landing"), str(tmp_path / "warehouse")
    caplog.set_level(logging.INFO, "subtally")

    first = runs.run_from_deliveries(spark, *locations)
    assert (
        collect_tuples(first.report)
        == collect_tuples(spark.sql("SELECT * FROM monthly_report"))
        == EXPECTED_REPORT
    )
    assert collect_tuples(query_report(spark, limit=2)) == [
        (1, *EXPECTED_REPORT[0]),
        (2, *EXPECTED_REPORT[1]),
    ]
    assert [count for *_, count in collect_tuples(first.row_counts)] == [
        13,
        8,
        4,
        9,
        7,
        3,
        16,
        10,
    ]
    assert "The report leaves out 3 events" in caplog.text
    assert "Loaded 13 rows into raw_a_events" in caplog.text
    assert caplog.text.count("Report row:") == 5

    second = runs.run_from_deliveries(spark, *locations, LoadMode.APPEND)
    assert collect_tuples(second.report) == EXPECTED_REPORT
    assert [count for *_, count in collect_tuples(second.row_counts)] == [
        26,
        16,
        8,
        9,
        7,
        3,
        16,
        10,
    ]


def test_full_refresh_drops_rows_deleted_from_source(spark, tmp_path, warehouse):
    landing = write_raw_tables(
        tmp_path / "second", a_row("other", "2025-01-01", amount=3.0)
    )
    runs.run_transformations(spark, landing, warehouse)
    assert values(spark.table("monthly_report"), "mrr_eur") == [(3.0,)]


def test_report_view_reflects_rebuild_across_sessions(spark, tmp_path, awkward_dir):
    reader = spark.newSession()
    writer = spark.newSession()
    warehouse = str(tmp_path / "a warehouse, v2")
    runs.run_transformations(writer, write_raw_tables(tmp_path / "in"), warehouse)
    assert reader.sql("SELECT * FROM monthly_report").isEmpty()

    report_df = runs.run_transformations(writer, awkward_dir, warehouse).report
    view_df = reader.sql("SELECT * FROM monthly_report")
    assert (
        view_df.dtypes == report_df.dtypes
        and collect_tuples(view_df) == collect_tuples(report_df) != []
    )


def test_attached_history_is_read_in_place_and_not_modified(spark, tmp_path):
    history = write_raw_tables(tmp_path / "history", a_row("old", None))
    landing = TableStore(
        spark, write_raw_tables(tmp_path / "landing", a_row("new", None))
    )
    history_files = sorted((tmp_path / "history").rglob("*"))
    warehouse = TableStore(spark, str(tmp_path / "warehouse"))

    with warehouse.update() as txn:
        attach_history(txn, TableStore(spark, history))
        load_raw(txn, landing, LoadMode.APPEND)
    assert values(warehouse.read(schemas.RAW_A_EVENTS), "event_id") == [
        ("new",),
        ("old",),
    ]

    with warehouse.update() as txn:
        load_raw(txn, landing, LoadMode.REFRESH)
    assert values(warehouse.read(schemas.RAW_A_EVENTS), "event_id") == [("new",)]
    assert sorted((tmp_path / "history").rglob("*")) == history_files
    assert all(
        location.startswith(warehouse.location)
        for location in warehouse.unused_locations()
    )


def test_incomplete_landing_tables_fail_before_anything_is_written(spark, tmp_path):
    landing = tmp_path / "landing"
    warehouse = tmp_path / "warehouse"
    add_file(landing, schemas.RAW_A_EVENTS, [a_row("e", None)])
    add_file(landing, schemas.RAW_B_EVENTS, [])
    with pytest.raises(errors.MissingTableError, match="raw_rates"):
        runs.run_transformations(spark, str(landing), str(warehouse))

    add_file(landing, schemas.Table.of("raw_rates", date=schemas.TIMESTAMP), [])
    with pytest.raises(errors.MissingColumnsError, match="currency, rate_to_eur"):
        runs.run_transformations(spark, str(landing), str(warehouse))
    assert not warehouse.exists()


def test_stopped_run_raises_and_can_be_resumed(spark, tmp_path, warehouse):
    landing = write_raw_tables(
        tmp_path / "second", a_row("other", "2025-01-01", amount=3.0)
    )
    with pytest.raises(errors.RunStoppedError):
        runs.run_transformations(
            spark, landing, warehouse, LoadMode.APPEND, False, lambda: True
        )
    assert read_stored_mrr(spark, warehouse) == [(10.0,)]

    runs.finish_run(spark, warehouse)
    assert read_stored_mrr(spark, warehouse) == [(13.0,)]


def test_failed_rebuild_preserves_existing_tables(
    spark, tmp_path, warehouse, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("no space left")

    monkeypatch.setattr(cleaned_layer, "store_clean_rates", raise_disk_full)
    with pytest.raises(OSError):
        runs.run_transformations(
            spark, write_raw_tables(tmp_path / "second"), warehouse
        )
    assert read_stored_mrr(spark, warehouse) == [(10.0,)]


def test_ambiguous_monthly_rates_double_count_events_unless_strict(spark, tmp_path):
    rates = [rate_row("2025-01-01", "USD", 0.5), rate_row("2025-01-15", "USD", 0.25)]
    landing = write_raw_tables(
        tmp_path / "in", a_row("e", "2025-01-20", currency="USD"), rates=rates
    )
    warehouse = str(tmp_path / "warehouse")

    with pytest.raises(
        errors.AmbiguousRatesError, match="USD is quoted twice in 2025-01"
    ):
        runs.run_transformations(spark, landing, warehouse, strict=True)
    assert values(
        runs.finish_run(spark, warehouse).report, "acquisitions", "mrr_eur"
    ) == [(2, 7.5)]


def test_rollback_restores_previous_event_versions_and_is_reversible(
    spark, tmp_path, warehouse
):
    landing = write_raw_tables(
        tmp_path / "second", a_row("e", "2025-02-01", amount=999.0, app_version="9.9")
    )
    runs.run_transformations(spark, landing, warehouse, LoadMode.APPEND)

    roll_back(TableStore(spark, warehouse), faulty_release="9.9")
    assert read_stored_mrr(spark, warehouse) == [(10.0,)]
    runs.finish_run(spark, warehouse)
    assert read_stored_mrr(spark, warehouse) == [(999.0,)]


def test_cleaned_files_are_sorted(spark, tmp_path, awkward_dir):
    runs.run_transformations(spark, awkward_dir, str(tmp_path))

    def read_column_per_file(table, column):
        locations = TableStore(spark, str(tmp_path)).locations(table)
        files = sorted(
            file
            for location in locations
            for file in local_path(location).glob("*.parquet")
        )
        return [
            pq.ParquetFile(file).read([column])[0].drop_null().to_pylist()
            for file in files
        ]

    id_lists = read_column_per_file(schemas.UNIFIED_EVENTS, "event_id")
    dates = [
        date
        for file_dates in read_column_per_file(schemas.CLEAN_RATES, "date")
        for date in file_dates
    ]
    assert len(id_lists) > 2 and all(ids == sorted(ids) for ids in id_lists)
    assert dates and dates == sorted(dates, reverse=True)
