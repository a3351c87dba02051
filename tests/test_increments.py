"""Tests for incrementally merging new events into an existing warehouse."""

import re
from uuid import uuid4

import pytest

from subtally import schemas
from subtally.functions.vocabulary import PLATFORM_A
from subtally.jobs import cleaned_layer, summaries
from subtally.jobs.cleaned_layer import compact_cleaned_layer, rebuild_cleaned_layer
from subtally.jobs.increments import (
    LATE_EVENTS,
    merge_late_events,
    load_after_watermark,
    merge_landed_events,
)
from subtally.jobs.raw_layer import load_raw
from subtally.jobs.runs import finish_run, run_transformations
from subtally.jobs.summaries import ACCOUNTS, REPORT, WATERMARKS, enable_summary
from subtally.schemas import RAW_A_EVENTS, RAW_B_EVENTS, UNIFIED_EVENTS
from subtally.storage.scratch import materialize
from subtally.storage.store import TableStore, partition_of
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    a_row,
    assert_same_rows,
    at,
    collect_dicts,
    values,
    write_dataset,
)


@pytest.fixture
def landing(spark, tmp_path):
    def create_landing_store(*rows):
        return TableStore(
            spark, write_dataset(tmp_path / uuid4().hex, {RAW_A_EVENTS: rows})
        )

    return create_landing_store


def build_test_warehouse(tmp_path, source_store, *enabled_summaries):
    warehouse = TableStore(source_store.spark, str(tmp_path / "warehouse"))
    with warehouse.update() as txn:
        load_raw(txn, source_store)
        rebuild_cleaned_layer(txn, *map(txn.read, schemas.RAW_TABLES))
        for summary in enabled_summaries:
            enable_summary(txn, summary)
    return warehouse


def get_partition_months(folders):
    return sorted(partition_of(folder)[-7:] for folder in folders)


def test_merge_rewrites_only_affected_month_partitions(spark, tmp_path, landing):
    history = [a_row("stays", "2025-01-10"), a_row("moves", "2025-02-10")]
    warehouse = build_test_warehouse(tmp_path, landing(*history), REPORT)
    folders_before = {
        table: set(warehouse.folders(table)) for table in (UNIFIED_EVENTS, REPORT.table)
    }
    batch = landing(
        a_row("moves", "2025-03-01", amount=7.0),
        a_row("stays", "2024-12-31", amount=1.0),
        a_row("stays", "2025-04-01", processing_status="failed"),
        history[0],
    )

    merge_landed_events(warehouse, batch)

    expected = [(at("2025-01-01"), 10.0), (at("2025-03-01"), 7.0)]
    assert values(warehouse.read(REPORT.table), "report_month", "mrr_eur") == expected
    assert values(spark.table("monthly_report"), "report_month", "mrr_eur") == expected
    assert get_partition_months(warehouse.folders(REPORT.table)) == [
        "2025-01",
        "2025-03",
    ]
    for table, old_folders in folders_before.items():
        assert get_partition_months(set(warehouse.folders(table)) - old_folders) == [
            "2025-03"
        ]

    folders_after = {table: warehouse.folders(table) for table in folders_before}
    assert merge_landed_events(warehouse, batch).isEmpty()
    assert {
        table: warehouse.folders(table) for table in folders_before
    } == folders_after


def test_failed_merge_leaves_warehouse_unchanged(spark, tmp_path, landing, monkeypatch):
    location = build_test_warehouse(
        tmp_path, landing(a_row("e", "2025-01-10")), REPORT
    ).location
    correction = landing(a_row("e", "2025-01-11", amount=7.0))

    def read_stored_amounts():
        warehouse = TableStore(spark, location)
        events_df = warehouse.read(UNIFIED_EVENTS)
        report_df = warehouse.read(REPORT.table)
        return values(events_df, "amount") + values(report_df, "mrr_eur")

    def raise_disk_full(*_):
        raise OSError("no space left")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(summaries, "write_partitions", raise_disk_full)
        merge_landed_events(TableStore(spark, location), correction)
    assert read_stored_amounts() == [(10.0,), (10.0,)]

    merge_landed_events(TableStore(spark, location), correction)
    assert read_stored_amounts() == [(7.0,), (7.0,)]


def test_incremental_merge_matches_full_rebuild(spark, tmp_path, nothing_is_broadcast):
    tables = generate_edge_case_tables(seed=2)

    def write_half_of_events(offset):
        events = {
            table: tables[table][offset::2] for table in (RAW_A_EVENTS, RAW_B_EVENTS)
        }
        return TableStore(spark, write_dataset(tmp_path / str(offset), tables | events))

    def collect_tables():
        store = TableStore(spark, warehouse.location)
        tables_to_compare = [
            *schemas.CLEANED_TABLES,
            REPORT.table,
            ACCOUNTS.table,
            WATERMARKS.table,
        ]
        return [
            collect_dicts(store.read(table).drop("annual_eur"))
            for table in tables_to_compare
        ]

    warehouse = build_test_warehouse(
        tmp_path, write_half_of_events(0), REPORT, ACCOUNTS, WATERMARKS
    )
    merge_landed_events(warehouse, write_half_of_events(1))
    merged_tables = collect_tables()
    finish_run(spark, warehouse.location)

    for after_merge, after_rebuild in zip(merged_tables, collect_tables()):
        assert_same_rows(after_merge, after_rebuild)


def test_merge_write_volume_is_proportional_to_batch_size(
    spark, tmp_path, landing, monkeypatch, capsys
):
    months = [f"{year}-{month:02}" for year in (2024, 2025) for month in range(1, 13)]
    history = landing(
        *[a_row(f"{month}/{n}", f"{month}-10") for month in months for n in range(50)]
    )
    run_transformations(spark, history.location, str(tmp_path / "warehouse"))
    warehouse = TableStore(spark, str(tmp_path / "warehouse"))
    paths_before = warehouse.locations(UNIFIED_EVENTS)

    def explain_and_materialize(df, label):
        df.explain("formatted")
        return materialize(df, label)

    monkeypatch.setattr(cleaned_layer, "materialize", explain_and_materialize)
    corrections = [a_row(f"{month}/0", f"{month}-11", amount=7.0) for month in months]
    merge_landed_events(
        warehouse, landing(*corrections, a_row("2024-01/1", "2024-01-10"))
    )

    paths_after = warehouse.locations(UNIFIED_EVENTS)
    assert len(paths_before) == 24 and paths_after[:24] == paths_before
    assert spark.read.parquet(*paths_after[24:]).count() == 24
    assert warehouse.read(schemas.REPLACED_EVENTS).count() == 24
    assert values(spark.table("monthly_report"), "mrr_eur") == [(497.0,)] * 24
    plans = capsys.readouterr().out
    read_schemas = re.findall(
        r"Location: .*/unified_events/.*\n(?:.+\n)*?ReadSchema: (.*)", plans
    )
    assert [schema.count(":") for schema in read_schemas] == [5]


def test_compaction_rewrites_only_partitions_modified_by_merges(
    spark, tmp_path, landing
):
    history = [
        a_row(name, f"2025-0{n}-01", customer_uuid=name)
        for n, name in enumerate("abc", 1)
    ]
    warehouse = build_test_warehouse(tmp_path, landing(*history), ACCOUNTS)
    merge_landed_events(warehouse, landing(a_row("b", "2025-03-02", customer_uuid="b")))
    tables = (UNIFIED_EVENTS, schemas.CLEAN_FEED_A, ACCOUNTS.table)
    before = {
        table: (warehouse.folders(table), values(warehouse.read(table)))
        for table in tables
    }

    with warehouse.update() as txn:
        compact_cleaned_layer(txn)

    for table, (folders, rows) in before.items():
        assert values(warehouse.read(table)) == rows and not warehouse.folders(
            table.replaced
        )
        assert get_partition_months(warehouse.folders(table)) == ["2025-01", "2025-03"]
        assert get_partition_months(set(folders) & set(warehouse.folders(table))) == [
            "2025-01"
        ]
    assert values(spark.table("monthly_report"), "acquisitions") == [(1,), (2,)]


def test_watermark_load_merges_new_events_once_and_defers_late_events(
    spark, tmp_path, landing
):
    warehouse = build_test_warehouse(
        tmp_path, landing(a_row("old", "2025-01-10"), a_row("moved", "2025-01-05"))
    )
    batch = landing(
        a_row("new", "2025-01-12"),
        a_row("moved", "2025-01-11"),
        a_row("level", "2025-01-10"),
        a_row("timeless", None),
    )

    first_load_df = load_after_watermark(warehouse, batch)
    assert values(first_load_df.where("taken"), "event_id") == [("moved",), ("new",)]
    assert values(warehouse.read(LATE_EVENTS), "event_id") == [
        ("level",),
        ("timeless",),
    ]
    second_load_df = load_after_watermark(warehouse, batch)
    assert second_load_df.where("taken").isEmpty()

    assert values(warehouse.read(UNIFIED_EVENTS), "event_id", "event_timestamp") == [
        ("moved", at("2025-01-11")),
        ("new", at("2025-01-12")),
        ("old", at("2025-01-10")),
    ]
    assert values(warehouse.read(WATERMARKS.table)) == [(PLATFORM_A, at("2025-01-12"))]
    late_events = dict(
        values(warehouse.read(LATE_EVENTS), "event_id", "already_merged")
    )
    assert late_events == {
        "level": False,
        "timeless": False,
        "moved": True,
        "new": True,
    }

    def rebuild_and_count_acquisitions():
        report_df = finish_run(spark, warehouse.location).report
        return sum(count for (count,) in values(report_df, "acquisitions"))

    assert rebuild_and_count_acquisitions() == 3
    merged_df = merge_late_events(TableStore(spark, warehouse.location))
    assert values(merged_df, "event_id") == [("level",), ("timeless",)]
    assert rebuild_and_count_acquisitions() == 5
