"""Tests for the ingestion jobs. The malformed inputs are synthetic."""

import json
import re
from pathlib import Path

import pytest

from subtally import schemas
from subtally.errors import (
    MalformedFileError,
    MissingColumnsError,
    RejectedDeliveriesError,
)
from subtally.jobs.export import write_json_events
from subtally.jobs.ingest import ingest
from subtally.jobs.quarantine import land_bulk_files, land_valid_rows
from subtally.plans import ingestion
from subtally.plans.cross_checks import cross_check_sql
from subtally.sources.records import FEED_A, FEED_B, RATES, SOURCES
from subtally.sources.text_rows import export_to_json
from subtally.storage.store import TableStore
from tests.support import (
    a_row,
    assert_same_rows,
    at,
    b_row,
    csv_body,
    delivery_row,
    json_body,
    collect_dicts,
    run_sql,
    values,
    write_dataset,
)


def write_payloads(folder, *bodies):
    rows = [delivery_row(*id_and_body) for id_and_body in enumerate(bodies)]
    return write_dataset(folder, {schemas.FEED_A_PAYLOADS: rows})


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_ingestion_log_records_every_delivery(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    log_df = ingestion.ingest_all(spark, data_dir)
    deliveries_sql = " UNION ALL ".join(
        f"SELECT '{source.name}' AS source, delivery_id FROM {source.deliveries.name}"
        for source in SOURCES
    )

    assert_same_rows(
        collect_dicts(log_df.select("source", "delivery_id")),
        run_sql(data_dir, deliveries_sql),
    )
    assert_same_rows(
        collect_dicts(
            log_df.where("accepted and error is null").drop("accepted", "error")
        ),
        run_sql(data_dir, cross_check_sql("accepted_deliveries")),
    )
    assert log_df.where("not accepted and (error is null or rows_landed > 0)").isEmpty()


def test_ingest_overwrites_landing_tables_even_with_empty_input(
    spark, tmp_path, empty_dir
):
    location = str(tmp_path / "landing")
    first_run = ingest(
        spark, write_payloads(tmp_path / "in", json_body([a_row("e", None)])), location
    )
    second_run = ingest(spark, empty_dir, location)

    assert spark.read.parquet(first_run.locations["feed_a"]).count() == 1
    assert TableStore(spark, location).read(FEED_A.landing).isEmpty()
    assert (
        spark.read.parquet(second_run.locations["feed_a"]).schema
        == FEED_A.landing.schema
    )


def test_rejected_delivery_warns_by_default_and_raises_in_strict_mode(
    spark, tmp_path, caplog
):
    location = str(tmp_path / "landing")
    lenient_dir = write_payloads(
        tmp_path / "one", json_body([a_row("kept", None)]), '{"events": ['
    )
    result = ingest(spark, lenient_dir, location, [FEED_A])
    assert (
        "Rejected 1 deliveries of feed_a, such as delivery 1: not a JSON object"
        in caplog.text
    )
    assert values(result.deliveries, "rejected_body") == [(None,), ('{"events": [',)]

    strict_dir = write_payloads(
        tmp_path / "two", json_body([a_row("refused", None)]), None
    )
    with pytest.raises(RejectedDeliveriesError, match="no body"):
        ingest(spark, strict_dir, location, [FEED_A], strict=True)
    assert values(TableStore(spark, location).read(FEED_A.landing), "event_id") == [
        ("kept",)
    ]


def test_ingest_treats_each_saved_response_file_as_a_delivery(spark, tmp_path):
    folder = tmp_path / "in" / RATES.deliveries.name
    folder.mkdir(parents=True)
    (folder / "january.csv").write_text(
        "date,currency,rate_to_eur\n2026-01-01,USD,0.9\n"
    )
    (folder / "not_utf8.csv").write_bytes(
        b"date,currency,rate_to_eur\n2026-01-01,\xff,1\n"
    )

    result = ingest(spark, str(tmp_path / "in"), str(tmp_path / "landing"), [RATES])

    assert values(result.tables.read(RATES.raw)) == [(at("2026-01-01"), "USD", 0.9)]
    assert values(result.deliveries, "accepted") == [(False,), (True,)]


def test_bulk_csv_maps_columns_by_name_and_quarantines_raw_invalid_rows(
    spark, tmp_path
):
    rows = [
        b_row("good", "2026-01-01 09:00", tz="JST", utm_campaign='a, "b" \\'),
        b_row("bad", "2026-01-01 09:00", price="free", ctry="NA"),
    ]
    path = tmp_path / "bulk.csv"
    landing = TableStore(spark, str(tmp_path / "landing"))
    path.write_text(
        csv_body(rows, ["extra", *reversed(FEED_B.raw.columns)]), newline=""
    )

    quarantine_df = land_bulk_files(landing, str(path), FEED_B)

    valid_rows = values(landing.read(FEED_B.raw), "id", "ts", "utm_campaign")
    assert valid_rows == [("good", at("2026-01-01"), 'a, "b" \\')]
    invalid_rows = values(
        quarantine_df, "sent.id", "sent.price", "sent.ctry", "faults.reason"
    )
    assert invalid_rows == [("bad", "free", "NA", ["bad_number"])]

    path.write_text(csv_body(rows, FEED_B.raw.columns[1:]), newline="")
    with pytest.raises(MissingColumnsError, match="lacks id"):
        land_bulk_files(landing, str(path), FEED_B)


def test_bulk_csv_supports_multiline_quoted_fields(spark, tmp_path):
    path = tmp_path / "bulk.csv"
    landing = TableStore(spark, str(tmp_path / "landing"))
    row = b_row("e", "2026-01-01 09:00", utm_campaign="two\nlines")
    path.write_text(csv_body([row]), newline="")
    land_bulk_files(landing, str(path), FEED_B)
    assert values(landing.read(FEED_B.raw), "id", "utm_campaign") == [
        ("e", "two\nlines")
    ]


def test_bulk_json_load_is_atomic(spark, tmp_path):
    path = tmp_path / "bulk.json"
    landing = TableStore(spark, str(tmp_path / "landing"))
    body = json_body([a_row(event_id, "2026-01-01") for event_id in "abc"])

    def ingest_json(text):
        path.write_text(text)
        land_bulk_files(landing, str(path), FEED_A)
        return values(landing.read(FEED_A.raw), "event_id", "amount")

    expected = [("a", 10.0), ("b", 10.0), ("c", 10.0)]
    assert (
        ingest_json(body)
        == ingest_json(json.dumps(json.loads(body), indent=2))
        == expected
    )
    folders = landing.folders(FEED_A.raw)
    with pytest.raises(MissingColumnsError, match="lacks city$"):
        ingest_json(body.replace('"city"', '"town"'))
    with pytest.raises(MissingColumnsError, match="lacks event_id"):
        ingest_json('{"error": "try again"}')
    with pytest.raises(MalformedFileError):
        ingest_json(body[:-9])
    assert TableStore(spark, landing.location).folders(FEED_A.raw) == folders


def to_json_value(column, text):
    number_pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    is_number = (
        column.endswith("amount") and text and re.fullmatch(number_pattern, text)
    )
    return float(text) if is_number else text


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_decoded_json_events_match_export_rows(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    events = collect_dicts(ingestion.csv_to_json_events(spark, data_dir))
    decoded = [json.loads(event["event_json"]) for event in events]
    expected = [
        {column: to_json_value(column, text) for column, text in row.items()}
        for row in run_sql(data_dir, "FROM feed_a_export")
    ]

    assert_same_rows(
        [{"row": repr(r)} for r in decoded], [{"row": repr(r)} for r in expected]
    )
    for event, fields in zip(events, decoded):
        assert (
            "\n" not in event["event_json"] and event["event_id"] == fields["event_id"]
        )
        for column in ("amount", "tax_amount"):
            value = fields[column]
            expected_pair = (value, None) if isinstance(value, float) else (None, value)
            assert (event[column], event[f"{column}_text"]) == expected_pair


def test_json_round_trip_matches_direct_load(spark, tmp_path, sample_dir):
    export_df = TableStore(spark, sample_dir).read(schemas.FEED_A_EXPORT)
    json_dir = str(tmp_path / "events")
    direct_store, json_store = (
        TableStore(spark, str(tmp_path / name)) for name in ("direct", "via")
    )

    rows_written = write_json_events(export_to_json(export_df), json_dir)
    quarantine_df = land_bulk_files(json_store, json_dir, FEED_A)
    land_valid_rows(direct_store, export_df, FEED_A)

    assert rows_written == sum(
        path.read_bytes().count(b"\n") for path in Path(json_dir).glob("part-*")
    )
    assert rows_written == json_store.read(FEED_A.raw).count() + quarantine_df.count()
    assert_same_rows(
        collect_dicts(json_store.read(FEED_A.raw)),
        collect_dicts(direct_store.read(FEED_A.raw)),
    )
