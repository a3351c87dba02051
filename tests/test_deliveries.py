"""Tests for parsing and validating deliveries. The malformed payloads are synthetic."""

import csv
import json
import random

from pyspark.sql.functions import inline

from subtally.schemas import FEED_A_PAYLOADS, RAW_RATES
from subtally.sources.deliveries import validate_deliveries, extract_raw_records
from subtally.sources.monitoring import detect_schema_drift
from subtally.sources.records import FEED_A, FEED_B, RATES
from tests.support import (
    a_row,
    at,
    b_row,
    csv_body,
    delivery_row,
    create_df,
    json_body,
    collect_dicts,
    values,
)

HEADER = "date,currency,rate_to_eur\n"


def deliveries(spark, bodies):
    return create_df(
        spark,
        FEED_A_PAYLOADS,
        [delivery_row(*id_and_body) for id_and_body in enumerate(bodies)],
    )


def get_validation_errors(spark, source, bodies):
    validated_df = validate_deliveries(deliveries(spark, bodies), source)
    return dict(
        zip(
            bodies, (error for _, error in values(validated_df, "delivery_id", "error"))
        )
    )


def get_accepted_records(spark, source, body):
    return collect_dicts(
        validate_deliveries(deliveries(spark, [body]), source).select(inline("records"))
    )


def test_json_body_must_be_single_object_with_list_of_event_objects(spark):
    valid_body = json_body([a_row("e1", "2026-01-01")])
    malformed_bodies = [
        valid_body[:-1],
        valid_body + valid_body,
        valid_body + " trailing",
        valid_body + "}",
        valid_body + ',"count":1',
        'null,"body":' + valid_body,
        'null},"members":{"body":' + valid_body,
        valid_body.replace('"', "'"),
        f"[{valid_body}]",
        valid_body.replace("[{", "[null, {"),
        valid_body.replace("[{", "[3, {"),
        valid_body.replace("}]", "}, []]"),
        '{"events": {}}',
        '{"events": ""}',
        '{"events": null}',
        '{"Events": []}',
        "null",
        "",
    ]
    expected = dict.fromkeys(
        malformed_bodies, "not a JSON object with a list of event objects"
    )
    expected |= {
        valid_body: None,
        f" \n{valid_body}\n": None,
        '{"events": []}': None,
        None: "no body",
    }
    assert get_validation_errors(spark, FEED_A, list(expected)) == expected


def test_fuzzed_json_validation_matches_strict_parser(spark):
    rng = random.Random(0)
    valid_body = '{"events": [{"a": "x", "b": [1.5, null]}, {}], "count": 2}'
    fragments = [
        *"{}[]\",:\\ \n'01-.eE/",
        "",
        "null",
        "NaN",
        ',"count":1',
        'null,"body":',
        valid_body,
    ]

    def generate_mutated_body():
        body = valid_body
        for _ in range(rng.randrange(1, 3)):
            position = rng.choice(
                [0, len(body), *[rng.randrange(len(body)) for _ in range(2)]]
            )
            body = (
                body[:position]
                + rng.choice(fragments)
                + body[position + rng.randrange(2) :]
            )
        return body

    def parse_events_strict(body):
        try:
            events = json.loads(body, parse_constant=int)["events"]
        except (ValueError, KeyError, TypeError):
            return None
        is_list_of_objects = type(events) is list and all(
            type(event) is dict for event in events
        )
        return events if is_list_of_objects else None

    bodies = sorted({generate_mutated_body() for _ in range(4_000)})
    expected = [parse_events_strict(body) for body in bodies]
    errors_by_body = get_validation_errors(spark, FEED_A, bodies)
    malformed_bodies = {
        body for body, error in errors_by_body.items() if "JSON" in str(error)
    }
    assert malformed_bodies == {
        body for body, events in zip(bodies, expected) if events is None
    }
    ids_with_drift = set(
        values(detect_schema_drift(deliveries(spark, bodies), FEED_A), "delivery_id")
    )
    assert ids_with_drift == {
        (delivery_id,) for delivery_id, events in enumerate(expected) if events
    }


def test_json_field_must_be_present_in_at_least_one_event(spark):
    body = json_body([a_row("e1", "2026-01-01"), a_row("e2", "2026-01-01")])
    expected = {
        body.replace('"city"', '"City"', 1): None,
        body.replace('"city"', '"City"'): "missing columns: city",
        body.replace('"city": ""', '"city": null'): None,
    }
    assert get_validation_errors(spark, FEED_A, list(expected)) == expected


def test_json_events_may_have_different_schemas(spark):
    first, second = json.loads(json_body([a_row("e1", None), a_row("e2", None)]))[
        "events"
    ]
    second = {"unknown": {"nested": [1]}} | dict(reversed(second.items()))
    second |= {"postal_code": 501, "amount": 1e-7, "tax_amount": 12345678901234567890}
    del second["currency"]

    rows = get_accepted_records(
        spark, FEED_A, json.dumps({"events": [first, second]}, indent=2)
    )

    columns = ("event_id", "postal_code", "currency", "amount", "tax_amount")
    assert [[row[name] for name in columns] for row in rows] == [
        ["e1", None, "EUR", 10.0, None],
        ["e2", "501", None, 1e-7, 12345678901234567890.0],
    ]


def test_duplicate_field_name_uses_first_value(spark):
    body = json_body([a_row("e", None)]).replace("}]", ', "currency": "GBP"}]')
    assert get_accepted_records(spark, FEED_A, body)[0]["currency"] == "EUR"
    assert (
        get_accepted_records(spark, RATES, f"currency,{HEADER}EUR,,GBP,\n")[0][
            "currency"
        ]
        == "EUR"
    )


def test_invalid_field_rejects_delivery_and_is_named_in_error(spark):
    def build_json_body(**overrides):
        return json_body(
            [a_row("e1", "2026-01-01"), a_row("e2", "2026-01-01", **overrides)]
        )

    def build_csv_body(**overrides):
        return csv_body(
            [b_row("e1", "2026-01-01"), b_row("e2", "2026-01-01", **overrides)]
        )

    expected_json_errors = {
        build_json_body(amount=True): "bad_number in amount of record 2",
        build_json_body(
            event_timestamp=20260101
        ): "bad_time in event_timestamp of record 2",
    }
    expected_csv_errors = {
        build_csv_body(tz="BST"): "bad_zone in tz of record 2",
        build_csv_body(tz="", ts=""): "bad_zone in tz of record 2",
        build_csv_body(ts="2026-01-01T00:00:00Z"): "bad_time in ts of record 2",
        build_csv_body(
            tz="EST", ts="2025-03-09 02:30:00"
        ): "skipped_time in ts of record 2",
        build_csv_body(
            tz="EST", ts="2025-11-02 01:30:00"
        ): "repeated_time in ts of record 2",
        build_csv_body(tax="$1"): "bad_number in tax of record 2",
    }
    assert (
        get_validation_errors(spark, FEED_A, list(expected_json_errors))
        == expected_json_errors
    )
    assert (
        get_validation_errors(spark, FEED_B, list(expected_csv_errors))
        == expected_csv_errors
    )


def test_csv_bodies_must_be_well_formed(spark):
    expected = {
        HEADER: None,
        HEADER.strip(): None,
        '\r\n\n"date","currency","rate_to_eur"\r\n\r\n,,\r\n': None,
        HEADER + '2026-01-01,"USD,1\n': "broken CSV quoting",
        HEADER + '2026-01-01,"US"D,1\n': "broken CSV quoting",
        HEADER + '2026-01-01,US"D,1\n': "broken CSV quoting",
        HEADER + "2026-01-01,USD\n": "a record's field count differs from the header's",
        HEADER
        + "2026-01-01,USD,1,\n": "a record's field count differs from the header's",
        HEADER + " \n": "a record's field count differs from the header's",
        "Date,currency, rate_to_eur\n": "missing columns: date, rate_to_eur",
        "\n": "no CSV header",
    }
    assert get_validation_errors(spark, RATES, list(expected)) == expected


def test_null_tokens_apply_only_to_csv_and_whitespace_is_preserved(spark):
    (json_record,) = get_accepted_records(
        spark, FEED_A, json_body([a_row(" e ", None, country_code="NA")])
    )
    row = b_row(
        " e ", "2025-07-31 19:30", tz="EST", ctry="NA", zip="00501", tax="#N/A N/A"
    )
    (csv_record,) = get_accepted_records(
        spark, FEED_B, csv_body([row], quoting=csv.QUOTE_ALL)
    )

    assert [json_record[name] for name in ("event_id", "country_code", "city")] == [
        " e ",
        "NA",
        None,
    ]
    assert [csv_record[name] for name in ("id", "ctry", "zip", "tax")] == [
        " e ",
        None,
        "00501",
        None,
    ]
    assert csv_record["ts"] == at("2025-07-31 23:30")


def test_csv_round_trip_preserves_arbitrary_text(spark):
    rng = random.Random(3)

    def random_text():
        return "".join(rng.choices('a"",\n\r é\U0001f600\\', k=rng.randrange(6)))

    files = [
        [{name: random_text() for name in RAW_RATES.columns} for _ in range(8)]
        for _ in range(60)
    ]
    bodies = [
        csv_body(rows, rng.sample(RAW_RATES.columns, 3), quoting=rng.choice([0, 1]))
        for rows in files
    ]
    expected = [
        (file_no, record_no, *row.values())
        for file_no, rows in enumerate(files)
        for record_no, row in enumerate(rows, start=1)
    ]
    assert values(extract_raw_records(deliveries(spark, bodies), RATES)) == expected


def test_large_bodies_and_fields_are_not_truncated(spark):
    long_text = 'say "hi",\n' * 200_000
    rows = [{"currency": long_text}] + [{"currency": f"C{n}"} for n in range(100_000)]
    result = get_accepted_records(spark, RATES, csv_body(rows, RAW_RATES.columns))
    assert [row["currency"] for row in result] == [row["currency"] for row in rows]


def test_schema_drift_detection_requires_only_csv_header(spark):
    bodies = ['\n"date","a,b",currency,x,x\n"never closed', "", None, HEADER]
    drift_df = detect_schema_drift(deliveries(spark, bodies), RATES)
    assert values(drift_df, "delivery_id", "column_name", "drift") == [
        (0, "a,b", "extra"),
        (0, "rate_to_eur", "missing"),
        (0, "x", "extra"),
    ]
