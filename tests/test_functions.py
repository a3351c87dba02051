"""Tests for the parsing, time zone, calendar and money column expressions."""

from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark.sql.functions import col, lit, struct, unix_date

from subtally.functions import calendar, money, parsing, zones
from tests.support import at, collect_dicts


def evaluate(spark, column_fn, inputs):
    df = spark.createDataFrame(pa.table({"input": list(inputs)}))
    results = collect_dicts(df.select("input", column_fn(col("input")).alias("output")))
    return {row["input"]: row["output"] for row in results}


def test_parse_number_accepts_only_plain_decimals(spark):
    expected = {
        "6.49": 6.49,
        "-1": -1.0,
        "+.5": 0.5,
        "7.": 7.0,
        "1.5E2": 150.0,
        "007": 7.0,
    }
    invalid = [
        "6,49",
        "2f",
        "1d",
        " 1",
        "1\n",
        "NaN",
        "Infinity",
        "0x1",
        ".",
        "1e",
        "١",
        "",
    ]
    expected |= dict.fromkeys(invalid)
    assert evaluate(spark, parsing.parse_number, expected) == expected


def test_parse_instant_accepts_iso_8601_and_defaults_to_utc(spark):
    expected = {
        "2026-01-05": at("2026-01-05"),
        "2026-01-05T10:30": at("2026-01-05 10:30"),
        "2026-01-05 10:30Z": at("2026-01-05 10:30"),
        "2026-01-05 10:30:15.25": at("2026-01-05 10:30:15.250"),
        "2026-01-05T10:30:15.123456789Z": at("2026-01-05 10:30:15.123456"),
        "2026-03-01T00:30:00+02:00": at("2026-02-28 22:30"),
        "2026-03-01T00:30:00-0530": at("2026-03-01 06:00"),
        "2024-02-29T00:00+01": at("2024-02-28 23:00"),
    }
    invalid = [
        "2026-02-29",
        "2026-03-32T08:00:00Z",
        "2026-01-05T24:00:00",
        "2026-01-05T10:30:00+19:00",
        "2026-01-05T10:30:00 Europe/Paris",
        "2026-1-5",
        "0000-01-01",
        " 2026-01-05",
        "2026",
        "now",
    ]
    expected |= dict.fromkeys(invalid)
    assert evaluate(spark, parsing.parse_instant, expected) == expected


def test_parse_flag_accepts_only_case_insensitive_true_or_false(spark):
    expected = {
        "true": True,
        "TRUE": True,
        "False": False,
        "yes": None,
        "0": None,
        "true ": None,
    }
    assert evaluate(spark, parsing.parse_flag, expected) == expected


def test_usable_zone_accepts_only_utc_and_exact_region_names(spark):
    valid = ["UTC", "Europe/Paris", "Etc/GMT+5", "America/Argentina/Buenos_Aires"]
    invalid = [
        "BST",
        "EST",
        "Japan",
        "europe/paris",
        "Mars/Olympus",
        "+02:00",
        "SystemV/EST5",
        "",
    ]
    expected = {name: name for name in valid} | dict.fromkeys(invalid)
    assert evaluate(spark, zones.usable_zone, expected) == expected


def localize_with_stdlib(local_time, zone_name):
    zone = ZoneInfo(zone_name)
    candidates = {
        local_time.replace(tzinfo=zone, fold=fold).astimezone(timezone.utc)
        for fold in (0, 1)
    }
    valid = [
        ts
        for ts in candidates
        if ts.astimezone(zone).replace(tzinfo=None) == local_time
    ]
    if len(valid) == 1:
        return valid[0].replace(tzinfo=None), None
    return None, "repeated_time" if valid else "skipped_time"


def test_localize_matches_stdlib_across_dst_transitions(spark):
    # The DST shift is 30 minutes on Lord Howe Island and two hours at Troll Station.
    zone_names = [
        *zones.ZONE_REGIONS.values(),
        "Australia/Lord_Howe",
        "Antarctica/Troll",
    ]
    local_times = [
        datetime(2024, 1, 7) + timedelta(weeks=week, minutes=15 * quarter_hour)
        for week in range(52)
        for quarter_hour in range(16)
    ]
    cases = pa.Table.from_pylist(
        [{"text": str(t), "zone": z} for z in zone_names for t in local_times]
    )
    text, zone = col("text"), col("zone")
    results = collect_dicts(
        spark.createDataFrame(cases).withColumns(
            {
                "instant": zones.localize(text, zone),
                "fault": zones.get_local_time_error(text, zone),
            }
        )
    )
    assert {row["fault"] for row in results} == {None, "skipped_time", "repeated_time"}
    for row in results:
        expected = localize_with_stdlib(at(row["text"]), row["zone"])
        assert (row["instant"], row["fault"]) == expected, row


def test_calendar_uses_utc_regardless_of_session_time_zone(spark):
    def build_calendar_fields(text):
        timestamp = parsing.parse_instant(text)
        return struct(
            calendar.month_label(timestamp),
            calendar.month_number(timestamp),
            unix_date(calendar.utc_date(calendar.quarter_start(timestamp))),
            calendar.month_start(timestamp)
            == calendar.month_start_from_number(calendar.month_number(timestamp)),
        )

    expected = {
        "1970-03-31T23:59:59.999999": ("1970-03", 2, 0, True),
        "1970-04-01": ("1970-04", 3, 90, True),
        "1969-12-31T23:59:59.5": ("1969-12", -1, -92, True),
        "never": ("undated", None, None, None),
    }
    results = evaluate(spark, build_calendar_fields, expected)
    assert {
        text: tuple(result.values()) for text, result in results.items()
    } == expected


def test_monthly_amount_is_rounded_once_half_away_from_zero(spark):
    expected = {
        "0.06": 0.01,
        "-0.06": -0.01,
        "0.059999999999": 0.0,
        "1200000000000000.18": 100000000000000.02,
        "120000000000000.18": 10000000000000.02,
    }

    def to_monthly_amount(annual_amount):
        return money.Money(
            annual_amount.cast(money.EUR_VALUE_TYPE), lit(0.0)
        ).cents_per_month()

    assert evaluate(spark, to_monthly_amount, expected) == expected
