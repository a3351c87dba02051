"""Tests for bulk loading directories of export files. The malformed files are synthetic."""

import json

import pytest
from pyspark.sql.functions import substring_index

from subtally.errors import RejectedDeliveriesError
from subtally.jobs.bulk import (
    load_csv_exports,
    load_json_documents,
    rejected_files_table,
)
from subtally.sources.records import FEED_A, FEED_B
from subtally.storage.store import TableStore
from tests.support import a_row, b_row, csv_body, json_body, values


def write_files(path, **files):
    path.mkdir()
    for name, text in files.items():
        (path / name).write_text(text, newline="")
    return str(path)


def get_rejection_causes(spark, landing_dir, source):
    rejected_df = TableStore(spark, landing_dir).read(rejected_files_table(source))
    return dict(values(rejected_df, substring_index("file", "/", -1), "cause"))


def test_json_documents_are_accepted_or_rejected_atomically(spark, tmp_path):
    body = json_body([a_row("e", "2026-01-01")])
    landing_dir = str(tmp_path / "landing")
    files = {
        "flat": body,
        "indented": json.dumps(json.loads(body), indent=2),
        "lacking": body.replace('"city"', '"town"'),
        "invalid": body.replace("10.0", '"free"'),
    }
    loaded_df = load_json_documents(
        spark, write_files(tmp_path / "in", **files), landing_dir
    )

    assert values(loaded_df, "event_id") == [("e",), ("e",)]
    expected = {
        "lacking": "missing columns: city",
        "invalid": "bad_number in amount of record 1",
    }
    assert get_rejection_causes(spark, landing_dir, FEED_A) == expected
    with pytest.raises(RejectedDeliveriesError, match="cut: not a JSON object"):
        load_json_documents(
            spark,
            write_files(tmp_path / "bad", cut=body[:-1]),
            landing_dir,
            strict=True,
        )
    assert TableStore(spark, landing_dir).read(FEED_A.raw).count() == 2


def test_csv_exports_round_trip_across_input_splits(
    spark, tmp_path, small_keys_are_hot
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    texts = ['a\r\n\r\n"b"\n,c\r', ' 007 \\"', "\n" * 400, '"\n"']
    rows = [
        b_row("e", "2026-01-01 09:00", utm_campaign=text, row_hash=text)
        for text in texts
    ]
    files = {
        "crlf": csv_body([*rows, b_row("bad", "2026-01-01 09:00", tz="Mars")]),
        "lf": csv_body(rows[:1], FEED_B.raw.columns[::-1], lineterminator="\n"),
        "lacking": csv_body(rows[:1], FEED_B.raw.columns[1:]),
        "open": csv_body(rows[:1]) + '"',
    }
    landing_dir = str(tmp_path / "landing")
    loaded_df = load_csv_exports(
        spark, write_files(tmp_path / "in", **files), landing_dir
    )

    assert values(loaded_df, "utm_campaign", "row_hash") == sorted(
        (t, t) for t in [*texts, texts[0]]
    )
    assert get_rejection_causes(spark, landing_dir, FEED_B) == {
        "lacking": "lacks id",
        "open": "broken CSV quoting",
    }
    TableStore(spark, landing_dir).register_views([])
    assert values(spark.table("feed_b_quarantine"), "sent.id", "sent.tz") == [
        ("bad", "Mars")
    ]
    with pytest.raises(RejectedDeliveriesError, match="1 records"):
        load_csv_exports(spark, str(tmp_path / "in" / "crlf"), landing_dir, strict=True)
    assert TableStore(spark, landing_dir).read(FEED_B.raw).count() == 5
