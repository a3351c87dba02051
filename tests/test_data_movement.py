"""Tests that rebuilds and merges shuffle only events with multiple versions."""

import random
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

import pytest

from subtally import schemas
from subtally.jobs.cleaned_layer import SORTED_SPLIT_BYTES, store_clean_feed
from subtally.operators import joins
from subtally.operators.cleaning import JSON_FEED, clean_feed
from subtally.plans import layers, updates
from subtally.plans.cross_checks import cross_check_sql
from subtally.session import MAX_PARTITION_BYTES_KEY
from subtally.storage.store import Draft, TableStore
from tests.support import (
    a_row,
    assert_same_rows,
    delivery_row,
    create_df,
    json_body,
    collect_dicts,
    run_sql,
    values,
    write_dataset,
)

pytestmark = pytest.mark.usefixtures("nothing_is_broadcast")

NUM_EVENTS = 4_000
REFERENCE_LENGTH = 1_000
HISTORY_BYTES = NUM_EVENTS * REFERENCE_LENGTH


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory):
    """Write wide historical rows and a small delivery of updates, timestamp ties and a new event."""
    rng = random.Random(3)
    # Fill internal_ref with synthetic random data to defeat shuffle compression.
    history_rows = [
        a_row(
            f"e{n}",
            "2025-01-10",
            internal_ref=rng.randbytes(REFERENCE_LENGTH // 2).hex(),
        )
        for n in range(NUM_EVENTS)
    ]
    incoming_rows = [
        *[a_row(f"e{n}", "2025-01-10", amount=7.0 + n % 7) for n in range(210)],
        *[a_row(f"e{n}", "2025-02-10") for n in range(300, 400)],
        a_row("new", "2025-03-10"),
    ]
    tables = {
        schemas.RAW_A_EVENTS: history_rows,
        schemas.FEED_A_PAYLOADS: [delivery_row(1, json_body(incoming_rows))],
    }
    return write_dataset(tmp_path_factory.mktemp("bulky"), tables)


def get_shuffle_file_sizes(spark):
    sizes = {}
    for local_dir in (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    ):
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


def assert_correct_without_history_shuffle(spark, data_dir, query):
    initial_sizes, observed_sizes = get_shuffle_file_sizes(spark), {}
    with ThreadPoolExecutor() as pool:
        future = pool.submit(lambda: collect_dicts(query(spark, data_dir)))
        # Spark cleans up shuffle files during execution, so poll them while the query runs.
        while not future.done():
            wait([future], timeout=0.1)
            observed_sizes |= get_shuffle_file_sizes(spark)

    assert_same_rows(
        future.result(), run_sql(data_dir, cross_check_sql(query.__name__))
    )
    assert (
        0
        < sum(
            size for file, size in observed_sizes.items() if file not in initial_sizes
        )
        < HISTORY_BYTES / 2
    )


@pytest.mark.parametrize("words", [1, 8, 2**20])
def test_saturated_filter_does_not_change_results(
    spark, tmp_path, awkward_dir, monkeypatch, words
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", words)
    table = schemas.Table.of("keys", key=schemas.STRING)
    keys = [{"key": key} for key in [None, "", *map(str, range(300))] * 2]
    unmatched_df = joins.anti_join_keys(
        create_df(spark, table, keys), create_df(spark, table, keys[::2])
    )
    assert_same_rows(collect_dicts(unmatched_df), keys[1::2])

    raw_df = TableStore(spark, awkward_dir).read(JSON_FEED.raw)
    store = TableStore(spark, str(tmp_path))
    with store.update() as txn:
        store_clean_feed(txn, JSON_FEED, raw_df)
    assert_same_rows(
        collect_dicts(store.read(JSON_FEED.cleaned)),
        collect_dicts(clean_feed(raw_df, JSON_FEED)),
    )


def test_view_reflects_merge_and_rebuild_without_full_shuffle(spark, bulky_dir):
    assert_correct_without_history_shuffle(spark, bulky_dir, updates.live_report_view)


def test_rerun_shuffles_only_redelivered_events(spark, bulky_dir):
    assert_correct_without_history_shuffle(spark, bulky_dir, layers.idempotent_rerun)


def test_split_size_is_reduced_during_sort_and_restored_on_failure(
    spark, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise OSError(
            f"no space left, with splits of {spark.conf.get(MAX_PARTITION_BYTES_KEY)}"
        )

    monkeypatch.setattr(Draft, "write_arranged", fail_write)
    original_split_size = spark.conf.get(MAX_PARTITION_BYTES_KEY)
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(
        OSError, match=f"splits of {SORTED_SPLIT_BYTES}$"
    ), store.update() as txn:
        store_clean_feed(
            txn, JSON_FEED, create_df(spark, JSON_FEED.raw, [a_row("e", None)])
        )
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == original_split_size


def test_restart_shuffles_only_redelivered_events(spark, bulky_dir):
    assert_correct_without_history_shuffle(spark, bulky_dir, layers.restart_after_stop)


def test_reading_upserted_table_does_not_shuffle_unchanged_events(spark, bulky_dir):
    assert_correct_without_history_shuffle(
        spark, bulky_dir, updates.upsert_unified_events
    )
