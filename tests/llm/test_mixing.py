"""Tests that Pfair interleaving keeps every source within one block of its target share."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from subtally.llm import timetable
from subtally.llm.mixing import (
    schedule_earliest_deadline_first,
    balance_quotas,
    mix_sources,
    schedule_sources,
    to_integer_weights,
)
from subtally.llm.timetable import StreamGroup, BlockSchedule
from tests.llm.corpus import doc, create_documents_df, generate_text
from tests.support import collect_dicts


def assert_fair(sequence, weights):
    block_counts = Counter()
    total_weight = sum(weights.values())
    for elapsed_slots, source in enumerate(sequence, start=1):
        block_counts[source] += 1
        for name, weight in weights.items():
            assert (
                abs(block_counts[name] - Fraction(weight * elapsed_slots, total_weight))
                < 1
            )


@pytest.mark.parametrize("seed", range(20))
def test_streams_stay_within_one_block_of_target(seed):
    rng = random.Random(seed)
    weights = [rng.choice([0, 1, 1, 2, 7, 60]) for _ in range(12)] + [1]
    pattern = [stream for stream, _ in schedule_earliest_deadline_first(weights)]
    assert_fair(pattern * 2, dict(enumerate(weights)))


def test_converts_weights_to_integers():
    assert to_integer_weights([0.5, 0.3, 0.2, 0]) == [5, 3, 2, 0]
    assert to_integer_weights([1, 1e-9]) == [10**9, 1]
    assert to_integer_weights([0, 0]) == [0, 0]


def test_balance_quotas_caps_only_largest_sources():
    assert balance_quotas([70, 20, 9, 1, 0], 0.8) == [50, 20, 9, 1, 0]


def generate_corpus(sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        doc(n, generate_text(1 + n % 9, n), source=name)
        for n, name in enumerate(sources)
    ]


def get_slot_sources(schedule):
    assignments = sorted(
        {(row["slot"], row["source"]) for row in schedule if row["selected"]}
    )
    assert [slot for slot, _ in assignments] == list(range(len(assignments)))
    return [source for _, source in assignments]


def test_respects_explicit_weights_until_source_is_exhausted(spark):
    weights = {"web": 5, "books": 3, None: 2}
    rows = generate_corpus({"web": 300, "books": 63, None: 90, "spam": 10})
    docs_df = create_documents_df(spark, rows)
    schedule = collect_dicts(
        schedule_sources(docs_df, weights | {"spam": 0, "absent": 4}, block_size=3)
    )

    assert sorted(row["doc_id"] for row in schedule) == list(range(len(rows)))
    assert_fair(get_slot_sources(schedule), weights)
    assert sum(row["selected"] for row in schedule if row["source"] == "books") == 63
    for row in schedule:
        if row["source"] == "spam":
            assert row["slot"] is None and not row["selected"]
        else:
            assert row["release"] <= row["slot"] < row["deadline"]


def test_blocks_can_be_measured_in_characters(spark):
    rows = generate_corpus({"a": 150, "b": 150})
    schedule = schedule_sources(
        create_documents_df(spark, rows), {"a": 2, "b": 1}, 1, 200, col("n_chars")
    )
    schedule = collect_dicts(schedule)
    cumulative_chars = Counter()
    for row in sorted(schedule, key=lambda row: row["offset"]):
        assert row["block"] == cumulative_chars[row["source"]] // 200
        cumulative_chars[row["source"]] += rows[row["doc_id"]]["n_chars"]
    assert_fair(get_slot_sources(schedule), {"a": 2, "b": 1})


@pytest.mark.usefixtures("small_keys_are_hot", "nothing_is_broadcast")
def test_mix_sources_returns_selected_rows_in_schedule_order(spark):
    rows = generate_corpus({"hot": 100, "other": 40, "tiny": 1, None: 2})
    rows += [doc(None, None, source="hot")] * 100 + [
        doc(0, generate_text(100_000, 0), source="rare")
    ]
    docs_df = create_documents_df(spark, rows)

    schedule = [
        row for row in collect_dicts(schedule_sources(docs_df)) if row["selected"]
    ]
    schedule.sort(key=lambda row: (row["slot"], row["offset"]))
    mixed_df = mix_sources(docs_df.repartition(3))

    assert mixed_df.columns == docs_df.columns
    assert [row["doc_id"] for row in collect_dicts(mixed_df)] == [
        row["doc_id"] for row in schedule
    ]
    sizes = Counter(row["source"] for row in schedule)
    assert sizes == {"hot": 152, "other": 40, None: 2, "tiny": 1, "rare": 1}


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(create_documents_df(spark, [])).isEmpty()


def test_long_tail_sources_are_not_downsampled(spark):
    tail_sizes = {f"site-{n}": 1 for n in range(2_498)} | {None: 1, "": 1}
    docs_df = create_documents_df(spark, generate_corpus({"hot": 1_250} | tail_sizes))
    schedule = collect_dicts(schedule_sources(docs_df, block_size=1))

    assert Counter(get_slot_sources(schedule)) == {"hot": 500} | tail_sizes
    assert {row["weight"] for row in schedule if row["source"] != "hot"} == {1 / 3_000}


def test_large_schedule_meets_all_quotas_without_gaps(spark):
    quotas = {"hot": 124_961, "middle": 34_994, "small": 41, "tiny": 4}
    source_expr = "case when id < 4 then 'tiny' when id < 45 then 'small' when id < 35039 then 'middle'"
    columns = "id doc_id", "'' text", f"{source_expr} else 'hot' end source"
    docs_df = spark.range(200_000).selectExpr(*columns)
    schedule = schedule_sources(docs_df, block_size=1).toArrow().to_pylist()

    slot_sources = get_slot_sources(schedule)
    assert Counter(slot_sources) == quotas
    assert_fair(slot_sources, quotas)
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in schedule)


@pytest.mark.parametrize(
    ("sizes", "kept"),
    [({"a": 40}, 40), ({"a": 40, "b": 40, "c": 40}, 40), ({"a": 48, "b": 44}, 44)],
)
def test_downsampling_stops_once_sources_are_balanced(spark, sizes, kept):
    mixed_rows = collect_dicts(
        mix_sources(create_documents_df(spark, generate_corpus(sizes)))
    )
    assert Counter(row["source"] for row in mixed_rows) == dict.fromkeys(sizes, kept)


def simulate_single_queue(stream_groups):
    streams = [
        (group.part, group.blocks)
        for group in stream_groups
        for _ in range(group.streams)
    ]
    period = sum(weight for weight, _ in streams)
    assignments = {}
    for _, stream, block, slot in sorted(
        (-(-(block + 1) * period // weight), stream, block, block * period // weight)
        for stream, (weight, num_blocks) in enumerate(streams)
        for block in range(num_blocks if weight else 0)
    ):
        while slot in assignments:
            slot += 1
        assignments[slot] = stream, block
    return sorted((slot, *assignment) for slot, assignment in assignments.items())


@pytest.mark.parametrize("seed", range(4))
def test_range_partitioned_schedule_matches_single_queue(spark, monkeypatch, seed):
    monkeypatch.setattr(timetable, "RANGE_BLOCKS", 17)
    rng = random.Random(seed)
    stream_groups = [
        StreamGroup(
            weight,
            rng.randrange(1, 30) if seed % 2 else weight,
            rng.choice([1, 1, 2, 5]),
        )
        for weight in (0, 1, 2, 3, 7, 11, 60)
    ]
    slots_df = (
        BlockSchedule(stream_groups).slots(spark).select("slot", "stream", "block")
    )
    assert sorted(map(tuple, slots_df.collect())) == simulate_single_queue(
        stream_groups
    )


def test_supports_explicit_weights_with_long_period(spark):
    weights = {"a": 1 / 3, "b": 2**-0.5, "c": 1e-9}
    docs_df = create_documents_df(spark, generate_corpus({"a": 40, "b": 40, "c": 5}))
    schedule = collect_dicts(schedule_sources(docs_df, weights, block_size=1))

    slot_sources = get_slot_sources(schedule)
    assert_fair(
        slot_sources, {name: Fraction(str(weight)) for name, weight in weights.items()}
    )
    assert slot_sources.count("b") == 40
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in schedule)
