"""Test that skew-aware operators return exact results and spread hot keys across partitions."""

import random
from collections import Counter
from operator import methodcaller
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lag,
    lead,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from subtally.operators import skew
from subtally.operators.graphs import connected_components, trace_origins
from subtally.operators.joins import join_salted, look_up
from subtally.operators.profiling import KeyCheck, find_duplicate_keys
from subtally.operators.quantiles import exact_quantiles
from subtally.operators.sequences import Sequences
from subtally.schemas import LONG, DOUBLE, STRING, Table
from tests.support import assert_same_rows, create_df, collect_dicts, values

pytestmark = pytest.mark.usefixtures("small_keys_are_hot")


@pytest.fixture
def rows(spark):
    """Return 900 skewed rows: 300 with one hot key, 150 with a null key, 450 in small groups."""
    rng = random.Random(5)
    keys = ["hot"] * 300 + [None] * 150 + [f"k{rng.randrange(120)}" for _ in range(450)]
    rng.shuffle(keys)
    records = [
        {"key": key, "n": n, "x": rng.choice([None, 2.5, 2.5, rng.uniform(-9, 9)])}
        for n, key in enumerate(keys)
    ]
    return create_df(spark, Table.of("rows", key=STRING, n=LONG, x=DOUBLE), records)


def largest_share(df, partition_expr, of="key = 'hot'"):
    partition_sizes = Counter(
        values(df.withColumn("part", partition_expr).where(of), "part")
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("join", [join_salted, look_up])
def test_salted_joins_preserve_duplicates_and_distribute_hot_keys(
    rows, join, how, nothing_is_broadcast
):
    keys_df = rows.select("key")
    lookup_df = rows.where("n > 400").groupBy("key").agg(F.max("n").alias("last"))
    joined_df = join(keys_df, lookup_df, ["key"], how)

    assert values(joined_df) == values(keys_df.join(lookup_df, "key", how))
    assert (
        largest_share(join(rows, lookup_df, ["key"], how), spark_partition_id()) < 0.5
    )


def test_salted_join_distributes_hot_null_key(rows, nothing_is_broadcast):
    joined_df = join_salted(rows, rows.groupBy("key").count(), ["key"])
    assert largest_share(joined_df, spark_partition_id(), of="key is null") < 0.6


@pytest.mark.parametrize("size", [2_000, 8_000])
def test_keys_per_task_stay_bounded_as_input_grows(spark, monkeypatch, size):
    monkeypatch.setattr(skew, "COUNTED_ROWS_PER_TASK", 100, raising=False)
    key = when(col("id") < size, col("id") % (size // 2)).otherwise(-1).cast("string")
    duplicates_df = find_duplicate_keys(
        spark.range(size + 500).select(key.alias("key")), [KeyCheck("key")]
    )

    key_counts = values(duplicates_df, "key_value", "occurrences", spark_partition_id())
    expected = [("-1", 500), *[(str(n), 2) for n in range(size // 2)]]
    assert [row[:2] for row in key_counts] == sorted(expected)
    assert max(Counter(partition_id for *_, partition_id in key_counts).values()) <= 100


def test_graph_algorithms_delete_intermediate_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    chain_df = spark.range(6).select("id", col("id") + 1)
    results = [connected_components(chain_df.toDF("one", "other"))]
    results.append(trace_origins(chain_df.toDF("node", "parent")))
    assert len(set(checkpoint_dir.iterdir()) - existing_checkpoints) == 2
    assert [result.count() for result in results] == [7, 6]


@pytest.mark.parametrize("max_hot_keys", [1, 1_000])
def test_sequences_match_standard_window_functions(rows, monkeypatch, max_hot_keys):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", max_hot_keys)
    sequences = Sequences.of(rows, ["key"], ["n"])
    assert largest_share(sequences.hot, col("slice")) < 0.5

    window = Window.partitionBy("key").orderBy("n")
    row_struct = struct("n", "x")
    # The second predicate leaves the middle slices of the hot key empty.
    for predicate in ("true", "n < 100 or n > 850"):
        expected_df = rows.where(predicate).select(
            "n",
            lag(row_struct).over(window).alias("previous"),
            lead(row_struct).over(window).alias("next"),
            row_number().over(window).alias("position"),
            count("*").over(Window.partitionBy("key")).alias("length"),
        )
        actual_df = (
            sequences.transform(methodcaller("where", predicate))
            .with_places(["x"])
            .rows()
        )
        assert_same_rows(
            collect_dicts(actual_df.select(expected_df.columns)),
            collect_dicts(expected_df),
        )


def test_exact_quantiles_match_numpy(rows):
    probabilities = {
        "lowest": 0.0,
        "p10": 0.1,
        "median": 0.5,
        "p75": 0.75,
        "highest": 1.0,
    }
    groups = {}
    for key, x in values(rows.dropna(subset="x"), "key", "x"):
        groups.setdefault(key, []).append(x)
    expected = [
        {"key": key}
        | {name: float(np.quantile(xs, p)) for name, p in probabilities.items()}
        for key, xs in groups.items()
    ]
    assert_same_rows(
        collect_dicts(exact_quantiles(rows, ["key"], "x", probabilities)), expected
    )


def test_connected_components_match_naive_union_find(spark):
    rng = random.Random(6)
    edges = [(f"chain{n:03}", f"chain{n + 1:03}") for n in range(150)]
    edges += [("hub", f"spoke{n}") for n in range(100)] + [("alone", "alone")]
    edges += [(f"r{rng.randrange(200)}", f"r{rng.randrange(200)}") for _ in range(110)]
    expected = []
    for edge in edges:
        overlapping = [
            component for component in expected if not component.isdisjoint(edge)
        ]
        expected = [component for component in expected if component.isdisjoint(edge)]
        expected.append(set(edge).union(*overlapping))

    table = Table.of("edges", one=STRING, other=STRING)
    result_df = connected_components(
        create_df(spark, table, [dict(zip(table.columns, e)) for e in edges])
    )
    components_df = result_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert [nodes for (nodes,) in values(components_df, "nodes")] == sorted(
        map(sorted, expected)
    )


def test_trace_origins_matches_naive_parent_traversal(spark):
    parents = {f"chain{n + 1}": f"chain{n}" for n in range(64)}
    parents |= {f"fan{n}": "chain40" for n in range(50)}
    parents |= {f"ring{n}": f"ring{(n + 1) % 8}" for n in range(8)}
    parents |= {"self": "self", "into_ring": "ring3", "into_self": "self"}
    expected = []
    for node in parents:
        current, hops = node, 0
        while current in parents and hops <= len(parents):
            current, hops = parents[current], hops + 1
        if current not in parents:
            expected.append((node, current, hops))

    edges = [{"node": node, "parent": parent} for node, parent in parents.items()]
    origins_df = trace_origins(
        create_df(spark, Table.of("links", node=STRING, parent=STRING), edges)
    )
    assert values(origins_df) == sorted(expected)
