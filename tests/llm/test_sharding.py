"""Tests for shard balance, rebalancing stability and slot assignment in the weighted hash tree."""

import re
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from subtally.llm import queries
from subtally.llm.sharding import (
    Shard,
    ShardTree,
    assign_shards,
    plan_shard_moves,
    write_shards,
)
from tests.llm.corpus import (
    sort_by_id,
    doc,
    create_documents_df,
    generate_text,
    run_sql,
)
from tests.support import collect_dicts, values

TREE = ShardTree.regular(regions=2, racks_each=2, shards_each=2)
NUM_ROWS = 36_000


@pytest.fixture
def ids(spark):
    return spark.range(NUM_ROWS).toDF("doc_id")


def reweight_tree(weights):
    return ShardTree(
        replace(shard, weight=weights.get(shard.number, 1.0)) for shard in TREE.shards
    )


def count_shard_moves(ids, new_tree):
    return Counter(
        values(plan_shard_moves(ids, TREE, new_tree), "from_shard", "to_shard")
    )


def test_shard_sizes_are_proportional_to_weights(ids):
    tree = reweight_tree({0: 3.0, 5: 0.0})
    sizes = dict(ids.groupBy(tree.shard_of(ids.doc_id)).count().collect())
    expected = {
        shard.number: NUM_ROWS * shard.weight / 9
        for shard in tree.shards
        if shard.weight
    }
    assert sizes == pytest.approx(expected, rel=0.06)


@pytest.mark.parametrize("place", [("region-1", "rack-0"), ("new-region", "rack-0")])
def test_adding_shard_moves_only_its_share_of_rows(ids, place):
    expected = {(shard, 8): NUM_ROWS / 9 / 8 for shard in range(8)}
    assert count_shard_moves(ids, TREE.grown(*place)) == pytest.approx(
        expected, rel=0.2
    )


def test_reweighting_moves_rows_only_within_affected_subtree(ids):
    assert set(count_shard_moves(ids, reweight_tree({0: 1.5, 1: 0.5}))) == {(1, 0)}
    assert set().union(*count_shard_moves(ids, reweight_tree({4: 1.5, 7: 0.5}))) == {
        4,
        5,
        6,
        7,
    }
    assert all(
        target < 4 for _, target in count_shard_moves(ids, reweight_tree({0: 2.0}))
    )


@pytest.mark.parametrize("weights", [[], [0.0], [1.0, -1.0], [float("nan")]])
def test_shard_tree_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        ShardTree(
            Shard(number, "region", "rack", weight)
            for number, weight in enumerate(weights)
        )


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for _, slot, shard in sort_by_id(
        (row["doc_id"], row["slot"], row["shard"]) for row in rows
    ):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_slots_are_contiguous_with_skewed_ids(spark, tmp_path):
    rows = [doc(n, "text") for n in range(100)] + [doc(None, None), doc(7, "")] * 100
    docs_df = create_documents_df(
        spark, [*rows, doc(-1, generate_text(100_000, 0))]
    ).withColumnRenamed("key", "slot")

    sharded_df = assign_shards(docs_df, TREE)
    assert (
        sharded_df.columns == [*docs_df.columns, "shard"] and sharded_df.count() == 301
    )
    assert_contiguous_slots(collect_dicts(sharded_df))

    write_shards(docs_df, TREE, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert values(written_df, "doc_id", "shard") == values(
        sharded_df, "doc_id", "shard"
    )
    assert assign_shards(create_documents_df(spark, []), TREE).isEmpty()


def test_query_returns_metadata_for_all_documents_without_python_udfs(
    spark, sample_dir, capsys
):
    result_df = queries.document_shards(spark, sample_dir)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)

    texts = {
        row["doc_id"]: row["text"].encode()
        for row in run_sql(sample_dir, "FROM documents")
    }
    rows = collect_dicts(result_df)
    actual = {row["doc_id"]: (row["size"], row["text_crc32"]) for row in rows}
    assert actual == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert all(row["grown_shard"] in (row["shard"], 8) for row in rows)
    assert_contiguous_slots(rows)
