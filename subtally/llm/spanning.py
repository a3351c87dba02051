"""Find connected components within candidate groups without materializing all pairs.

Each task compares the members of one *block*, skips pairs that are already connected, and emits
fewer edges than the block has members. A group too large for one block is split into several, with
a few *pivots* replicated to all of them. Members connected to a majority of the pivots are
connected across all blocks, so a large cluster of near-duplicates takes linear work. Only the
remaining *unresolved* members (``settled`` is false) are compared with the other blocks.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from subtally.llm.tasks import Chunk, map_groups
from subtally.operators.joins import look_up
from subtally.operators.reshaping import union_by_name
from subtally.storage.scratch import materialize, release

# BLOCK_BYTES bounds a block's memory use; MAX_BLOCK_MEMBERS bounds its number of comparisons.
BLOCK_BYTES = 512 * 1024
MAX_BLOCK_MEMBERS = 200
NUM_PIVOTS = 5


class Matcher(Protocol):
    """Decides which members of a block are linked. Members are identified by their index."""

    def likely(self, member: int, candidates: np.ndarray) -> np.ndarray:
        """Prefilter ``candidates`` to those that may match ``member``."""

    def linked(self, member: int, other: int) -> bool:
        """Return whether two members match under the full comparison."""


MatcherFactory = Callable[[list[dict]], Matcher]


def _merge_linked_labels(
    matcher: Matcher, labels: np.ndarray, member: int, start: int
) -> None:
    """Merge the member's component label with those of its matches from index ``start`` onward."""
    candidates = start + np.flatnonzero(labels[start:] != labels[member])
    for other in matcher.likely(member, candidates) if len(candidates) else ():
        if labels[other] != labels[member] and matcher.linked(member, other):
            low, high = sorted((labels[member], labels[other]))
            labels[labels == high] = low


def _cluster_block(new_matcher: MatcherFactory, rows: Chunk) -> Iterator[tuple]:
    groups, blocks, block_counts, is_pivot, nodes, sizes, items = zip(*rows)
    matcher = new_matcher(items)
    labels = np.array(nodes)
    for member in range(len(rows) - 1):
        _merge_linked_labels(matcher, labels, member, member + 1)

    pivot_labels = labels[np.array(is_pivot)]
    for node, root, size, item in zip(nodes, labels.tolist(), sizes, items):
        if block_counts[0] > 1:
            is_resolved = 2 * np.count_nonzero(pivot_labels == root) > len(pivot_labels)
            yield node, root, (
                groups[0],
                blocks[0],
                block_counts[0],
                bool(is_resolved),
                size,
                item,
            )
        elif node != root:
            yield node, root, None


def _cluster_tile(new_matcher: MatcherFactory, rows: Chunk) -> Iterator[tuple]:
    *_, is_probe, roots, items = zip(*sorted(rows, key=lambda row: not row[3]))
    matcher = new_matcher(items)
    labels = np.array(roots)
    num_probes = sum(is_probe)
    for member in range(num_probes):
        _merge_linked_labels(matcher, labels, member, num_probes)
    return iter({(old, new) for old, new in zip(roots, labels.tolist()) if old != new})


def _required_block_count() -> Column:
    """Return an aggregate expression for the number of ``BLOCK_BYTES`` blocks the members need."""
    return least(ceil(F.sum("size") / BLOCK_BYTES), F.count("*"))


def _index_range(count: str) -> Column:
    return sequence(lit(0).cast("long"), col(count) - 1)


def _assign_blocks(members: DataFrame) -> DataFrame:
    pivot_keys = [
        min_by("key", xxhash64(lit(seed), "key")) for seed in range(NUM_PIVOTS)
    ]
    num_blocks = greatest(
        _required_block_count(), ceil(F.count("*") / MAX_BLOCK_MEMBERS)
    )
    group_stats = members.groupBy("group").agg(
        num_blocks.alias("blocks"), array(*pivot_keys).alias("pivots")
    )
    large_groups = materialize(group_stats.where("blocks > 1"), "large-groups")
    joined = look_up(members, large_groups, ["group"]).fillna({"blocks": 1})
    is_pivot = coalesce(array_contains("pivots", col("key")), lit(False))
    hashed_block = array(pmod(xxhash64("key"), "blocks"))
    block = explode(when(is_pivot, _index_range("blocks")).otherwise(hashed_block))
    return joined.select(
        "group",
        block.alias("block"),
        "blocks",
        is_pivot.alias("is_pivot"),
        "node",
        "size",
        "item",
    )


def _assign_tiles(members: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Pair each batch of a group's unresolved members (probes) with every block of the group."""
    batch_counts = materialize(
        unresolved.groupBy("group").agg(_required_block_count().alias("batches")),
        "strays",
    )
    members = look_up(members, batch_counts, ["group"], "inner")
    probes = members.where("not settled").withColumns(
        {"batch": pmod(xxhash64("node", "item"), "batches"), "is_stray": lit(True)}
    )
    probes = probes.withColumn("block", explode(_index_range("blocks")))
    block_members = members.withColumn("batch", explode(_index_range("batches")))
    tiles = union_by_name([probes, block_members.withColumn("is_stray", lit(False))])
    return tiles.select("group", "block", "batch", "is_stray", "leader", "item")


def build_spanning_edges(members: DataFrame, new_matcher: MatcherFactory) -> DataFrame:
    """Return edges ``(one, other)`` with the same connected components as all within-group links.

    ``members`` must have the long columns ``group``, ``key`` (unique within its group) and
    ``node``, an ``item`` struct for the matcher, and the item's ``size`` in bytes.
    """
    members = materialize(members, "members")
    item_type = members.schema["item"].dataType.simpleString()
    member_type = f"struct<group:long, block:long, blocks:long, settled:boolean, size:long, item:{item_type}>"
    clustered = map_groups(
        _assign_blocks(members),
        ["group", "block"],
        partial(_cluster_block, new_matcher),
        f"node long, leader long, member {member_type}",
    )
    clustered = materialize(clustered, "blocks")
    release(members)

    block_edges = (
        clustered.where("node != leader").select("node", "leader").toDF("one", "other")
    )
    large_group_members = clustered.where("member is not null").select(
        "node", "leader", "member.*"
    )
    unresolved = large_group_members.where("not settled")
    if unresolved.isEmpty():
        return block_edges
    cross_block_edges = map_groups(
        _assign_tiles(large_group_members, unresolved),
        ["group", "block", "batch"],
        partial(_cluster_tile, new_matcher),
        "one long, other long",
    )
    return union_by_name([block_edges, cross_block_edges])
