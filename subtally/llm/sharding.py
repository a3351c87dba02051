"""Assign documents to shards by weighted rendezvous hashing over regions, racks and shards.

At each level of the tree, every child is scored as ``-ln(u) / weight``, where ``u`` is hashed from
the document id and the child's name, and the lowest score is selected. A child is therefore
selected in proportion to its weight (the sum of its shards' weights), and its score is independent
of the other children. Redistributing weight within a rack or region only moves rows inside it.

Weight is also tagged with the *generation* that added it. Each generation of a region is scored
separately, and the lower levels only consider the selected generation. The shards of a new
generation thus receive a proportional share of rows from all existing shards, and no row moves
between older shards.

Placement uses only Spark SQL expressions and requires no shuffle.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    from_json,
    get,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from subtally.llm.documents import doc_id, pack_rows, unpack_rows
from subtally.llm.offsets import with_offsets

LEVELS = ("region", "rack", "number")
LEVEL_TYPE = "array<array<struct<node:int, name:string, weight:double>>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. A weight of zero drains the shard."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    generation: int = 0


class ShardTree:
    """An immutable shard topology. The order of the input shards does not matter."""

    def __init__(self, shards: Iterable[Shard]):
        self.shards = tuple(sorted(shards, key=lambda shard: shard.number))
        weights = [shard.weight for shard in self.shards]
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("Shard numbers must be unique")
        if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
            raise ValueError(
                "Shard weights must be finite, not negative and not all zero"
            )

    @classmethod
    def regular(cls, regions: int, racks_each: int, shards_each: int) -> "ShardTree":
        """Build a balanced tree of equally weighted shards, numbered from 0."""
        racks = [
            number // shards_each
            for number in range(regions * racks_each * shards_each)
        ]
        return cls(
            Shard(number, f"region-{rack // racks_each}", f"rack-{rack % racks_each}")
            for number, rack in enumerate(racks)
        )

    def grown(self, region: str, rack: str, weight: float = 1.0) -> "ShardTree":
        """Return a copy with one shard added to a new or existing rack.

        Rows move only into the new shard.
        """
        generation = max(shard.generation for shard in self.shards) + 1
        new_shard = Shard(self.shards[-1].number + 1, region, rack, weight, generation)
        return ShardTree([*self.shards, new_shard])

    def _levels(self) -> list[list[list[dict]]]:
        """Return the nodes at each level, grouped by parent."""
        levels = []
        parents = [[shard for shard in self.shards if shard.weight]]
        for depth in range(1, len(LEVELS) + 1):
            level, nodes = [], []
            for parent in parents:
                children = defaultdict(list)
                for shard in parent:
                    path = [
                        shard.generation,
                        *(getattr(shard, name) for name in LEVELS[:depth]),
                    ]
                    children[json.dumps(path)].append(shard)
                level.append([])
                for name, child_shards in children.items():
                    node = (
                        child_shards[0].number if depth == len(LEVELS) else len(nodes)
                    )
                    weight = math.fsum(shard.weight for shard in child_shards)
                    level[-1].append({"node": node, "name": name, "weight": weight})
                    nodes.append(child_shards)
            levels.append(level)
            parents = nodes
        return levels

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for ``key``. Null is treated like any other key."""

        def score_child(child: Column) -> Column:
            uniform = (
                shiftrightunsigned(xxhash64(child["name"], key), 12) + 0.5
            ) / 2**52
            score = -log(uniform) / child["weight"]
            return struct(score.alias("length"), child["node"].alias("node"))

        node = lit(0)
        for level in self._levels():
            children = get(from_json(lit(json.dumps(level)), LEVEL_TYPE), node)
            node = array_min(transform(children, score_child))["node"]
        return node


def assign_shards(docs: DataFrame, tree: ShardTree) -> DataFrame:
    """Add each document's ``shard`` and ``slot``, its zero-based row number in the shard by id.

    Rows with the same id (including null) share a shard and get consecutive slots in arbitrary
    order. Null ids sort first. Existing ``shard`` or ``slot`` columns are replaced.
    """
    sharded = pack_rows(docs, doc_id(), tree.shard_of(doc_id()).alias("shard"))
    numbered = with_offsets(sharded, "shard", ["doc_id"], lit(1))
    return unpack_rows(numbered, {"shard": col("shard"), "slot": col("offset")})


def write_shards(docs: DataFrame, tree: ShardTree, output_path: str) -> None:
    """Write a new Parquet dataset partitioned by shard.

    Multiple tasks can write to a shard, each covering one id range.
    """
    sharded = docs.withColumn("shard", tree.shard_of(doc_id()))
    ordered = sharded.repartitionByRange("shard", "doc_id").sortWithinPartitions(
        "shard", "doc_id"
    )
    ordered.write.partitionBy("shard").parquet(output_path)


def plan_shard_moves(
    docs: DataFrame, old_tree: ShardTree, new_tree: ShardTree
) -> DataFrame:
    """Return ``doc_id``, ``from_shard`` and ``to_shard`` for rows that ``new_tree`` reassigns."""
    return docs.select(
        doc_id(),
        old_tree.shard_of(doc_id()).alias("from_shard"),
        new_tree.shard_of(doc_id()).alias("to_shard"),
    ).where("from_shard != to_shard")
