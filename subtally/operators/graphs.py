"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is materialized to shared storage, so query plans stay short and a lost executor
costs only one iteration. Intermediate files are released as soon as they are no longer needed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from subtally.operators.joins import join_salted
from subtally.operators.reshaping import named, union_by_name
from subtally.operators.skew import is_hot_key
from subtally.storage.scratch import materialize, release, scratch_scope


def _skew_aware_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, max_rows_per_key: int
) -> DataFrame:
    """Left join on ``key``, salting only if ``max_rows_per_key`` indicates a hot key."""
    if is_hot_key(max_rows_per_key):
        return join_salted(rows, lookup, [key])
    return rows.join(lookup, key, "left")


def _elect_leaders(
    arcs: DataFrame, degrees: DataFrame, max_degree: int, seed: int
) -> DataFrame:
    """Assign each node a ``leader``: the highest-degree node among itself and its neighbours.

    Ties are broken by a seeded hash.
    """

    def priority(degree: Column) -> Column:
        tie_break = xxhash64(lit(seed), "node")
        return struct(degree.alias("degree"), tie_break.alias("draw"), "node")

    priorities = degrees.select("node", priority(col("count"))).toDF(
        "neighbour", "ticket"
    )
    max_priority = greatest(F.max("ticket"), priority(F.count("*")))
    candidates = _skew_aware_left_join(arcs, priorities, "neighbour", max_degree)
    return candidates.groupBy("node").agg(max_priority["node"].alias("leader"))


def _replace_by_leader(
    rows: DataFrame, column: str, leaders: DataFrame, max_rows_per_key: int
) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    lookup = leaders.select(
        col("node").alias(column), col("leader").alias("replacement")
    )
    joined = _skew_aware_left_join(rows, lookup, column, max_rows_per_key)
    return joined.withColumn(column, coalesce("replacement", column)).drop(
        "replacement"
    )


def _contract(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame, int]:
    """Contract the graph by merging every node into its leader's leader.

    Returns the remaining edges, the node-to-leader mapping, and an upper bound on nodes per leader.
    """
    arcs = edges.toDF("node", "neighbour").unionByName(edges.toDF("neighbour", "node"))
    degrees = arcs.groupBy("node").count()
    max_degree = degrees.agg(F.max("count")).first()[0]
    elected = materialize(_elect_leaders(arcs, degrees, max_degree, seed), "elected")
    leaders = materialize(
        _replace_by_leader(elected, "leader", elected, max_degree), "leaders"
    )
    release(elected)
    for endpoint in ("one", "other"):
        edges = _replace_by_leader(edges, endpoint, leaders, max_degree)
    remaining = edges.where(col("one") != col("other")).select(
        least("one", "other").alias("one"), greatest("one", "other").alias("other")
    )
    return materialize(remaining.distinct(), "edges"), leaders, max_degree**2 + 1


def connected_components(
    edges: DataFrame,
    solver: Callable[[DataFrame], DataFrame] | None = None,
    solver_max_edges: int = 0,
) -> DataFrame:
    """Assign a ``component`` to every ``node`` of the undirected edges ``(one, other)``.

    A component is identified by one of its nodes. The graph is contracted until no edges remain: a
    hub absorbs all its neighbours in one iteration, and random tie-breaking shrinks a path to about
    a third of its length. The optional ``solver`` labels the remaining graph in one step once it
    has at most ``solver_max_edges`` edges.
    """
    with scratch_scope() as persist_result:
        edges = materialize(edges.select("one", "other"), "edges")
        iterations = []
        while edges.count() > solver_max_edges:
            remaining, leaders, max_nodes_per_leader = _contract(
                edges, seed=len(iterations)
            )
            release(edges)
            edges = remaining
            iterations.append((leaders, max_nodes_per_leader))

        labels = (solver(edges) if solver else edges.limit(0)).toDF("node", "leader")
        for leaders, max_nodes_per_leader in reversed(iterations):
            labels = _replace_by_leader(leaders, "leader", labels, max_nodes_per_leader)
        return persist_result(
            labels.select("node", col("leader").alias("component")), "components"
        )


def _count_walks(walks: DataFrame) -> tuple[int, int]:
    """Return the total number of walks and the maximum number that share an ``origin``."""
    count, max_per_origin = (
        walks.groupBy("origin").count().agg(F.sum("count"), F.max("count")).first()
    )
    return count or 0, max_per_origin or 0


def trace_origins(links: DataFrame) -> DataFrame:
    """Resolve each node to its root by pointer jumping over ``(node, parent)`` links, one per node.

    Returns ``node``, ``origin`` and ``hops`` for the walks that reach a root. Each iteration
    extends every active walk by the walk of the node it has reached, doubling its length. If any
    active walk can terminate, the shortest one does so in the next iteration; so once an iteration
    terminates none, the rest are in cycles.
    """
    first_step = {
        "origin": col("parent"),
        "hops": lit(1).cast("long"),
        "ended": lit(False),
    }
    walks = materialize(links.select("node", *named(first_step)), "walks")
    active_count, max_per_origin = _count_walks(walks)
    while True:
        jumps = walks.select(
            col("node").alias("origin"),
            struct("origin", "hops", "ended").alias("onward"),
        )
        extended = _skew_aware_left_join(
            walks.where("not ended"), jumps, "origin", max_per_origin
        ).select(
            "node",
            coalesce("onward.origin", "origin").alias("origin"),
            (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
            coalesce("onward.ended", lit(True)).alias("ended"),
        )
        previous = walks
        walks = materialize(union_by_name([walks.where("ended"), extended]), "walks")
        release(previous)
        previous_active_count = active_count
        active_count, max_per_origin = _count_walks(walks.where("not ended"))
        if active_count in (0, previous_active_count):
            return walks.where("ended").drop("ended")
