"""Interleave sources so that every prefix of the output matches the target weights (Pfair).

Each source is shuffled and split into blocks. With weight ``w``, its block ``j`` (zero-based) is
released at slot ``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``. Each slot is assigned
to the released block with the earliest deadline. No deadline is ever missed, so after any ``t``
slots each source has contributed more than ``w * t - 1`` and fewer than ``w * t + 1`` blocks.

Slot assignments depend only on the weights and block counts. Tasks compute them by slot range
(see :mod:`subtally.llm.timetable`), and the result is joined to the blocks.
"""

import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    get,
    greatest,
    lit,
    xxhash64,
)

from subtally.llm.documents import (
    doc_id,
    doc_key,
    deduplicate_by_key,
    pack_rows,
    unpack_rows,
)
from subtally.llm.offsets import with_offsets
from subtally.llm.tasks import workspace
from subtally.llm.timetable import StreamGroup, BlockSchedule
from subtally.operators.joins import join_salted, look_up
from subtally.storage.scratch import materialize

ROW_KEY = ("doc_order", "row_hash")


def to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Scale the weights to the smallest integers with exactly the same ratios."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    shares = [weight / total if weight else weight for weight in exact_weights]
    period = math.lcm(*(share.denominator for share in shares))
    return [int(share * period) for share in shares]


def schedule_earliest_deadline_first(weights: Sequence[int]) -> list[tuple[int, int]]:
    """Return the stream and block index assigned to each slot in one period."""
    schedule = BlockSchedule([StreamGroup(weight, blocks=weight) for weight in weights])
    return [(stream, block) for stream, block, *_ in schedule.fill(0, schedule.horizon)]


def balance_quotas(
    block_counts: Sequence[int],
    share: float,
    source_counts: Sequence[int] | None = None,
) -> list[int]:
    """Balance sources with a common block cap that retains at least ``share`` of all blocks.

    A cap below the smallest block count would drop blocks without improving the balance.
    ``source_counts`` is the number of sources with each block count, one by default.
    """

    def count_retained(cap: int) -> int:
        return sum(
            min(blocks, cap) * n
            for blocks, n in zip(block_counts, source_counts or repeat(1))
        )

    largest = max(block_counts, default=0)
    smallest = min(filter(None, block_counts), default=0)
    cap = bisect_left(
        range(largest + 1),
        share * count_retained(largest),
        lo=smallest,
        key=count_retained,
    )
    return [min(blocks, cap) for blocks in block_counts]


def _assign_stream_per_source(
    df: DataFrame, block_size: int
) -> tuple[DataFrame, dict[int, int]]:
    """Assign stream ids to all sources, including null, in ascending order of block count.

    Also returns the number of sources per block count. Only this histogram is collected to the
    driver: ``n`` blocks allow fewer than ``sqrt(2 * n)`` distinct block counts.
    """
    df = df.withColumn("name", coalesce(concat(lit(":"), "source"), lit("")))
    block_count = expr(f"(sum(size) + {block_size - 1}) div {block_size}").alias(
        "supply"
    )
    sources = materialize(df.groupBy("name").agg(block_count), "supplies")
    histogram = dict(sorted(sources.groupBy("supply").count().collect()))
    ranked = with_offsets(
        sources.withColumn("all", lit(0)), "all", ["supply", "name"], lit(1)
    )
    streams = materialize(
        ranked.select("name", col("offset").alias("stream")), "streams"
    )
    return look_up(df, streams, ["name"], "inner").drop("name"), histogram


def _assign_named_streams(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Assign stream ids from 1 to the named sources. Unlisted and null sources share stream 0."""
    columns = {"source": pa.array(names, pa.string())}
    columns["stream"] = pa.array(range(1, len(names) + 1), pa.int32())
    streams = df.sparkSession.createDataFrame(pa.table(columns))
    return df.join(broadcast(streams), "source", "left").fillna({"stream": 0})


def _build_uniform_mixture(
    df: DataFrame, share: float, block_size: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the rows with ``stream`` added, the block slot assignments and the mixture length."""
    streams, histogram = _assign_stream_per_source(df, block_size)
    block_counts = list(histogram)
    source_counts = list(histogram.values())
    groups = list(
        map(
            StreamGroup,
            balance_quotas(block_counts, share, source_counts),
            block_counts,
            source_counts,
        )
    )
    slots = materialize(BlockSchedule(groups).slots(df.sparkSession), "slots")
    return streams, slots, sum(group.part * group.streams for group in groups)


def _build_weighted_mixture(
    df: DataFrame, weights: Mapping[str | None, float], block_size: int
) -> tuple[DataFrame, DataFrame, int]:
    """Like :func:`_build_uniform_mixture`, but end at the first slot whose stream is exhausted."""
    names = sorted(weights.keys() - {None})
    streams = _assign_named_streams(df, names)
    sizes = dict(streams.groupBy("stream").agg(F.sum("size")).collect())
    block_counts = [
        -(-sizes.get(stream, 0) // block_size) for stream in range(len(names) + 1)
    ]
    target_weights = [weights.get(name, 0) for name in (None, *names)]
    int_weights = to_integer_weights(
        [weight if n else 0 for weight, n in zip(target_weights, block_counts)]
    )

    # Schedule one extra block per stream to find the slot at which the stream runs out.
    groups = [
        StreamGroup(weight, n + 1) for weight, n in zip(int_weights, block_counts)
    ]
    slots = materialize(BlockSchedule(groups).slots(df.sparkSession), "slots")
    unfilled = slots.where(
        col("block") == get(lit(block_counts), col("stream").cast("int"))
    )
    return streams, slots, unfilled.agg(F.min("slot")).first()[0] or 0


def _build_schedule(
    df: DataFrame,
    weights: Mapping[str | None, float] | None,
    share: float,
    block_size: int,
) -> DataFrame:
    if block_size < 1 or not 0 < share <= 1:
        raise ValueError("block_size must be positive, and share above 0 and at most 1")
    if weights is not None and not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError("Weights must be finite and not negative")

    with workspace(df.sparkSession) as persist_result:
        df = materialize(df.drop("row"), "sources")
        if weights is None:
            streams, slots, length = _build_uniform_mixture(df, share, block_size)
        else:
            streams, slots, length = _build_weighted_mixture(df, weights, block_size)

        ordered = with_offsets(
            streams, "stream", ["row_hash", "doc_order"], col("size")
        )
        blocks = ordered.withColumn("block", expr(f"offset div {block_size}"))
        scheduled = blocks.join(slots.hint("merge"), ["stream", "block"], "left")
        is_selected = coalesce(col("slot") < length, lit(False))
        return persist_result(
            scheduled.fillna({"weight": 0.0}).withColumn("selected", is_selected),
            "schedule",
        )


def _prepare_rows(docs: DataFrame, size: Column | None, seed: int) -> DataFrame:
    size = lit(1) if size is None else greatest(size, lit(1))
    source = col("source").cast("string").alias("source")
    packed = pack_rows(
        docs, doc_id(), doc_key()[0], source, size.cast("long").alias("size")
    )
    return packed.withColumn("row_hash", xxhash64(lit(seed), col("row").cast("string")))


def schedule_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    share: float = 0.8,
    block_size: int = 4,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position in a mixture of the ``source`` values, without replacement.

    With ``weights``, the mixture ends when the first source is exhausted. Unlisted and null sources
    form one pool, weighted by the entry for ``None``; listed sources without rows are ignored.
    Without ``weights``, the target is uniform. The largest sources are downsampled to meet it, but
    at least ``share`` of all blocks are retained. An already balanced corpus is retained in full.

    A block is ``block_size`` documents, or that many units of ``size`` (e.g. tokens; at least 1 per
    row). A document belongs to the block in which it starts. Duplicate rows each get a position.

    Returns ``doc_id``, ``source``, the source's ``weight``, the document's ``offset`` and ``block``
    in its source, the block's ``release``, ``deadline`` and ``slot`` (null at weight 0), and
    ``selected`` (whether the slot is within the mixture). Sort by ``slot``, then ``offset``, to
    get the mixture order.
    """
    schedule = _build_schedule(
        _prepare_rows(docs, size, seed), weights, share, block_size
    )
    return schedule.select(
        "doc_id",
        "source",
        "weight",
        "offset",
        "block",
        "release",
        "deadline",
        "slot",
        "selected",
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    share: float = 0.8,
    block_size: int = 4,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the documents selected by :func:`schedule_sources`, in order and with all columns."""
    packed = _prepare_rows(docs, size, seed)
    selected = _build_schedule(packed, weights, share, block_size).where("selected")
    payloads = deduplicate_by_key(packed.select(*ROW_KEY, "row"), ROW_KEY)
    mixed = join_salted(
        selected.select(*ROW_KEY, "slot", "offset"), payloads, ROW_KEY, "inner"
    )
    return unpack_rows(mixed.orderBy("slot", "offset"))
