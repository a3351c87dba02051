"""Earliest-deadline-first (EDF) scheduling, parallelized over independent slot ranges.

Scheduling a range only requires the earlier blocks still pending at its start. These blocks are
*open* (released but not yet due), and each stream has at most one. Among the blocks released up to
a given slot, the number pending cannot exceed the minimum backlog since that slot, and the backlog
is independent of service order. The first pass computes these minima, and the second uses them to
rebuild and process each range's queue. The result is identical to running a single queue from the
first slot to the last.
"""

import heapq
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_list

from subtally.llm.tasks import Chunk, map_chunks

# Approximate number of blocks per range. Does not affect results.
RANGE_BLOCKS = 10_000

# Sentinel for a block open from the start. Its low-water mark is the negated idle slot count.
ORIGIN_SLOT = -1


class StreamGroup(NamedTuple):
    """A cohort of ``streams`` streams with the same weight (``part``) and number of ``blocks``."""

    part: int
    blocks: int
    streams: int = 1


class BlockSchedule:
    """Assigns blocks to slots. Streams are numbered across cohorts; the lower number wins ties."""

    def __init__(self, cohorts: Sequence[StreamGroup]):
        self.cohorts = cohorts
        self.period = sum(group.part * group.streams for group in cohorts) or 1
        self.first_streams = [0, *accumulate(group.streams for group in cohorts)]
        deadlines = (
            self._window(i, group.blocks - 1)[1]
            for i, group in enumerate(cohorts)
            if group.part
        )
        self.horizon = max(deadlines, default=0)
        if self.horizon >= 2**63:
            raise ValueError(
                "A weight is so small that its deadlines do not fit in 64 bits"
            )
        self.size = self._released(self.horizon)

    def _window(self, cohort: int, block: int) -> tuple[int, int]:
        weight = self.cohorts[cohort].part
        return block * self.period // weight, -(-(block + 1) * self.period // weight)

    def _turns(self, group: StreamGroup, before_slot: int) -> int:
        return min(group.blocks, -(-before_slot * group.part // self.period))

    def _released(self, before_slot: int) -> int:
        return sum(
            self._turns(group, before_slot) * group.streams for group in self.cohorts
        )

    def _boundary(self, blocks: int) -> int:
        """Return the earliest slot by which the given number of blocks could have been served."""
        if blocks >= self.size:
            return self.horizon
        return max(blocks, bisect_left(range(self.horizon), blocks, key=self._released))

    def _releases(self, start: int, end: int) -> list[tuple[int, int, int, int]]:
        return sorted(
            (*self._window(cohort, block), cohort, block)
            for cohort, group in enumerate(self.cohorts)
            for block in range(self._turns(group, start), self._turns(group, end))
        )

    def _open_blocks(self, start: int, end: int) -> Iterator[tuple[int, int, int]]:
        """Yield each (cohort, block) open at ``end``, with its low-water mark within the range.

        The low-water mark is the minimum of released blocks minus elapsed slots since its release.
        """
        num_released = self._released(end)
        low_mark, low_marks = num_released - end, {}
        for release, arrivals in groupby(
            reversed(self._releases(start, end)), itemgetter(0)
        ):
            low_marks[release] = low_mark
            num_released -= sum(
                self.cohorts[cohort].streams for _, _, cohort, _ in arrivals
            )
            low_mark = min(low_mark, num_released - release)
        yield ORIGIN_SLOT, 0, low_mark
        for cohort, group in enumerate(self.cohorts):
            if released_per_stream := self._turns(group, end):
                release, deadline = self._window(cohort, released_per_stream - 1)
                if deadline > end:
                    yield cohort, released_per_stream - 1, low_marks.get(
                        release, low_mark
                    )

    def _enqueue(self, queue: list, deadline: int, cohort: int, block: int) -> None:
        heapq.heappush(queue, (deadline, cohort, block, self.first_streams[cohort]))

    def _serve(self, queue: list, max_streams: int) -> tuple[int, int, range]:
        """Dequeue the earliest-deadline block for up to ``max_streams`` streams of one cohort."""
        deadline, cohort, block, first_stream = heapq.heappop(queue)
        end_stream = self.first_streams[cohort + 1]
        if first_stream + max_streams < end_stream:
            heapq.heappush(queue, (deadline, cohort, block, first_stream + max_streams))
        return (
            cohort,
            block,
            range(first_stream, min(first_stream + max_streams, end_stream)),
        )

    def _waiting(self, open_blocks: Sequence[tuple[int, int, int]]) -> list:
        idle_slots = -sum(
            low_mark for cohort, _, low_mark in open_blocks if cohort == ORIGIN_SLOT
        )
        queue, backlog = [], 0
        for _, deadline, cohort, block, low_mark in sorted(
            (*self._window(*entry[:2]), *entry)
            for entry in open_blocks
            if entry[0] != ORIGIN_SLOT
        ):
            self._enqueue(queue, deadline, cohort, block)
            backlog += self.cohorts[cohort].streams
            while backlog > low_mark + idle_slots:
                backlog -= len(self._serve(queue, backlog - low_mark - idle_slots)[2])
        return queue

    def fill(
        self, start: int, end: int, open_blocks: Sequence[tuple[int, int, int]] = ()
    ) -> Iterator[tuple]:
        """Yield the rows of :meth:`slots` in the range ``[start, end)``, in slot order."""
        queue, slot = self._waiting(open_blocks), start
        for release, *arrival in [*self._releases(start, end), (end,)]:
            while queue and slot < release:
                cohort, block, streams = self._serve(queue, release - slot)
                timing = self.cohorts[cohort].part / self.period, *self._window(
                    cohort, block
                )
                for stream in streams:
                    yield stream, block, *timing, slot
                    slot += 1
            slot = release
            if arrival:
                self._enqueue(queue, *arrival)

    def slots(self, spark: SparkSession) -> DataFrame:
        """Return ``weight``, ``release``, ``deadline`` and ``slot`` per ``stream`` and ``block``.

        Streams with zero weight produce no rows.
        """
        range_size = max(RANGE_BLOCKS, len(self.cohorts))
        num_ranges = max(1, -(-self.size // range_size))

        def get_bounds(range_id: int) -> tuple[int, int]:
            return self._boundary(range_id * range_size), self._boundary(
                (range_id + 1) * range_size
            )

        def find_low_marks(chunk: Chunk) -> Iterator[tuple]:
            for (range_id,) in chunk:
                yield from (
                    (range_id, *entry)
                    for entry in self._open_blocks(*get_bounds(range_id - 1))
                )

        def schedule_ranges(chunk: Chunk) -> Iterator[tuple]:
            for range_id, open_blocks in chunk:
                yield from self.fill(*get_bounds(range_id), open_blocks)

        ranges_df = spark.range(num_ranges, numPartitions=num_ranges)
        low_marks_df = map_chunks(
            ranges_df, find_low_marks, "range long, cohort long, block long, low long"
        )
        since_release = Window.partitionBy("cohort", "block").orderBy("range")
        open_blocks_df = (
            low_marks_df.withColumn("low", F.min("low").over(since_release))
            .groupBy("range")
            .agg(collect_list(array("cohort", "block", "low")).alias("open_blocks"))
        )
        schema = "stream long, block long, weight double, release long, deadline long, slot long"
        return map_chunks(
            open_blocks_df.repartition(num_ranges),
            schedule_ranges,
            schema,
            chunk_bytes=1,
        )
