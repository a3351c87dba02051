"""Data skew detection: find hot keys with too many rows for a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, least, lit, spark_partition_id

# A key with more rows than this is hot, and is split into buckets of about this size.
HOT_KEY_ROWS = 10_000

# Only the largest keys are split, so the hot key list can always be broadcast. Any other key then
# holds less than 0.01% of the rows, and is processed unsplit with the same result.
MAX_HOT_KEYS = 10_000
MAX_SALT_BUCKETS = 10_000

# Target rows per task when counting keys, which also bounds the distinct keys per task.
COUNTED_ROWS_PER_TASK = 500_000


def is_hot_key(row_count: int) -> bool:
    """Return whether a key's row count exceeds the hot key threshold."""
    return row_count > HOT_KEY_ROWS


def count_per_key(rows: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Return the row ``count`` per key, using enough partitions for ``max_rows`` input rows.

    A plain aggregate sizes its tasks by compressed bytes, and ids compress so well that millions
    end up in one hash table. This aggregates in two stages: count by key and source partition to
    distribute hot keys, then sum the partial counts.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(max_rows / COUNTED_ROWS_PER_TASK))
    tagged = rows.select(*keys, spark_partition_id().alias("origin"))
    partial_counts = (
        tagged.repartition(num_partitions, *tagged.columns)
        .groupBy(*tagged.columns)
        .count()
    )
    return (
        partial_counts.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"))
    )


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` hot keys, each with its salt bucket count in ``parts``."""
    return hot_keys_from_counts(rows.groupBy(*keys).count(), keys)


def hot_keys_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute :func:`hot_keys` from a precomputed row ``count`` per key."""
    num_buckets = least(ceil(col("count") / HOT_KEY_ROWS), lit(MAX_SALT_BUCKETS))
    return (
        counts.where(col("count") > HOT_KEY_ROWS)
        .orderBy(desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, num_buckets.alias("parts"))
    )
