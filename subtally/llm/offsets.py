"""Running totals within groups that are far too large for one task, such as shards or sources."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from subtally.storage.scratch import materialize, release


def with_offsets(
    df: DataFrame, key: str, order_by: Sequence[str], size: Column
) -> DataFrame:
    """Add ``offset``: the total ``size`` of the preceding rows with the same non-null ``key``.

    Ties in ``order_by`` are broken arbitrarily. Rows are range-partitioned evenly, even when tied,
    and each partition's offsets start from the key's total in the preceding partitions.
    """
    # Row ids and partition boundaries can change between attempts, so materialize both.
    numbered = materialize(
        df.withColumn("serial", monotonically_increasing_id()), "numbered"
    )
    partitioned = numbered.repartitionByRange(key, *order_by, "serial")
    partitioned = materialize(
        partitioned.withColumn("range", spark_partition_id()), "ranges"
    )
    release(numbered)

    # Only a partition's first key can have earlier rows, so this has at most one row per partition.
    preceding = (
        Window.partitionBy(key)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_offsets = (
        partitioned.groupBy(key, "range")
        .agg(F.sum(size).alias("total"))
        .select(key, "range", F.sum("total").over(preceding).alias("start"))
        .where("start is not null")
    )
    window = Window.partitionBy("range", key).orderBy(*order_by, "serial")
    running_total = F.sum(size).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.join(broadcast(start_offsets), [key, "range"], "left")
        .withColumn("offset", coalesce("start", lit(0)) + running_total - size)
        .drop("serial", "range", "start")
    )
