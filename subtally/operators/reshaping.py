"""DataFrame helpers for unions, unpivoting, top-N selection and change detection."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, inline, row_number, struct, when, xxhash64

from subtally.operators.joins import null_safe_join


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its mapping key, for use in ``select``, ``agg`` or ``struct``."""
    return [column.alias(name) for name, column in columns.items()]


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Build a generator expression that expands each input row into the given rows."""
    return inline(array(*[struct(*named(row)) for row in rows]))


def with_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``key_hash`` for use as the leading key of a window or sort-based aggregate.

    Spark's sort compares an eight-byte prefix of the first key before comparing whole rows, and
    platform names and ids share prefixes. Leading with a hash saves about a quarter of the work.
    """
    return rows.withColumn("key_hash", xxhash64(*keys))


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order``, numbered from 1 in ``rank_no``.

    Spark also applies the limit in every map task (``WindowGroupLimit``), so a hot key shuffles
    only ``limit`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank_no", rank).where(col("rank_no") <= limit)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group by ``order``; null keys form their own group."""
    first_rows = top_per_group(with_key_hash(rows, keys), ["key_hash", *keys], order, 1)
    return first_rows.drop("rank_no", "key_hash")


def classify_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``change_type`` (``inserted``, ``updated`` or ``unchanged``) to the rows of ``after``.

    Both DataFrames must have the same columns. Key and value comparisons are null-safe.
    """
    row = struct(*after.columns)
    previous_row = col("earlier")
    change_type = (
        when(previous_row.isNull(), "inserted")
        .when(previous_row != row, "updated")
        .otherwise("unchanged")
    )
    joined = null_safe_join(
        after, before.select(*keys, row.alias("earlier")), keys, "left"
    )
    return joined.select(*after.columns, change_type.alias("change_type"))
