"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from subtally.operators.sequences import Sequences


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct values with their ``count`` and :class:`Sequences` positions.

    Null has a count of 0, so an all-null group still produces one row.
    """
    counts = df.groupBy(*keys, value_col).agg(count(value_col).alias("count"))
    return (
        Sequences.of(counts, keys, [value_col]).with_places(weight=col("count")).rows()
    )


def quantile(value_col: str, probability: float) -> Column:
    """Build a quantile aggregate over the output of :func:`rank_distinct_values`.

    The quantile lies at index ``probability * (n - 1)`` of the sorted non-null values, and is
    interpolated linearly.
    """

    def value_at(index: Column) -> Column:
        return F.min(when(col("position") > index, col(value_col)))

    index = probability * (col("length") - 1)
    lower = value_at(floor(index))
    upper = value_at(ceil(index))
    return lower + (upper - lower) * F.max(index - floor(index))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute a :func:`quantile` per named probability for each group with non-null values.

    Spark's ``percentile`` gives the same result, but holds all of a group's distinct values in one
    task's memory; this ranks them across the cluster.
    """
    ranked = rank_distinct_values(df.where(col(value_col).isNotNull()), keys, value_col)
    quantiles = [
        quantile(value_col, prob).alias(name) for name, prob in probabilities.items()
    ]
    return ranked.groupBy(*keys).agg(*quantiles)
