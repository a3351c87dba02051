"""Table profiling: completeness, distributions, value frequencies and duplicates.

Per-column counts unpivot the table once and group by column and value. That is one shuffle of
pre-aggregated values for all columns, whereas ``count_distinct`` per column would shuffle a copy of
the whole row for each.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    first,
    isnan,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    when,
)
from pyspark.sql.types import StructField

from subtally.functions.calendar import epoch_seconds
from subtally.functions.money import finite, total
from subtally.operators.joins import join_salted, look_up
from subtally.operators.quantiles import quantile, rank_distinct_values
from subtally.operators.reshaping import explode_rows, union_by_name
from subtally.operators.skew import count_per_key
from subtally.schemas import TIMESTAMP, DOUBLE, STRING
from subtally.storage.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def to_comparable_string(field: StructField) -> Column:
    """Cast a column to a string that preserves value equality; null and NaN become null."""
    value = col(field.name)
    if field.dataType == STRING:
        return value
    if field.dataType == DOUBLE:
        # Adding zero normalizes -0.0 to 0.0.
        value = when(~isnan(value), value + 0.0)
    elif field.dataType == TIMESTAMP:
        value = unix_micros(value)
    return value.cast("string")


def _value_counts(df: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Return the ``count`` of each ``value`` per column, keyed by ``position`` in ``columns``."""
    unpivoted = df.select(posexplode(array(*columns)).alias("position", "value"))
    return unpivoted.groupBy("position", "value").count()


def _join_column_metadata(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Replace ``position`` with the column name; columns without statistics get a row of nulls."""
    names = posexplode(lit(df.columns)).alias("position", "column_name")
    columns = df.sparkSession.range(1, numPartitions=1).select(names)
    return columns.join(stats, "position", "left").drop("position")


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and count of non-null, non-NaN values."""
    non_null_counts = [
        (
            count_if(~isnan(field.name) & col(field.name).isNotNull())
            if field.dataType == DOUBLE
            else F.count(field.name)
        )
        for field in df.schema
    ]
    counts = df.agg(
        F.count("*").alias("row_count"), array(*non_null_counts).alias("filled")
    )
    position = col("position")
    return counts.select(
        "row_count", posexplode("filled").alias("position", "filled")
    ).select(
        lit(df.columns)[position].alias("column_name"),
        (position + 1).alias("column_no"),
        lit([dtype for _, dtype in df.dtypes])[position].alias("data_type"),
        "row_count",
        col("filled").alias("non_null_count"),
    )


def unpivot_numeric_values(df: DataFrame) -> DataFrame:
    """Unpivot finite doubles and timestamps (epoch seconds) into ``column_name`` and ``value``."""
    converters = {DOUBLE: finite, TIMESTAMP: epoch_seconds}
    row_specs = [
        {
            "column_name": lit(field.name),
            "value": converters[field.dataType](col(field.name)),
        }
        for field in df.schema
        if field.dataType in converters
    ]
    # Append an all-null row so the columns of an empty table still appear in the result.
    null_row = df.sparkSession.range(1, numPartitions=1).select()
    return union_by_name([df, null_row]).select(explode_rows(row_specs))


def numeric_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of ``value`` per group.

    All statistics derive from one count per distinct value. The standard deviation is computed in
    a second pass around the mean, because squaring raw epoch seconds would lose its precision.
    """
    value, count = col("value"), col("count")
    ranked = rank_distinct_values(df, keys, "value")
    mean = try_divide(F.sum(value * count), F.sum(count))
    means = materialize(ranked.groupBy(*keys).agg(mean.alias("mean_value")), "means")
    sum_of_squares = F.sum((value - col("mean_value")) ** 2 * count)
    return (
        look_up(ranked, means, keys)
        .groupBy(*keys)
        .agg(
            F.sum(count).alias("value_count"),
            first("mean_value").alias("mean_value"),
            sqrt(try_divide(sum_of_squares, F.sum(count) - 1)).alias("std_dev"),
            F.min(value).alias("min_value"),
            *[quantile("value", prob).alias(name) for name, prob in QUARTILES.items()],
            F.max(value).alias("max_value"),
        )
    )


def text_summary(df: DataFrame) -> DataFrame:
    """Return each string column's non-null, empty and distinct counts and most frequent value."""
    value, count = col("value"), col("count")
    stats = (
        _value_counts(df, df.columns)
        .where(value.isNotNull())
        .groupBy("position")
        .agg(
            F.sum(count).alias("value_count"),
            F.sum(when(value == "", count)).alias("empty_count"),
            F.count("*").alias("distinct_count"),
            F.min(struct(-count, value))["value"].alias("top_value"),
            F.max(count).alias("top_count"),
        )
    )
    return _join_column_metadata(df, stats).fillna(0)


def cardinality(df: DataFrame) -> DataFrame:
    """Return the exact distinct count of each column, excluding null and NaN."""
    stats = (
        _value_counts(df, [to_comparable_string(field) for field in df.schema])
        .groupBy("position")
        .agg(F.count("value").alias("distinct_count"))
    )
    return _join_column_metadata(df, stats).fillna(0)


def value_domains(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per distinct raw value in the given string columns, including null."""
    return _value_counts(df, columns).select(
        lit(list(columns))[col("position")].alias("column_name"),
        col("value").alias("raw_value"),
        col("count").alias("row_count"),
    )


@dataclass(frozen=True)
class KeyCheck:
    """A check that each value of ``column`` occurs in at most ``expected`` rows.

    If ``counted`` is set, only rows where that column is non-null are counted.
    """

    column: str
    expected: int = 1
    counted: str | None = None


def _explode_check_keys(
    df: DataFrame, checks: Sequence[KeyCheck], *extra_cols: Column | str
) -> DataFrame:
    row_specs = [
        {
            "key_column": lit(check.column),
            "key_value": col(check.column),
            "expected": lit(check.expected),
            "counts": col(check.counted or check.column).isNotNull(),
        }
        for check in checks
    ]
    return df.select(explode_rows(row_specs), *extra_cols).where(
        col("key_value").isNotNull()
    )


def find_duplicate_keys(df: DataFrame, checks: Sequence[KeyCheck]) -> DataFrame:
    """Return the non-null keys with more ``occurrences`` than their check allows."""
    eligible_keys = _explode_check_keys(df, checks).where("counts")
    return (
        count_per_key(
            eligible_keys,
            ["key_column", "key_value", "expected"],
            df.count() * len(checks),
        )
        .withColumnRenamed("count", "occurrences")
        .where(col("occurrences") > col("expected"))
        .drop("expected")
    )


def find_rows_with_duplicate_keys(
    df: DataFrame, checks: Sequence[KeyCheck], output_cols: Sequence[Column | str]
) -> DataFrame:
    """Return ``output_cols`` for each row with a duplicate key, once per failed check."""
    join_keys = ["key_column", "key_value"]
    keyed_rows = _explode_check_keys(df, checks, *output_cols).drop(
        "expected", "counts"
    )
    return join_salted(
        keyed_rows,
        find_duplicate_keys(df, checks).select(*join_keys),
        join_keys,
        "inner",
    )


def _count_identical_rows(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def distinct_versions(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct rows of each non-null key that occurs more than once.

    ``copies`` counts identical rows, and ``versions`` counts distinct rows per key. Duplicate keys
    are found from the key column alone, so only their rows need a full-row comparison.
    """
    duplicate_keys = (
        df.where(col(key).isNotNull()).groupBy(key).count().where("count > 1")
    )
    duplicate_keys = materialize(duplicate_keys.select(key), "repeated-keys")
    versions = materialize(
        _count_identical_rows(look_up(df, duplicate_keys, [key], "left_semi")),
        "versions",
    )
    version_counts = versions.groupBy(key).agg(F.count("*").alias("versions"))
    joined = join_salted(versions, version_counts, [key], "inner")
    return joined.select(*df.columns, "copies", "versions")


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Return one row with the total, distinct and duplicate (total minus distinct) row counts."""
    return _count_identical_rows(df).agg(
        total("copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        total(col("copies") - 1).alias("duplicate_rows"),
    )


def rows_with_value(df: DataFrame, column: str, value: object) -> DataFrame:
    """Return rows where ``column`` equals ``value``; the filter is pushed down to Parquet."""
    return df.where(col(column) == lit(value))
