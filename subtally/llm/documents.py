"""Shared helpers for document ids, text encoding and corpus sort keys.

Text is passed to Python as UTF-8 bytes. Tokenization therefore follows ``bytes.split``, which
splits on the six ASCII whitespace characters, and lowercasing follows ``bytes.lower`` (A-Z only).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from subtally.operators.joins import look_up
from subtally.operators.reshaping import first_per_group, union_by_name
from subtally.storage.scratch import materialize

# Composite key that identifies and orders distinct documents, even with null or duplicate ids.
DOC_KEY = ("doc_order", "text_hash")
NULL_ID_ORDER = 2**63 - 1


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def to_utf8_bytes(col_name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, replacing nulls with empty bytes."""
    return (
        coalesce(col(col_name).cast("string"), lit("")).cast("binary").alias(col_name)
    )


def doc_key() -> list[Column]:
    """Return the ``DOC_KEY`` columns. Documents with a null id sort last."""
    order = coalesce(doc_id(), lit(NULL_ID_ORDER))
    return [order.alias("doc_order"), xxhash64(to_utf8_bytes()).alias("text_hash")]


def pack_rows(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``extra_cols`` and nest the input in a ``row`` struct to avoid name collisions."""
    return df.select(*extra_cols, struct("*").alias("row"))


def unpack_rows(
    df: DataFrame, result_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Reverse :func:`pack_rows` and add ``result_cols``, replacing columns of the same name."""
    remaining = dict(result_cols or {})
    input_cols = [
        remaining.pop(name.lower(), col("row")[name]).alias(name)
        for name in df.schema["row"].dataType.names
    ]
    return df.select(
        *input_cols, *[column.alias(name) for name, column in remaining.items()]
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key of :func:`pack_rows` output, sorting only rows with duplicate keys."""
    duplicate_keys = df.groupBy(*keys).count().where(col("count") > 1).drop("count")
    duplicate_keys = materialize(duplicate_keys, "repeated-keys")
    if duplicate_keys.isEmpty():
        return df
    duplicates = look_up(df, duplicate_keys, keys, "left_semi")
    deduped = first_per_group(duplicates, keys, [xxhash64(col("row").cast("string"))])
    return union_by_name(
        [look_up(df, duplicate_keys, keys, "left_anti"), deduped.select(df.columns)]
    )
