"""Validate deliveries, accepting or rejecting each as a whole.

A delivery is parsed, cast and validated within a single row, before its records are exploded.
Rejecting a whole delivery for one invalid field therefore needs neither a shuffle nor a second
pass, and the same code works for batch and streaming.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    get,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from subtally.functions.parsing import blank_to_null
from subtally.sources.records import Source


def repartition_if_small(deliveries: DataFrame) -> DataFrame:
    """Repartition a small input to use all cores; large inputs are not shuffled.

    Bodies compress so well that a single input split can take minutes to parse.
    """
    parallelism = deliveries.sparkSession.sparkContext.defaultParallelism
    if deliveries.rdd.getNumPartitions() > parallelism:
        return deliveries
    return deliveries.repartition(parallelism, "delivery_id")


def _named_fields(record: Column, source: Source) -> dict[str, Column]:
    return {name: record[position] for position, name in enumerate(source.raw.columns)}


def _structural_error() -> Column:
    """Return the error for a null body, a malformed body or missing columns, otherwise null."""
    schema_error = concat(lit("missing columns: "), array_join("missing_columns", ", "))
    return coalesce(
        when(col("body").isNull(), "no body"),
        col("malformed"),
        when(size("missing_columns") > 0, schema_error),
    )


def validate_deliveries(deliveries: DataFrame, source: Source) -> DataFrame:
    """Return one row per delivery with its ``error`` (null if accepted) and typed ``records``.

    A rejected delivery has no records, and its raw body is preserved in ``rejected_body``.
    """

    def normalize_nulls(record: Column) -> Column:
        return transform(
            record, lambda value: blank_to_null(value, source.wire.null_tokens)
        )

    def cast_record(record: Column) -> Column:
        fields = source.typed(_named_fields(record, source))
        return struct(*[value.alias(name) for name, value in fields.items()])

    def get_first_error(record: Column, typed_record: Column) -> Column:
        errors = source.faults(_named_fields(record, source), typed_record)
        return coalesce(
            *[concat(error, lit(f" in {name}")) for name, error in errors.items()]
        )

    def append_record_no(error: Column, position: Column) -> Column:
        return concat(error, lit(" of record "), (position + 1).cast("string"))

    record_errors = transform(
        zip_with("records", "typed", get_first_error), append_record_no
    )
    is_valid = col("error").isNull()
    return (
        source.wire.decode(deliveries, source.raw.columns)
        .withColumn("records", transform("records", normalize_nulls))
        .withColumn("typed", transform("records", cast_record))
        .withColumn(
            "error", coalesce(_structural_error(), get(array_compact(record_errors), 0))
        )
        .select(
            "delivery_id",
            "received_at",
            "error",
            when(~is_valid, col("body")).alias("rejected_body"),
            when(is_valid, col("typed")).otherwise(array()).alias("records"),
        )
    )


def extract_raw_records(deliveries: DataFrame, source: Source) -> DataFrame:
    """Explode the raw records of each well-formed delivery that has all declared columns."""
    well_formed_records = when(_structural_error().isNull(), col("records"))
    fields = _named_fields(col("record"), source)
    return (
        source.wire.decode(deliveries, source.raw.columns)
        .select(
            "delivery_id", posexplode(well_formed_records).alias("position", "record")
        )
        .select(
            "delivery_id",
            (col("position") + 1).alias("record_no"),
            *[value.alias(name) for name, value in fields.items()],
        )
    )
