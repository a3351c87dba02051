"""Read source data directly from JSON and CSV files instead of a deliveries table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    bool_or,
    col,
    concat_ws,
    explode,
    flatten,
    map_keys,
    size,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)

from subtally.errors import MalformedFileError, MissingColumnsError
from subtally.schemas import Table
from subtally.sources.csv_files import read_csv_files
from subtally.sources.json_bodies import parse_event_or_delivery


def require_columns(df: DataFrame, table: Table) -> DataFrame:
    """Select only the declared columns, in schema order, raising if any are missing."""
    missing_columns = [name for name in table.columns if name not in df.columns]
    if missing_columns:
        raise MissingColumnsError(
            f"Input for {table.name} lacks {', '.join(missing_columns)}"
        )
    return df.select(*table.columns)


def enforce_schema(df: DataFrame, table: Table) -> DataFrame:
    """Apply :func:`require_columns` and cast the columns to their declared types."""
    selected_df = require_columns(df, table)
    mismatched_fields = [
        field for field in table.schema if selected_df.schema[field.name] != field
    ]
    return selected_df.withColumns(
        {f.name: col(f.name).cast(f.dataType) for f in mismatched_fields}
    )


def read_delivery_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each file in a directory as one delivery, identified by a hash of its name.

    Each file is read by a single task, so this suits many saved responses. For one large file, use
    :func:`read_csv_rows` or :func:`read_json_rows`, which let Spark split the input.
    """
    return (
        spark.read.format("binaryFile")
        .load(location)
        .select(
            xxhash64("_metadata.file_name").alias("delivery_id"),
            col("path").alias("file"),
            col("modificationTime").alias("received_at"),
            try_validate_utf8(col("content").cast("string")).alias("body"),
        )
    )


def _read_text_files(
    spark: SparkSession, location: str, whole_files: bool = False
) -> DataFrame:
    """Return the ``file`` and ``value`` of each non-blank line (or file, if ``whole_files``)."""
    text_df = spark.read.text(location, wholetext=whole_files)
    return text_df.select(col("_metadata.file_path").alias("file"), "value").where(
        col("value").rlike(r"\S")
    )


def read_csv_rows(
    spark: SparkSession, location: str, table: Table, multi_line: bool | None = None
) -> DataFrame:
    """Read with :func:`read_csv_files`, raising if any file is malformed or missing a column."""
    valid_records, rejected_files = read_csv_files(
        spark, location, table.columns, multi_line
    )
    if invalid_file := rejected_files.first():
        error_class = (
            MalformedFileError if invalid_file.malformed else MissingColumnsError
        )
        raise error_class(f"{invalid_file.file}: {invalid_file.cause}")
    return valid_records


def _validate_json_documents(documents: DataFrame, table: Table) -> None:
    """Raise if a file is malformed or a declared field is missing from all of its events."""
    field_names = array_distinct(
        flatten(transform("events", lambda event: map_keys(event)))
    )
    document_fields = documents.where(~size("events").eqNullSafe(0)).select(
        "file", field_names.alias("names")
    )
    missing_columns = [
        when(~bool_or(array_contains("names", name)), name) for name in table.columns
    ]
    files = document_fields.groupBy("file").agg(
        bool_or(col("names").isNull()).alias("malformed"),
        concat_ws(", ", *missing_columns).alias("missing"),
    )
    if invalid_file := files.where("malformed or missing != ''").first():
        if invalid_file.malformed:
            raise MalformedFileError(
                f"{invalid_file.file} holds text that is no JSON event or delivery"
            )
        raise MissingColumnsError(f"{invalid_file.file} lacks {invalid_file.missing}")


def read_json_rows(
    spark: SparkSession, location: str, table: Table, multi_line: bool | None = None
) -> DataFrame:
    """Read a table's columns as strings from JSON events or ``{"events": [...]}`` objects.

    Expects one object per line, or one per file if ``multi_line`` is true. If it is None, an extra
    scan infers the format.
    """
    if multi_line is None:
        is_complete_object = col("value").rlike(r"(?s)^\s*\{.*\}\s*$")
        multi_line = (
            not _read_text_files(spark, location).where(~is_complete_object).isEmpty()
        )
    events = parse_event_or_delivery(col("value"))
    documents = _read_text_files(spark, location, multi_line).select(
        "file", events.alias("events")
    )
    _validate_json_documents(documents, table)
    exploded_df = documents.select(explode("events").alias("event"))
    return exploded_df.select(
        *[col("event")[name].alias(name) for name in table.columns]
    )
