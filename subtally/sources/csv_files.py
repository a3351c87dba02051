"""Read CSV files of any size losslessly, with quoted line breaks and per-file headers.

Spark's CSV reader cannot split files with multiline fields, alters their line breaks, and applies
one header to all files. Files are therefore read as text lines, which are splittable. A line
continues the previous record if it is preceded by an odd number of quotes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    get,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sort_array,
    struct,
    when,
)

from subtally.functions.arrays import find_positions
from subtally.operators.joins import look_up
from subtally.operators.reshaping import union_by_name
from subtally.operators.sequences import Sequences
from subtally.sources.csv_bodies import is_well_formed, split_fields
from subtally.storage.scratch import materialize

_POSITION_COLUMNS = ("block", "line_no")


def _read_raw_records(
    spark: SparkSession, location: str, multi_line: bool | None
) -> DataFrame:
    """Return the ``file``, position and raw text ``value`` of each non-empty record."""
    lines = spark.read.text(location, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line_no"),
        "value",
        ((length("value") - length(replace("value", lit('"')))) % 2).alias("odd"),
    )
    if multi_line is None:
        multi_line = not lines.where("odd = 1").isEmpty()
    if multi_line:
        lines_with_parity = (
            Sequences.of(lines, ["file"], _POSITION_COLUMNS)
            .with_places(weight=col("odd"))
            .rows()
        )
        # Skip reassembly for files with an unclosed quote; their lines fail validation later.
        is_fragment = expr("length % 2 = 0 and (odd = 1 or position % 2 = 1)")
        fragments = sort_array(collect_list(struct(*_POSITION_COLUMNS, "value")))
        multiline_records = (
            lines_with_parity.where(is_fragment)
            .groupBy("file", expr("(position + 1) div 2"))
            .agg(
                fragments[0].alias("first"),
                array_join(fragments["value"], "\n").alias("value"),
            )
            .select("file", "first.block", "first.line_no", "value")
        )
        lines = union_by_name(
            [lines_with_parity.where(~is_fragment), multiline_records]
        )
    value = regexp_replace("value", r"\r\z", "").alias("value")
    return lines.select("file", *_POSITION_COLUMNS, value).where("value != ''")


def read_csv_files(
    spark: SparkSession,
    location: str,
    columns: Sequence[str],
    multi_line: bool | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return ``columns`` as strings from valid files, and each rejected ``file`` and its ``cause``.

    Rejected files also have a ``malformed`` flag, which is false if they are only missing columns.
    ``multi_line`` sets whether fields can contain line breaks; if None, an extra scan infers it.
    """
    records = _read_raw_records(spark, location, multi_line).withColumns(
        {
            "fields": split_fields(col("value")),
            "well_formed": is_well_formed(col("value")),
        }
    )
    records = materialize(records.drop("value"), "csv-records")
    files = records.groupBy("file").agg(
        min_by("fields", struct(*_POSITION_COLUMNS)).alias("header"),
        F.min(struct(*_POSITION_COLUMNS)).alias("header_at"),
        when(~bool_and("well_formed"), "broken CSV quoting")
        .when(
            expr("min(size(fields)) < max(size(fields))"),
            "records of different lengths",
        )
        .alias("fault"),
    )
    missing_columns = array_join(array_except(lit(list(columns)), "header"), ", ")
    schema_error = when(missing_columns != "", concat(lit("lacks "), missing_columns))
    files = files.select(
        "file",
        "header_at",
        col("fault").isNotNull().alias("malformed"),
        coalesce("fault", schema_error).alias("cause"),
        find_positions(columns, col("header")).alias("positions"),
    )
    files = materialize(files, "csv-files")

    valid_records = look_up(records, files.where("cause is null"), ["file"], "inner")
    valid_records = valid_records.where(struct(*_POSITION_COLUMNS) > col("header_at"))
    projection = [
        get("fields", col("positions")[i]).alias(name) for i, name in enumerate(columns)
    ]
    return valid_records.select(*projection), files.where("cause is not null").drop(
        "header_at", "positions"
    )
