"""Parse CSV deliveries (RFC 4180, with a header) stored in a column.

``from_csv`` parses a single record and maps fields by position, but a body has multiple records,
quoted line breaks and its own header. Bodies are split with regular expressions instead. All
repetitions are possessive, so matching takes linear time and constant stack space at any length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    exists,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

from subtally.functions.arrays import evaluate_once, pick, find_positions

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|[^",\r\n]*+)'
_WELL_FORMED = rf"\A{_FIELD}(?:(?:,|\r?\n){_FIELD})*+\z"
_RECORD = r'(?:[^"\r\n]++|"[^"]*+")++'
_FIELD_AND_COMMA = rf"({_QUOTED}|[^,]*+),"
_FIRST_RECORD = rf"\A[\r\n]*+({_FIELD}(?:,{_FIELD})*+(?=[\r\n]|\z)|[^\r\n]*+)"


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def is_well_formed(text: Column) -> Column:
    """Check whether the text has valid CSV quoting and line breaks."""
    return text.rlike(_WELL_FORMED)


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_AND_COMMA))
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def column_names(body: Column) -> Column:
    """Parse only the first non-empty line into column names; return null if there is none."""
    header = regexp_extract(body, _FIRST_RECORD, 1)
    return evaluate_once(header, lambda line: when(line != "", split_fields(line)))


def decode(deliveries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each delivery, adding ``records``, ``missing_columns`` and ``malformed`` columns.

    Each record is an array of strings in ``columns`` order, matched by header name.
    ``malformed`` holds the error message if the body cannot be parsed.
    """
    body, lines = col("body"), col("lines")
    header = get(lines, 0)

    def project_records(positions: Column) -> Column:
        data_lines = F.filter(lines, lambda _, line_no: line_no > 0)
        return transform(data_lines, lambda line: pick(line, positions))

    has_field_count_mismatch = exists(lines, lambda line: size(line) != size(header))
    decoded_columns = {
        "records": evaluate_once(find_positions(columns, header), project_records),
        "missing_columns": array_except(lit(list(columns)), header),
        "malformed": when(~is_well_formed(body), "broken CSV quoting")
        .when(header.isNull(), "no CSV header")
        .when(
            has_field_count_mismatch, "a record's field count differs from the header's"
        ),
    }
    parsed_lines = transform(regexp_extract_all(body, lit(_RECORD), 0), split_fields)
    return (
        deliveries.withColumn("lines", parsed_lines)
        .withColumns(decoded_columns)
        .drop("lines")
    )
