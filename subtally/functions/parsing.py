"""Strict parsers for string columns. Each parser returns null for invalid input.

Spark's casts are too lenient for amounts and timestamps (they accept ``2f`` as a number and
``2026-1-5`` as a date), so values are validated against a regex before casting.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, regexp_replace, when

# Strings treated as null in a CSV field.
CSV_NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_NAIVE_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}(?:{_TIME_PATTERN})?\z"
_OFFSET_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_OFFSET_PATTERN}\z"
_DATE_LENGTH = len("yyyy-mm-dd")
_MINUTE_LENGTH = len("yyyy-mm-dd hh:mm")


def blank_to_null(text: Column, null_tokens: Sequence[str] = ("",)) -> Column:
    """Replace exact matches of ``null_tokens`` with null. Whitespace is not trimmed."""
    return when(~text.isin(*null_tokens), text)


def parse_number(text: Column) -> Column:
    """Parse a number with an optional sign, decimal point and exponent as a double."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_flag(text: Column) -> Column:
    """Parse ``true`` or ``false``, ignoring case. A cast would also accept ``yes`` and ``0``."""
    return when(text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast("boolean"))


def parse_naive_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime without an offset, interpreting it as UTC."""
    length = F.length(text)
    utc_suffix = (
        when(length == _DATE_LENGTH, "T00:00:00Z")
        .when(length == _MINUTE_LENGTH, ":00Z")
        .otherwise("Z")
    )
    return when(
        text.rlike(_NAIVE_TIMESTAMP_PATTERN),
        concat(text, utc_suffix).try_cast("timestamp"),
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime, assuming UTC unless it includes an offset."""
    # Spark's cast only accepts an offset when seconds are present.
    with_seconds = regexp_replace(text, rf"\A(.{{{_MINUTE_LENGTH}}})(?!:)", "$1:00")
    return when(
        text.rlike(_OFFSET_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp")
    ).otherwise(parse_naive_timestamp(text))
