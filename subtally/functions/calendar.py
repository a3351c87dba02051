"""Calendar functions for UTC days, months and quarters.

``date_trunc`` depends on the session time zone. These functions use the epoch day instead, so a
report has the same month boundaries in every session.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_from_unix_date,
    floor,
    left,
    length,
    lit,
    month,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    year,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
EPOCH_YEAR = 1970


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def _utc_midnight(date: Column) -> Column:
    return timestamp_seconds(unix_date(date).cast("long") * SECONDS_PER_DAY)


def day_start(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC day."""
    return _utc_midnight(utc_date(instant))


def month_start(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC month."""
    return _utc_midnight(trunc(utc_date(instant), "month"))


def quarter_start(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC quarter."""
    return _utc_midnight(trunc(utc_date(instant), "quarter"))


def month_number(instant: Column | str) -> Column:
    """Return the number of UTC months since January 1970; consecutive months differ by one."""
    date = utc_date(instant)
    return (year(date) - EPOCH_YEAR) * 12 + month(date) - 1


def month_start_from_number(month_index: Column | str) -> Column:
    """Convert a :func:`month_number` value to the timestamp at the start of that month."""
    return _utc_midnight(add_months(date_from_unix_date(lit(0)), month_index))


def month_label(instant: Column | str) -> Column:
    """Format the UTC month as a path-safe label such as ``2025-03``, or ``undated`` if null."""
    date_str = utc_date(instant).cast("string")
    return coalesce(left(date_str, length(date_str) - len("-dd")), lit("undated"))


def epoch_seconds(instant: Column | str) -> Column:
    """Return the seconds since the Unix epoch, including the fractional part."""
    return unix_micros(instant) / MICROS_PER_SECOND


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def plus_seconds(instant: Column, seconds: int) -> Column:
    """Add a fixed number of seconds to a timestamp."""
    return timestamp_micros(unix_micros(instant) + seconds * MICROS_PER_SECOND)
