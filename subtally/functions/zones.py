"""Convert local times to UTC timestamps using a per-row time zone."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_utc_timestamp,
    lit,
    struct,
    to_utc_timestamp,
    when,
)

from subtally.functions.arrays import evaluate_once
from subtally.functions.calendar import SECONDS_PER_DAY, plus_seconds
from subtally.functions.parsing import parse_naive_timestamp
from subtally.functions.vocabulary import translate

# Maps the CSV platform's time zone abbreviations to IANA zones, which account for DST.
ZONE_REGIONS = {
    "AEST": "Australia/Sydney",
    "GMT": "UTC",
    "EST": "America/New_York",
    "CET": "Europe/Berlin",
    "PST": "America/Los_Angeles",
    "CST": "America/Chicago",
    "JST": "Asia/Tokyo",
}

# Java also accepts offsets, three-letter ids and SystemV names, none of which is an IANA region.
_REGION_NAME_PATTERN = r"\A(?:UTC|(?!SystemV/)[A-Za-z]++(?:/[\w+-]++)++)\z"


def resolve_zone(
    abbreviation: Column, regions: Mapping[str, str] = ZONE_REGIONS
) -> Column:
    """Return the IANA zone for an abbreviation, or null if it is unknown."""
    return translate(abbreviation, regions)


def usable_zone(name: Column) -> Column:
    """The name if it is ``UTC`` or an exact IANA region such as ``Europe/Paris``, else null."""
    probe_ts = concat(lit("2000-01-01T12:00:00 "), name).try_cast("timestamp")
    return when(name.rlike(_REGION_NAME_PATTERN) & probe_ts.isNotNull(), name)


def _to_utc_with_shifted_offset(
    shift_days: int, local_ts: Column, zone: Column
) -> Column:
    """Convert a local time to UTC using the offset ``shift_days`` later (earlier if negative)."""
    shift_seconds = shift_days * SECONDS_PER_DAY
    return plus_seconds(
        to_utc_timestamp(plus_seconds(local_ts, shift_seconds), zone), -shift_seconds
    )


def _classify_dst_transition(local_ts: Column, zone: Column) -> Column:
    """Classify a local time as skipped (DST gap) or repeated (DST overlap); null if neither.

    Spark shifts a time in a gap forward and uses the earlier offset in an overlap. So a time is in
    a gap if it does not round-trip, and in an overlap if the next day's offset also matches it.
    """
    utc_ts = to_utc_timestamp(local_ts, zone)
    alternate_utc_ts = _to_utc_with_shifted_offset(1, local_ts, zone)
    return when(from_utc_timestamp(utc_ts, zone) != local_ts, "skipped_time").when(
        (alternate_utc_ts != utc_ts)
        & (from_utc_timestamp(alternate_utc_ts, zone) == local_ts),
        "repeated_time",
    )


def localize(text: Column, zone: Column) -> Column:
    """Convert a local ISO 8601 time to UTC; null if it is invalid, nonexistent or ambiguous.

    ``zone`` must be null or valid, as returned by :func:`resolve_zone` and :func:`usable_zone`.
    """

    def to_unambiguous_utc(zoned_time: Column) -> Column:
        local_ts = zoned_time["wall_clock"]
        zone_id = zoned_time["zone"]
        is_unambiguous = _classify_dst_transition(local_ts, zone_id).isNull()
        validated_ts = when(is_unambiguous, to_utc_timestamp(local_ts, zone_id))
        # Conversions are expensive, so only run the full check near an offset transition.
        next_offset_ts = _to_utc_with_shifted_offset(1, local_ts, zone_id)
        return evaluate_once(
            _to_utc_with_shifted_offset(-1, local_ts, zone_id),
            lambda prev_offset_ts: when(
                prev_offset_ts == next_offset_ts, prev_offset_ts
            ).otherwise(validated_ts),
        )

    local_time = struct(
        parse_naive_timestamp(text).alias("wall_clock"), zone.alias("zone")
    )
    return evaluate_once(local_time, to_unambiguous_utc)


def get_local_time_error(text: Column, zone: Column) -> Column:
    """Return why :func:`localize` failed: ``bad_time``, ``skipped_time`` or ``repeated_time``.

    The result is null if the time is valid and only the zone is missing.
    """
    return evaluate_once(
        parse_naive_timestamp(text),
        lambda local_ts: when(local_ts.isNull(), "bad_time").otherwise(
            _classify_dst_transition(local_ts, zone)
        ),
    )
