"""The three source definitions, with the rules for casting and validating their text records."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, when

from subtally import schemas
from subtally.functions.parsing import (
    CSV_NULL_TOKENS,
    parse_flag,
    parse_instant,
    parse_number,
)
from subtally.functions.zones import get_local_time_error, localize, resolve_zone
from subtally.schemas import BOOLEAN, TIMESTAMP, DOUBLE, Table
from subtally.sources import csv_bodies, files, json_bodies

Fields = Mapping[str, Column]


@dataclass(frozen=True)
class WireFormat:
    """The readers for a format's payloads and bulk files, and the tokens it treats as null."""

    decode: Callable[[DataFrame, Sequence[str]], DataFrame]
    column_names: Callable[[Column], Column]
    read_files: Callable[[SparkSession, str, Table, bool | None], DataFrame]
    null_tokens: Sequence[str]


JSON = WireFormat(
    json_bodies.decode, json_bodies.column_names, files.read_json_rows, ("",)
)
CSV = WireFormat(
    csv_bodies.decode, csv_bodies.column_names, files.read_csv_rows, CSV_NULL_TOKENS
)


@dataclass(frozen=True)
class Source:
    """An upstream system that sends deliveries.

    For a source that sends local timestamps, ``zone_column`` names the time zone field.
    Without it, timestamps are UTC unless they include an offset.
    """

    name: str
    deliveries: Table
    raw: Table
    wire: WireFormat
    time_column: str
    zone_column: str | None = None

    @property
    def landing(self) -> Table:
        """The landing table: delivery ID and record position, followed by the raw columns."""
        return Table.of(
            self.raw.name,
            delivery_id=schemas.LONG,
            record_no=schemas.INT,
            **self.raw.types
        )

    def typed(self, text_fields: Fields) -> dict[str, Column]:
        """Cast each field to its declared type. Invalid values become null."""
        parsers = {TIMESTAMP: parse_instant, DOUBLE: parse_number, BOOLEAN: parse_flag}
        if self.zone_column:
            zone = resolve_zone(text_fields[self.zone_column])
            parsers[TIMESTAMP] = lambda local_time: localize(local_time, zone)
        return {
            name: (
                parsers[dtype](text_fields[name])
                if dtype in parsers
                else text_fields[name]
            )
            for name, dtype in self.raw.types.items()
        }

    def faults(
        self, text_fields: Fields, typed_fields: Fields | Column
    ) -> dict[str, Column]:
        """Return an error reason for each validated field, or null where the value is valid."""
        reasons = {
            TIMESTAMP: lambda _: lit("bad_time"),
            DOUBLE: lambda _: lit("bad_number"),
        }
        zone_error = {}
        if self.zone_column:
            zone = resolve_zone(text_fields[self.zone_column])
            reasons[TIMESTAMP] = lambda local_time: get_local_time_error(
                local_time, zone
            )
            zone_error = {self.zone_column: when(zone.isNull(), "bad_zone")}
        value_errors = {
            name: when(
                typed_fields[name].isNull() & text_fields[name].isNotNull(),
                reasons[dtype](text_fields[name]),
            )
            for name, dtype in self.raw.types.items()
            if dtype in reasons
        }
        return value_errors | zone_error


FEED_A = Source(
    "feed_a", schemas.FEED_A_PAYLOADS, schemas.RAW_A_EVENTS, JSON, "event_timestamp"
)
FEED_B = Source(
    "feed_b", schemas.FEED_B_FILES, schemas.RAW_B_EVENTS, CSV, "ts", zone_column="tz"
)
RATES = Source("rates", schemas.RATE_FILES, schemas.RAW_RATES, CSV, "date")

EVENT_SOURCES = (FEED_A, FEED_B)
SOURCES = (FEED_A, FEED_B, RATES)
