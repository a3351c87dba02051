"""Names and schemas of the input tables and the tables shared between jobs."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
TIMESTAMP = TimestampType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()


@dataclass(frozen=True)
class Table:
    """A table's name and declared schema. Every column is nullable.

    ``replaced`` is an optional tombstone table. A stored row is logically deleted if it matches a
    tombstone on all of that table's columns.
    """

    name: str
    schema: StructType
    replaced: "Table | None" = None

    @classmethod
    def of(
        cls, name: str, replaced: "Table | None" = None, /, **columns: DataType
    ) -> "Table":
        """Declare a table with the given columns, in the given order."""
        return cls(
            name,
            StructType([StructField(*column) for column in columns.items()]),
            replaced,
        )

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def types(self) -> dict[str, DataType]:
        return {field.name: field.dataType for field in self.schema}


# Raw schema of the JSON platform (feed A), in source field order.
RAW_A_EVENTS = Table.of(
    "raw_a_events",
    event_id=STRING,
    affiliate_id=STRING,
    event_timestamp=TIMESTAMP,
    event_type=STRING,
    customer_uuid=STRING,
    customer_email=STRING,
    customer_created_at=TIMESTAMP,
    country_code=STRING,
    region=STRING,
    city=STRING,
    postal_code=STRING,
    subscription_type=STRING,
    renewal_period=STRING,
    currency=STRING,
    amount=DOUBLE,
    tax_amount=DOUBLE,
    discount_code=STRING,
    device_type=STRING,
    app_version=STRING,
    session_id=STRING,
    internal_ref=STRING,
    processing_status=STRING,
)

# Raw schema of the CSV platform (feed B), in source field order.
RAW_B_EVENTS = Table.of(
    "raw_b_events",
    id=STRING,
    ts=TIMESTAMP,
    type=STRING,
    cid=STRING,
    mail=STRING,
    signup_ts=TIMESTAMP,
    ctry=STRING,
    state=STRING,
    zip=STRING,
    plan=STRING,
    ccy=STRING,
    price=DOUBLE,
    tax=DOUBLE,
    vat_id=STRING,
    campaign_src=STRING,
    utm_medium=STRING,
    utm_campaign=STRING,
    browser=STRING,
    os=STRING,
    screen_res=STRING,
    lang=STRING,
    tz=STRING,
    legacy_flag=BOOLEAN,
    migrated_from=STRING,
    batch_id=STRING,
    row_hash=STRING,
)

# Raw schema of the exchange rate files. Rates are in EUR per unit of the currency.
RAW_RATES = Table.of("raw_rates", date=TIMESTAMP, currency=STRING, rate_to_eur=DOUBLE)

RAW_TABLES = (RAW_A_EVENTS, RAW_B_EVENTS, RAW_RATES)

# A delivery is a single unmodified response from a source.
FEED_A_PAYLOADS = Table.of(
    "feed_a_payloads", delivery_id=LONG, received_at=TIMESTAMP, body=STRING
)
FEED_B_FILES = Table("feed_b_files", FEED_A_PAYLOADS.schema)
RATE_FILES = Table("rate_files", FEED_A_PAYLOADS.schema)

FEED_A_EXPORT = Table.of("feed_a_export", **dict.fromkeys(RAW_A_EVENTS.columns, STRING))

# Tombstones for event versions superseded by merges since the last rebuild or compaction.
REPLACED_EVENTS = Table.of(
    "replaced_events",
    platform=STRING,
    event_id=STRING,
    event_timestamp=TIMESTAMP,
    write_id=LONG,
)

# The event schema that both platforms are mapped to.
UNIFIED_EVENTS = Table.of(
    "unified_events",
    REPLACED_EVENTS,
    event_id=STRING,
    event_timestamp=TIMESTAMP,
    event_type=STRING,
    customer_uuid=STRING,
    customer_email=STRING,
    customer_created_at=TIMESTAMP,
    country_code=STRING,
    region=STRING,
    city=STRING,
    postal_code=STRING,
    subscription_type=STRING,
    renewal_period=STRING,
    currency=STRING,
    amount=DOUBLE,
    tax_amount=DOUBLE,
    discount_code=STRING,
    affiliate_id=STRING,
    device_type=STRING,
    app_version=STRING,
    session_id=STRING,
    internal_ref=STRING,
    processing_status=STRING,
    platform=STRING,
)

# The same table, including the source values that cleaning modifies or drops. They are stored
# as tie-breakers for deduplicating against versions that arrive later.
EVENT_VERSIONS = Table.of(
    UNIFIED_EVENTS.name,
    REPLACED_EVENTS,
    **UNIFIED_EVENTS.types,
    sent_event_type=STRING,
    sent_country=STRING,
    sent_plan=STRING,
    sent_period=STRING,
    sent_currency=STRING,
    vat_id=STRING,
    campaign_src=STRING,
    utm_medium=STRING,
    utm_campaign=STRING,
)

# The same table, also including the metadata that a merge needs to distinguish exact duplicates
# from conflicting versions and to replace a row.
STORED_EVENTS = Table.of(
    UNIFIED_EVENTS.name,
    REPLACED_EVENTS,
    **EVENT_VERSIONS.types,
    version_hash=LONG,
    write_id=LONG,
)

CLEAN_FEED_A = Table("clean_feed_a", UNIFIED_EVENTS.schema, REPLACED_EVENTS)
CLEAN_FEED_B = Table("clean_feed_b", UNIFIED_EVENTS.schema, REPLACED_EVENTS)
CLEAN_RATES = Table("clean_rates", RAW_RATES.schema)

CLEANED_TABLES = (CLEAN_FEED_A, CLEAN_FEED_B, CLEAN_RATES, UNIFIED_EVENTS)

# Event and account IDs are only unique within a platform.
EVENT_KEY = ("platform", "event_id")
ACCOUNT_KEY = ("platform", "customer_uuid")

# Sort order for an account's events, with nulls first in both columns.
EVENT_ORDER = ("event_timestamp", "event_id")
