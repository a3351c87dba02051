"""Parse JSON deliveries of the form ``{"events": [{...}, ...], "count": n}``."""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    exists,
    flatten,
    forall,
    from_json,
    get,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    size,
    when,
)

from subtally.functions.arrays import evaluate_once, pick, find_positions

# Parse events as maps, because a struct cannot distinguish a missing field from a null one.
_EVENT_SCHEMA = "map<string, string>"
_DOCUMENT_SCHEMA = f"struct<events: array<{_EVENT_SCHEMA}>>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def _parse_strict_json(
    text: Column, schema: str, transform: Callable[[Column], Column]
) -> Column:
    """Parse exactly one JSON value matching ``schema`` and apply ``transform``, or return null.

    ``from_json`` ignores content after the first value. To detect it, the text is embedded between
    two random keys in a wrapper object, which must contain exactly those keys after parsing.
    """
    value_key, sentinel_key = uuid4().hex, uuid4().hex
    wrapped_json = concat(
        lit(f'{{"members":{{"{value_key}":'), text, lit(f',"{sentinel_key}":null}}}}')
    )

    def transform_if_valid(wrapper: Column) -> Column:
        members = wrapper["members"]
        is_valid = wrapper["unreadable"].isNull() & (
            map_keys(members) == lit([value_key, sentinel_key])
        )
        return when(is_valid, transform(members[value_key]))

    wrapper_schema = f"members map<string, {schema}>, unreadable string"
    return evaluate_once(
        from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS),
        transform_if_valid,
    )


def _parse_events(body: Column) -> Column:
    """Parse a body's ``events`` as string maps; return null unless it is an array of objects."""

    def get_events_if_valid(document: Column) -> Column:
        events = document["events"]
        return when(forall(events, lambda event: event.isNotNull()), events)

    return _parse_strict_json(body, _DOCUMENT_SCHEMA, get_events_if_valid)


def parse_event_or_delivery(text: Column) -> Column:
    """Parse a single event or a delivery into an array of events; return null if it is neither."""

    def extract_events(fields: Column) -> Column:
        is_delivery = map_contains_key(fields, "events")
        return when(is_delivery, _parse_events(text)).when(~is_delivery, array(fields))

    return _parse_strict_json(text, _EVENT_SCHEMA, extract_events)


def _field_names(events: Column) -> Column:
    return array_distinct(flatten(F.transform(events, lambda event: map_keys(event))))


def column_names(body: Column) -> Column:
    """Return the distinct field names in a body's events, or null if it has no parsable events."""
    return evaluate_once(
        _parse_events(body), lambda events: when(size(events) > 0, _field_names(events))
    )


def decode(deliveries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each delivery, adding ``records``, ``missing_columns`` and ``malformed`` columns.

    Each record is an array of strings in ``columns`` order, with nulls for missing fields.
    ``malformed`` holds the error message if the body cannot be parsed.
    """
    events = col("events")
    first_event_keys = map_keys(get(events, 0))

    def project_records(first_event_positions: Column) -> Column:
        # Map lookups are linear, so reuse the first event's positions when the key order matches,
        # as it does for most events.
        def extract_fields(event: Column) -> Column:
            keys = map_keys(event)
            positions = when(keys == first_event_keys, first_event_positions)
            return pick(
                map_values(event), positions.otherwise(find_positions(columns, keys))
            )

        return F.transform(events, extract_fields)

    def is_missing(name: Column) -> Column:
        return (size(events) > 0) & ~exists(events, lambda e: map_contains_key(e, name))

    decoded_columns = {
        "records": evaluate_once(
            find_positions(columns, first_event_keys), project_records
        ),
        "missing_columns": F.filter(lit(list(columns)), is_missing),
        "malformed": when(
            events.isNull(), "not a JSON object with a list of event objects"
        ),
    }
    parsed_df = deliveries.withColumn("events", _parse_events(col("body")))
    return parsed_df.withColumns(decoded_columns).drop("events")
