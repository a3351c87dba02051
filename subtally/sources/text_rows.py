"""Row-level processing of untyped records, where an invalid field affects only its own row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    size,
    struct,
    to_json,
    trim,
    when,
)

from subtally.functions.money import finite
from subtally.functions.parsing import blank_to_null, parse_number
from subtally.functions.zones import localize, resolve_zone, usable_zone
from subtally.operators.reshaping import named
from subtally.schemas import DOUBLE
from subtally.sources.records import FEED_A, FEED_B, Source


def _text(source: Source) -> dict[str, Column]:
    null_tokens = source.wire.null_tokens
    return {name: blank_to_null(col(name), null_tokens) for name in source.raw.columns}


def cast_rows(df: DataFrame, source: Source) -> DataFrame:
    """Cast a source's columns to their declared types and pass other columns through.

    An invalid value becomes null and is listed in ``faults``, an array of ``column_name``,
    ``raw_value`` and ``reason``. A row with errors keeps its original text in the ``sent`` struct.
    """
    extra_columns = [name for name in df.columns if name not in source.raw.columns]
    text_fields = {name: col(f"text.{name}") for name in source.raw.columns}

    def build_error(name: str, reason: Column) -> Column:
        details = {
            "column_name": lit(name),
            "raw_value": text_fields[name],
            "reason": reason,
        }
        return struct(*named(details))

    reasons = source.faults(text_fields, col("typed"))
    errors = F.filter(
        array(*[build_error(name, reason) for name, reason in reasons.items()]),
        lambda error: error["reason"].isNotNull(),
    )
    raw_record = when(size("faults") > 0, struct(*source.raw.columns))
    return (
        df.withColumn("text", struct(*named(_text(source))))
        .withColumn("typed", struct(*named(source.typed(text_fields))))
        .withColumn("faults", errors)
        .select(*extra_columns, "typed.*", "faults", raw_record.alias("sent"))
    )


def localize_leniently(records_df: DataFrame) -> DataFrame:
    """Convert the CSV platform's local times to UTC, accepting zone abbreviations or full names.

    A time that cannot be converted becomes null and does not cause a rejection.
    """
    text_fields = _text(FEED_B)
    timestamps = {
        name: localize(text_fields[name], col("zone")) for name in ("ts", "signup_ts")
    }
    return (
        records_df.withColumn(
            "zone_name", coalesce(resolve_zone(text_fields["tz"]), text_fields["tz"])
        )
        .withColumn("zone", usable_zone(col("zone_name")))
        .select(
            "delivery_id",
            "record_no",
            text_fields["id"].alias("id"),
            "zone_name",
            *named(timestamps),
        )
    )


def export_to_json(export_df: DataFrame) -> DataFrame:
    """Serialize each row of the JSON platform's text export as a JSON line in ``event_json``.

    An amount becomes a JSON number if it parses as a finite number, and stays a string otherwise.
    The ``amount`` and ``amount_text`` columns, and their tax equivalents, show which type was used.
    """
    json_fields = {name: col(name) for name in FEED_A.raw.columns}
    output_columns = {"event_id": col("event_id")}
    for name in (name for name, dtype in FEED_A.raw.types.items() if dtype == DOUBLE):
        number = finite(parse_number(trim(name)))
        json_fields[name] = coalesce(number.cast("variant"), col(name).cast("variant"))
        output_columns |= {
            name: number,
            f"{name}_text": when(number.isNull(), col(name)),
        }
    event_json = to_json(struct(*named(json_fields)), {"ignoreNullFields": "false"})
    return export_df.select(*named(output_columns), event_json.alias("event_json"))
