"""Helpers for building test inputs and comparing results. Test timestamps are naive UTC."""

import csv
import io
import json
import math
from datetime import datetime, timezone
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from subtally import schemas
from subtally.functions.vocabulary import PLATFORM_A, RENEWED

INPUT_TABLES = (
    *schemas.RAW_TABLES,
    schemas.FEED_A_PAYLOADS,
    schemas.FEED_B_FILES,
    schemas.RATE_FILES,
    schemas.FEED_A_EXPORT,
)

# Hot-key row threshold, set low enough that the test data has many hot keys.
FEW_ROWS = 12


def at(text):
    return text and datetime.fromisoformat(text)


def a_row(event_id, event_time, **overrides):
    """Build a raw JSON feed row, defaulting to a completed monthly subscription start for 10 EUR."""
    defaults = {
        "event_type": "SUBSCRIPTION_STARTED",
        "customer_uuid": "u1",
        "country_code": "DE",
        "subscription_type": "standard",
        "renewal_period": "monthly",
        "currency": "EUR",
        "amount": 10.0,
        "processing_status": "completed",
    }
    return (
        {"event_id": event_id, "event_timestamp": at(event_time)} | defaults | overrides
    )


def b_row(event_id, event_time, **overrides):
    """Build a raw CSV feed row, defaulting to a monthly subscription start for 10 USD."""
    defaults = {
        "type": "new",
        "cid": "c1",
        "ctry": "US",
        "plan": "standard_monthly",
        "ccy": "USD",
        "price": 10.0,
        "tz": "GMT",
    }
    return {"id": event_id, "ts": at(event_time)} | defaults | overrides


def rate_row(date, currency, rate):
    return {"date": at(date), "currency": currency, "rate_to_eur": rate}


def event_row(event_id, event_time, event_type=RENEWED, **overrides):
    """Build a cleaned event row."""
    return (
        a_row(event_id, event_time, event_type=event_type, platform=PLATFORM_A)
        | overrides
    )


def delivery_row(delivery_id, body, received_at="2026-01-01"):
    return {"delivery_id": delivery_id, "received_at": at(received_at), "body": body}


def json_body(rows):
    empty_record = dict.fromkeys(schemas.RAW_A_EVENTS.columns, "")
    return json.dumps(
        {"events": [empty_record | row for row in rows], "count": len(rows)},
        default=str,
    )


def csv_body(rows, columns=tuple(schemas.RAW_B_EVENTS.columns), **csv_options):
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore", **csv_options)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def _to_arrow_table(table, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def create_df(spark, table, rows):
    """Create a DataFrame with the table's schema, filling missing fields with null."""
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def add_file(data_dir, table, rows):
    """Add one Parquet file to an input table."""
    table_dir = Path(data_dir) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), table_dir / f"{uuid4().hex}.parquet")


def write_dataset(data_dir, rows_by_table):
    """Write all input tables; those not in ``rows_by_table`` are empty."""
    for table in INPUT_TABLES:
        add_file(data_dir, table, rows_by_table.get(table, []))
    return str(data_dir)


def local_path(location):
    return Path(location.removeprefix("file:"))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts, preserving row order."""
    return [
        {name: _normalize_value(v) for name, v in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def _sort_key(row):
    def value_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, round(value, 5))
        return (0, 0) if value is None else (1, value)

    return [value_key(value) for value in row]


def values(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the input tables and return the rows as dicts."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            path = Path(data_dir) / f"{table.name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(table.name)
        cursor = conn.execute(sql)
        columns = [column[0] for column in cursor.description]
        return [
            dict(zip(columns, map(_normalize_value, row))) for row in cursor.fetchall()
        ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts are equal, ignoring row order and floating-point error."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not actual:
        return
    assert (
        actual[0].keys() == expected[0].keys()
    ), f"{list(actual[0])} != {list(expected[0])}"
    # Sort by non-float columns first so that rounding differences cannot misalign the rows.
    columns = sorted(
        actual[0], key=lambda name: any(isinstance(r[name], float) for r in actual)
    )

    def sort_rows(rows):
        return sorted(([row[name] for name in columns] for row in rows), key=_sort_key)

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}\n{actual_row}\n{expected_row}"
