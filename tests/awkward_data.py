"""A small, fully synthetic dataset covering the edge cases that the schemas allow.

Values are drawn from small pools, so ties, duplicates, nulls and key collisions are common. The
data is skewed: one account and one event ID each appear in a large share of the rows.
"""

import math
import random
from datetime import datetime, timedelta

from subtally import schemas
from tests.support import csv_body, delivery_row, json_body, rate_row

AMOUNTS = [6.49] * 8 + [
    0.01,
    0.06,
    119.99,
    0.0,
    -6.49,
    649.0,
    1.234567,
    None,
    math.nan,
    math.inf,
]
COUNTRIES = ["DE", "DE", "DE", "US", "NA", "de", " ", "", "unknown", None]
CURRENCIES = (
    ["EUR"] * 5 + ["USD"] * 4 + ["Euro", "euro", "usd", "GBP", "SEK", "USD ", "", None]
)
TEXTS = [
    None,
    None,
    "",
    "a",
    "Z",
    "é",
    "～",
    "\U0001f600",
    'say "hi", twice',
    "two\nlines",
]
STATUSES = ["completed"] * 6 + [
    "COMPLETED",
    "failed",
    "FAILED",
    "pending",
    "completed ",
    None,
]
PLANS = [
    "standard_monthly",
    "standard_monthly",
    "premium_monthly",
    "premium_yearly",
    "Premium_Yearly",
    "standard_yearly_to_premium_monthly",
    None,
]
A_TYPES = ["SUBSCRIPTION_RENEWED"] * 4 + [
    "SUBSCRIPTION_STARTED",
    "subscription_started",
    "SUBSCRIPTION_CANCELLED",
    "SUBSCRIPTION_PAUSED",
    None,
]
B_TYPES = ["renew"] * 4 + [
    "new",
    "NEW",
    "Cancel",
    "renew ",
    "SUBSCRIPTION_STARTED",
    None,
]

EDGE_CASE_NUMBERS = [
    "6,49",
    "2f",
    " 1 ",
    "1e2",
    "+.5",
    "7.",
    "-",
    "0x10",
    "Infinity",
    "NaN",
    "1\n",
]
EDGE_CASE_TIMESTAMPS = [
    "2025-02-30 10:00:00",
    "2025-3-9",
    "soon",
    "2025-03-09 02:30:00",
    "2025-11-02T01:30:00",
    "2025-04-06 02:30:00",
    "2025-06-01",
    "2025-06-01T00:30:00+02:00",
    "2025-06-01T10:00:00.250Z",
]


class _RecordGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def time(self):
        month_start = datetime(
            self.pick([2024, 2025]), self.pick([1, 2, 3, 4, 7, 11, 12]), 1
        )
        offset_seconds = self.pick(
            [0, 0, -0.000001, 300, 900, 900.5, 1_500_000, 2_400_000, None]
        )
        return (
            None
            if offset_seconds is None
            else month_start + timedelta(seconds=offset_seconds)
        )

    def key(self, prefix, cardinality):
        hot_keys = [f"{prefix}0"] * 5 + [None, ""]
        return self.pick(
            hot_keys + [f"{prefix}{self.random.randrange(cardinality)}"] * 13
        )

    def email(self):
        address = f"p{self.random.randrange(400)}@mail.example"
        return self.pick([address, f" {address.upper()} ", "", " "] + [None] * 8)

    def row(self, table, **overrides):
        return {name: self.pick(TEXTS) for name in table.columns} | overrides

    def a_row(self):
        return self.row(
            schemas.RAW_A_EVENTS,
            event_id=self.key("e", 900),
            event_timestamp=self.time(),
            event_type=self.pick(A_TYPES),
            customer_uuid=self.key("c", 60),
            customer_email=self.email(),
            customer_created_at=self.time(),
            country_code=self.pick(COUNTRIES),
            subscription_type=self.pick(["standard"] * 4 + ["Premium", "family", None]),
            renewal_period=self.pick(
                ["monthly"] * 4 + ["yearly", "YEARLY", "weekly", None]
            ),
            currency=self.pick(CURRENCIES),
            amount=self.pick(AMOUNTS),
            tax_amount=self.pick(AMOUNTS),
            app_version=self.pick(["5.2.0", "5.2.1", None]),
            session_id=self.key("s", 900),
            processing_status=self.pick(STATUSES),
        )

    def b_row(self):
        return self.row(
            schemas.RAW_B_EVENTS,
            id=self.key("e", 900),
            ts=self.time(),
            type=self.pick(B_TYPES),
            cid=self.key("c", 60),
            mail=self.email(),
            signup_ts=self.time(),
            ctry=self.pick(COUNTRIES),
            plan=self.pick(PLANS),
            ccy=self.pick(CURRENCIES),
            price=self.pick(AMOUNTS),
            tax=self.pick(AMOUNTS),
            tz=self.pick(["AEST", "GMT", "EST", "EST", "CET", "PST", "CST", "JST"]),
            legacy_flag=self.pick([True, False, None]),
            migrated_from=self.pick([f"c{self.random.randrange(64)}", "", None]),
            batch_id=self.pick(
                ["batch_20251129", "batch_20251130", "batch_20251201", None]
            ),
        )

    def with_rivals(self, rows, row_factory):
        """Add exact duplicates, and near-duplicates that vary two columns and mostly tie on time."""
        duplicates = []
        for row in self.random.choices(rows, k=len(rows) // 2):
            random_row = row_factory()
            changed_columns = self.random.sample(list(row), self.pick([0, 2, 2]))
            duplicates.append(
                row | {name: random_row[name] for name in changed_columns}
            )
        return rows + duplicates

    def spoilt(self, row, time_columns, numeric_columns, probability):
        if self.random.random() > probability:
            return row
        name = self.pick(time_columns + numeric_columns)
        return row | {
            name: self.pick(
                EDGE_CASE_TIMESTAMPS if name in time_columns else EDGE_CASE_NUMBERS
            )
        }

    def sent(self, history, row_factory):
        """Generate one delivery's serialized records: new, redelivered and (near-)duplicate rows."""
        rows = self.with_rivals(
            [row_factory(), row_factory(), *self.random.sample(history, 3)], row_factory
        )
        return [
            {name: _serialize_value(value) for name, value in row.items()}
            for row in rows
        ]


def _serialize_value(value):
    if isinstance(value, float) and not math.isfinite(value):
        return None
    return str(value) if isinstance(value, datetime) else value


def _generate_rates(generator):
    quotes = [
        {
            "date": generator.time(),
            "currency": generator.pick(["USD", "usd", "SEK", "EUR", "JPY", None]),
        }
        for _ in range(70)
    ]
    rate_values = [0.9, 0.912345, 1.0, 0.0855, 0.5, 0.0, None, math.nan]
    return [quote | {"rate_to_eur": generator.pick(rate_values)} for quote in quotes]


def _generate_json_bodies(generator, history):
    fields = ["event_timestamp", "customer_created_at"], ["amount", "tax_amount"]
    bodies = [
        json_body(
            [
                generator.spoilt(row, *fields, 0.06)
                for row in generator.sent(history, generator.a_row)
            ]
        )
        for _ in range(50)
    ]
    return bodies + [
        bodies[0],
        bodies[1][:-20],
        bodies[2].replace('"city"', '"town"'),
        bodies[3].replace('"city"', '"town"', 1),
        '{"events": []}',
        '{"events": [1]}',
        '{"events": [{}]}',
        '{"error": "busy"}',
        "[]",
        "",
        None,
    ]


def _generate_csv_bodies(generator, history):
    def generate_records():
        zone_override = generator.pick(
            [{}] * 8 + [{"tz": "Europe/Paris"}, {"tz": "BST"}, {"tz": "NULL"}]
        )
        first, *rest = generator.sent(history, generator.b_row)
        rows = [first | zone_override, *rest]
        return [
            generator.spoilt(row, ["ts", "signup_ts"], ["price", "tax"], 0.08)
            for row in rows
        ]

    columns = schemas.RAW_B_EVENTS.columns
    bodies = [
        csv_body(generate_records(), lineterminator=generator.pick(["\n", "\r\n"]))
        for _ in range(60)
    ]
    return bodies + [
        bodies[0],
        f"\n\r\n{bodies[1]}\n\n",
        f"{bodies[2]}too,short\n",
        f'{bodies[3]}"never closed',
        csv_body(generate_records(), [*reversed(columns), "extra, quoted"]),
        csv_body(generate_records(), columns[1:]),
        csv_body([]),
        "",
        None,
    ]


def _generate_rate_bodies():
    columns = schemas.RAW_RATES.columns
    return [
        csv_body(
            [rate_row("2025-01-01", "GBP", 1.2), rate_row("2025-02-15", "usd", 0.8)],
            columns,
        ),
        csv_body(
            [rate_row("2024-03-01", "USD", 2.0), rate_row(None, "SEK", "N/A")],
            columns[::-1],
        ),
        csv_body([rate_row("2025-03-01", "GBP", "1,2")], columns),
        csv_body([rate_row("2025-04-01", "GBP", 1.2)], columns[:2]),
        None,
    ]


def generate_edge_case_tables(seed):
    """Generate the rows of every input table."""
    generator = _RecordGenerator(seed)
    raw_a = generator.with_rivals(
        [generator.a_row() for _ in range(900)], generator.a_row
    )
    raw_b = generator.with_rivals(
        [generator.b_row() for _ in range(600)], generator.b_row
    )

    def build_deliveries(bodies):
        delivery_times = ["2025-01-01 23:59:59", "2025-01-02", "2025-12-02"]
        return [
            delivery_row(i, body, generator.pick(delivery_times))
            for i, body in enumerate(bodies)
        ]

    def to_export_row(row):
        for _ in range(2):
            time_columns = ["event_timestamp", "customer_created_at"]
            numeric_columns = ["amount", "tax_amount"]
            row = generator.spoilt(row, time_columns, numeric_columns, 0.3)
        return {
            name: None if value is None else str(value) for name, value in row.items()
        }

    return {
        schemas.RAW_A_EVENTS: raw_a,
        schemas.RAW_B_EVENTS: raw_b,
        schemas.RAW_RATES: _generate_rates(generator),
        schemas.FEED_A_PAYLOADS: build_deliveries(
            _generate_json_bodies(generator, raw_a)
        ),
        schemas.FEED_B_FILES: build_deliveries(_generate_csv_bodies(generator, raw_b)),
        schemas.RATE_FILES: build_deliveries(_generate_rate_bodies()),
        schemas.FEED_A_EXPORT: [
            to_export_row(row)
            for _ in range(30)
            for row in generator.sent(raw_a, generator.a_row)
        ],
    }
