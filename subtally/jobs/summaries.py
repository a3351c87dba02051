"""Incrementally maintained summary tables over the unified events.

Summaries are optional. Once one is enabled, every job that changes the events updates it in the
same transaction, so the two are always consistent.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc_nulls_last, lit

from subtally.functions.calendar import month_label
from subtally.functions.money import EUR_VALUE_TYPE, MAX_EXACT_AMOUNT
from subtally.jobs.partitions import (
    apply_changes,
    compact,
    get_added_rows,
    get_removed_rows,
    partitions_in,
    write_partitions,
)
from subtally.operators.cleaning import FEEDS
from subtally.operators.joins import null_safe_join, semi_join_keys
from subtally.operators.lifecycle import LIFECYCLE_INPUT_COLUMNS, account_states
from subtally.operators.rates import with_report_month
from subtally.operators.report import (
    REPORT_INPUT_COLUMNS,
    REPORT_KEY,
    TOTAL_COUNTS,
    convert_totals,
    currency_totals,
    format_report_totals,
)
from subtally.operators.reshaping import first_per_group, union_by_name
from subtally.schemas import (
    ACCOUNT_KEY,
    CLEAN_RATES,
    EVENT_KEY,
    EVENT_ORDER,
    TIMESTAMP,
    LONG,
    DOUBLE,
    STRING,
    UNIFIED_EVENTS,
    Table,
)
from subtally.session import run_concurrently
from subtally.storage.scratch import materialize
from subtally.storage.store import Draft, Snapshot

logger = logging.getLogger(__name__)

# The report's eight columns, followed by the unrounded totals needed for incremental updates.
STORED_REPORT = Table.of(
    "stored_report",
    report_month=TIMESTAMP,
    platform=STRING,
    subscription_type=STRING,
    country=STRING,
    acquisitions=LONG,
    renewals=LONG,
    cancellations=LONG,
    mrr_eur=DOUBLE,
    events=LONG,
    priced_events=LONG,
    annual_eur=EUR_VALUE_TYPE,
    annual_eur_rough=DOUBLE,
)
_UNROUNDED_COLUMNS = ("annual_eur", "annual_eur_rough")

REPLACED_STATES = Table.of(
    "replaced_states",
    platform=STRING,
    customer_uuid=STRING,
    event_timestamp=TIMESTAMP,
    write_id=LONG,
)

ACCOUNT_STATES = Table.of(
    "account_states",
    REPLACED_STATES,
    platform=STRING,
    customer_uuid=STRING,
    status=STRING,
    event_id=STRING,
    event_timestamp=TIMESTAMP,
    subscription_type=STRING,
    renewal_period=STRING,
    paid_through_month=TIMESTAMP,
)
_STORED_STATES = Table.of(
    ACCOUNT_STATES.name, REPLACED_STATES, **ACCOUNT_STATES.types, write_id=LONG
)
_STATE_SORT_COLUMNS = ["customer_uuid"]

PLATFORM_WATERMARKS = Table.of("watermarks", platform=STRING, watermark=TIMESTAMP)


@dataclass(frozen=True)
class Summary:
    """A summary table with its full (``rebuild``) and incremental (``follow``) refresh functions.

    ``follow`` receives the transaction, the snapshot before the changes, and the changes, whose
    removed rows include the event columns listed in ``reads``.
    """

    table: Table
    rebuild: Callable[[Draft], None]
    follow: Callable[[Draft, Snapshot, DataFrame], None]
    reads: Sequence[str] = ()


def _apply_event_changes(
    before: Snapshot, changes: DataFrame, months: Collection[str] | None = None
) -> DataFrame:
    """Return the events with the changes applied, optionally limited to the given months."""
    added, partitions = get_added_rows(changes), None
    if months is not None:
        added = added.where(month_label("event_timestamp").isin(*months))
        partitions = [f"{feed.platform}_{month}" for feed in FEEDS for month in months]
    stored = before.read(UNIFIED_EVENTS, partitions)
    unchanged = null_safe_join(
        stored, get_removed_rows(changes).select(*EVENT_KEY), EVENT_KEY, "left_anti"
    )
    return union_by_name([unchanged, added.select(*UNIFIED_EVENTS.columns)])


def _write_report(draft: Draft, totals: DataFrame) -> list[str]:
    rows = format_report_totals(
        totals, extra=["events", "priced_events", *_UNROUNDED_COLUMNS]
    )
    return write_partitions(draft, STORED_REPORT, rows, month_label("report_month"))


def _rebuild_report(draft: Draft) -> None:
    totals = convert_totals(
        currency_totals(draft.read(UNIFIED_EVENTS)), draft.read(CLEAN_RATES)
    )
    draft.assign(STORED_REPORT, _write_report(draft, totals))


def _get_affected_months(changes: DataFrame) -> dict[str, bool]:
    """Map each affected month to whether its changes include an amount too large to be exact."""
    has_inexact_amount = count_if(F.abs("amount") >= MAX_EXACT_AMOUNT) > 0
    return dict(
        changes.groupBy(month_label("event_timestamp"))
        .agg(has_inexact_amount)
        .collect()
    )


def _write_restated_report(
    draft: Draft, stored: DataFrame, changes: DataFrame
) -> list[str]:
    delta = convert_totals(
        currency_totals(changes, col("weight")), draft.read(CLEAN_RATES)
    )
    months = with_report_month(changes).select("report_month").distinct()
    affected_rows = null_safe_join(stored, months, months.columns, "left_semi")
    sums = [F.sum(name).alias(name) for name in (*TOTAL_COUNTS, *_UNROUNDED_COLUMNS)]
    totals = union_by_name([affected_rows, delta]).groupBy(*REPORT_KEY).agg(*sums)
    return _write_report(draft, totals.where(col("events") > 0))


def _restate_report(draft: Draft, before: Snapshot, changes: DataFrame) -> None:
    """Apply the changes as deltas to the affected months, without reading any other events.

    The exception is a month with a value too large to be exact. Subtracting it from a double would
    leave a residual rounding error, so such a month is recomputed from its events.
    """
    stored = before.read(STORED_REPORT)
    steps = [
        partial(_write_restated_report, draft, stored, changes),
        partial(_get_affected_months, changes),
        partial(
            partitions_in,
            stored.where("annual_eur_rough != 0"),
            month_label("report_month"),
        ),
    ]
    folders, months, previously_inexact = run_concurrently(draft.spark, steps)
    draft.extend(STORED_REPORT, folders, dropping=months)
    if inexact_months := [
        month
        for month, inexact in months.items()
        if inexact or month in previously_inexact
    ]:
        totals = currency_totals(_apply_event_changes(before, changes, inexact_months))
        folders = _write_report(draft, convert_totals(totals, draft.read(CLEAN_RATES)))
        draft.extend(STORED_REPORT, folders, dropping=inexact_months)
    logger.info("Restated %d months of the stored report", len(months))


def _latest_per_account(states: DataFrame) -> DataFrame:
    latest = first_per_group(states, ACCOUNT_KEY, [*map(desc_nulls_last, EVENT_ORDER)])
    return latest.select(*ACCOUNT_STATES.columns)


def _last_event_month_partition() -> Column:
    """Partition by last event month, so dormant accounts stay in old, untouched partitions."""
    return month_label("event_timestamp")


def _rebuild_accounts(draft: Draft) -> None:
    states = _latest_per_account(account_states(draft.read(UNIFIED_EVENTS)))
    folders = write_partitions(
        draft,
        _STORED_STATES,
        states,
        _last_event_month_partition(),
        _STATE_SORT_COLUMNS,
    )
    draft.assign(ACCOUNT_STATES, folders)
    draft.assign(REPLACED_STATES, [])


def _update_accounts(draft: Draft, before: Snapshot, changes: DataFrame) -> None:
    """Upsert each affected account's latest state, from its stored state and the new events.

    A correction never moves an event back in time, so an account's history is only needed if the
    event that set its state was reassigned to another account or is no longer a lifecycle event.
    """
    affected_keys = materialize(
        account_states(changes).select(*ACCOUNT_KEY).distinct(), "touched"
    )
    stored = materialize(
        semi_join_keys(before.read(_STORED_STATES), affected_keys), "accounts"
    )
    replaced = get_removed_rows(changes).select(*EVENT_KEY)
    incoming = account_states(get_added_rows(changes))
    candidates = [null_safe_join(stored, replaced, EVENT_KEY, "left_anti"), incoming]

    join_keys = [*ACCOUNT_KEY, "event_id"]
    corrected = null_safe_join(stored, replaced, EVENT_KEY, "left_semi")
    unresolved = null_safe_join(
        corrected, incoming.select(*join_keys), join_keys, "left_anti"
    )
    if not unresolved.isEmpty():
        history = account_states(_apply_event_changes(before, changes))
        candidates.append(semi_join_keys(history, unresolved.select(*ACCOUNT_KEY)))
    latest = _latest_per_account(union_by_name(candidates))
    state_changes = union_by_name(
        [stored.withColumn("weight", lit(-1)), latest.withColumn("weight", lit(1))]
    )
    apply_changes(
        draft,
        _STORED_STATES,
        state_changes,
        _last_event_month_partition(),
        _STATE_SORT_COLUMNS,
    )


def compact_accounts(draft: Draft) -> None:
    """Compact the account states to remove replaced rows, if that summary is enabled."""
    if draft.has(ACCOUNT_STATES):
        compact(
            draft, _STORED_STATES, _last_event_month_partition(), _STATE_SORT_COLUMNS
        )


def _store_watermarks(draft: Draft, events: DataFrame) -> None:
    watermarks = events.groupBy("platform").agg(
        F.max("event_timestamp").alias("watermark")
    )
    draft.replace(PLATFORM_WATERMARKS, watermarks)


def _rebuild_watermarks(draft: Draft) -> None:
    _store_watermarks(draft, draft.read(UNIFIED_EVENTS))


def _advance_watermarks(draft: Draft, before: Snapshot, changes: DataFrame) -> None:
    """Advance the watermarks. They are monotonic, as no version is replaced by an older one."""
    previous = before.read(PLATFORM_WATERMARKS).withColumnRenamed(
        "watermark", "event_timestamp"
    )
    _store_watermarks(draft, union_by_name([previous, get_added_rows(changes)]))


REPORT = Summary(STORED_REPORT, _rebuild_report, _restate_report, REPORT_INPUT_COLUMNS)
ACCOUNTS = Summary(
    ACCOUNT_STATES, _rebuild_accounts, _update_accounts, LIFECYCLE_INPUT_COLUMNS
)
WATERMARKS = Summary(PLATFORM_WATERMARKS, _rebuild_watermarks, _advance_watermarks)


def get_enabled_summaries(tables: Snapshot) -> list[Summary]:
    """Return the summaries that are enabled in a warehouse."""
    return [
        summary
        for summary in (REPORT, ACCOUNTS, WATERMARKS)
        if tables.has(summary.table)
    ]


def enable_summary(draft: Draft, summary: Summary) -> None:
    """Build a summary from the currently stored events, unless it already exists."""
    if draft.has(summary.table):
        return
    if draft.folders(UNIFIED_EVENTS):
        summary.rebuild(draft)
    else:
        draft.create_if_absent(summary.table)
