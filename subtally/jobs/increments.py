"""Incremental loads of newly landed events into a warehouse, without a full rebuild.

Each job commits all its tables in one transaction. An interrupted job therefore changes nothing,
and reruns are idempotent for the events and their summaries.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, struct

from subtally.jobs.cleaned_layer import (
    match_stored_versions,
    merge_events,
    get_latest_versions,
    store_winners,
)
from subtally.jobs.raw_layer import LoadMode, load_raw
from subtally.jobs.summaries import WATERMARKS, enable_summary
from subtally.operators.cleaning import FEEDS, Feed, union_event_versions
from subtally.operators.joins import null_safe_join, look_up, semi_join_keys
from subtally.schemas import (
    EVENT_KEY,
    EVENT_VERSIONS,
    BOOLEAN,
    LONG,
    STORED_EVENTS,
    Table,
)
from subtally.session import run_concurrently
from subtally.storage.store import Draft, Snapshot, TableStore

# ``already_merged`` marks a version that was already stored or superseded when it arrived.
LATE_EVENTS = Table.of(
    "late_events", **EVENT_VERSIONS.types, version_hash=LONG, already_merged=BOOLEAN
)


def _late_raw_table(feed: Feed) -> Table:
    """Return the table of raw rows for late events, which must be excluded from rebuilds."""
    return Table(f"late_{feed.raw.name}", feed.raw.schema)


def _read_incoming_versions(landing: Snapshot) -> DataFrame:
    return get_latest_versions(
        union_event_versions(*[landing.read(feed.raw) for feed in FEEDS])
    )


def merge_landed_events(warehouse: TableStore, landing: Snapshot) -> DataFrame:
    """Merge both landed feeds into the stored events and summaries, and return the changes.

    If the warehouse keeps raw history, all landed rows are appended to it so a rebuild loses none.
    """
    with warehouse.update() as draft:
        raw_tables = [feed.raw for feed in FEEDS if draft.has(feed.raw)]
        append_raw = partial(load_raw, draft, landing, LoadMode.APPEND, raw_tables)
        steps = [
            append_raw,
            lambda: merge_events(draft, _read_incoming_versions(landing)),
        ]
        return run_concurrently(draft.spark, steps)[1]


def _with_watermark(
    events: DataFrame, snapshot: Snapshot, column_name: str
) -> DataFrame:
    platform_watermarks = snapshot.read(WATERMARKS.table).withColumnRenamed(
        "watermark", column_name
    )
    return events.join(broadcast(platform_watermarks), "platform", "left")


def _append_late_events(draft: Draft, late: DataFrame) -> None:
    version_key = [*EVENT_KEY, "event_timestamp", "version_hash"]
    existing = semi_join_keys(
        draft.read(LATE_EVENTS).select(*version_key), late.select(*EVENT_KEY)
    )
    draft.append(LATE_EVENTS, null_safe_join(late, existing, version_key, "left_anti"))


def _route_raw_rows(
    draft: Draft, landing: Snapshot, feed: Feed, late: DataFrame
) -> None:
    """Append the landed rows to the raw history, except those that would change a late event."""
    pending = late.where(~col("already_merged") & (col("platform") == feed.platform))
    # Wrap the id in a struct to make the join null-safe.
    pending = pending.select(
        struct("event_id").alias("event"), lit(True).alias("waits")
    )
    join_key = struct(col(feed.id_column).alias("event_id"))
    rows = look_up(
        landing.read(feed.raw).withColumn("event", join_key), pending, ["event"]
    )
    belongs_in_raw = col("waits").isNull() | ~feed.counts()
    draft.split(
        rows.drop("event"), belongs_in_raw, feed.raw, _late_raw_table(feed), append=True
    )


def load_after_watermark(warehouse: TableStore, landing: Snapshot) -> DataFrame:
    """Merge only the landed events that are newer than their platform's watermark.

    The rest are held in ``late_events`` until :func:`merge_late_events` is called; a rebuild
    does not include them. Returns the outcome for each event.
    """
    event_time = col("event_timestamp")
    watermark = col("old_watermark")
    is_new = event_time.isNotNull() & (watermark.isNull() | (event_time > watermark))
    with warehouse.update() as draft:
        draft.create_if_absent(STORED_EVENTS)
        draft.create_if_absent(LATE_EVENTS)
        enable_summary(draft, WATERMARKS)
        incoming = _read_incoming_versions(landing)
        matched = match_stored_versions(draft, incoming)
        events = _with_watermark(incoming, draft, "old_watermark")
        accepted = events.where(is_new).drop("old_watermark")
        superseded = null_safe_join(
            matched, accepted.select(*EVENT_KEY), EVENT_KEY, "left_semi"
        )
        events = null_safe_join(
            events, matched.select(*EVENT_KEY, "beaten"), EVENT_KEY, "left"
        )
        late = events.where(~is_new).withColumn(
            "already_merged", expr("beaten <=> false")
        )
        feeds_with_history = [feed for feed in FEEDS if draft.has(feed.raw)]
        steps = [
            partial(store_winners, draft, accepted, superseded),
            partial(_append_late_events, draft, late),
            *[
                partial(_route_raw_rows, draft, landing, feed, late)
                for feed in feeds_with_history
            ],
        ]
        run_concurrently(draft.spark, steps)

    return _with_watermark(events, warehouse, "new_watermark").select(
        *EVENT_KEY,
        "event_timestamp",
        "amount",
        is_new.alias("taken"),
        col("beaten").isNotNull().alias("already_stored"),
        "old_watermark",
        "new_watermark",
    )


def merge_late_events(warehouse: TableStore) -> DataFrame:
    """Merge all late events deferred by :func:`load_after_watermark`, and return the changes."""
    with warehouse.update() as draft:
        changes = merge_events(draft, get_latest_versions(draft.read(LATE_EVENTS)))
        draft.assign(LATE_EVENTS, [])
        for feed in FEEDS:
            if draft.has(_late_raw_table(feed)):
                draft.extend(feed.raw, draft.folders(_late_raw_table(feed)))
                draft.assign(_late_raw_table(feed), [])
    return changes
