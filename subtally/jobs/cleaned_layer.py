"""The cleaned layer: the latest version of each event, and one rate per date and currency.

Events are stored once, partitioned by platform and month. Each partition directory is shared by
its platform's cleaned table and the unified table.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    when,
)

from subtally.functions.calendar import month_label
from subtally.jobs.partitions import (
    apply_changes,
    compact,
    partitions_in,
    with_write_id,
)
from subtally.jobs.report_layer import refresh_report_view
from subtally.jobs.summaries import compact_accounts, get_enabled_summaries
from subtally.operators.cleaning import (
    CSV_FEED,
    FEEDS,
    JSON_FEED,
    Feed,
    clean_feed,
    latest_version_order,
    with_version_hash,
)
from subtally.operators.joins import (
    null_safe_join,
    semi_join_keys,
    prefilter_by_sort_key,
    split_duplicate_candidates,
    anti_join_keys,
)
from subtally.operators.rates import clean_rates
from subtally.operators.reshaping import first_per_group, union_by_name
from subtally.schemas import (
    CLEAN_RATES,
    EVENT_KEY,
    EVENT_VERSIONS,
    REPLACED_EVENTS,
    STORED_EVENTS,
)
from subtally.session import run_concurrently, splits_of_at_most
from subtally.storage.scratch import materialize
from subtally.storage.store import PARTITION_COLUMN, Draft, Snapshot, partition_of

_FILE_SORT_COLUMNS = ["event_id"]

# Each task sorts the raw events it reads, which take about eight times their Parquet size in
# memory. Spark's default split size could cause a spill to disk, adding an extra write.
SORTED_SPLIT_BYTES = 32 * 1024 * 1024


def _platform_month_partition(platform: Column | str = "platform") -> Column:
    return concat_ws("_", platform, month_label("event_timestamp"))


def store_clean_rates(draft: Draft, raw_rates: DataFrame) -> None:
    """Overwrite the cleaned rates, sorted by date descending and then by currency."""
    order = [desc_nulls_last("date"), asc_nulls_last("currency")]
    draft.replace(CLEAN_RATES, clean_rates(raw_rates).orderBy(*order))
    draft.when_published.add(refresh_report_view)


def _deduplicate_and_sort(
    feed: Feed, rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Keep each event's first version by ``order``, add ``PARTITION_COLUMN`` and sort for writing.

    Only duplicate candidates are shuffled; all other events are read and written by the same task.
    Sorting happens before normalization, which makes rows wider.
    """
    partition_expr = _platform_month_partition(lit(feed.platform))
    candidates_df, unique_df = split_duplicate_candidates(rows, keys)
    latest_df = first_per_group(candidates_df, keys, order).withColumn(
        PARTITION_COLUMN, partition_expr
    )
    events_df = union_by_name(
        [
            unique_df.withColumn(PARTITION_COLUMN, partition_expr),
            latest_df.hint("rebalance", PARTITION_COLUMN),
        ]
    )
    return events_df.sortWithinPartitions(PARTITION_COLUMN, *_FILE_SORT_COLUMNS)


def store_clean_feed(draft: Draft, feed: Feed, raw: DataFrame) -> None:
    """Overwrite a platform's cleaned table, with each file sorted by event id."""
    deduplicate = partial(_deduplicate_and_sort, feed)
    events_df = clean_feed(
        raw, feed, [*EVENT_VERSIONS.columns, PARTITION_COLUMN], pick=deduplicate
    )
    output_df = with_write_id(with_version_hash(events_df)).select(
        *STORED_EVENTS.columns, PARTITION_COLUMN
    )
    with splits_of_at_most(draft.spark, SORTED_SPLIT_BYTES):
        draft.assign(feed.cleaned, draft.write_arranged(STORED_EVENTS.name, output_df))


def rebuild_cleaned_layer(
    draft: Draft, raw_a: DataFrame, raw_b: DataFrame, raw_rates: DataFrame
) -> None:
    """Rebuild the cleaned feeds and rates, the unified events and any enabled summaries."""
    write_jobs = [
        partial(store_clean_feed, draft, JSON_FEED, raw_a),
        partial(store_clean_feed, draft, CSV_FEED, raw_b),
        partial(store_clean_rates, draft, raw_rates),
    ]
    # Set the split size here too, so the first feed to finish does not reset it for the other.
    with splits_of_at_most(draft.spark, SORTED_SPLIT_BYTES):
        run_concurrently(draft.spark, write_jobs)
    draft.assign(
        STORED_EVENTS,
        [folder for feed in FEEDS for folder in draft.folders(feed.cleaned)],
    )
    draft.assign(REPLACED_EVENTS, [])
    run_concurrently(
        draft.spark,
        [partial(summary.rebuild, draft) for summary in get_enabled_summaries(draft)],
    )


def _sync_table_locations(draft: Draft) -> None:
    """Sync each platform's table and the report view with the unified table's directories."""
    folders = draft.folders(STORED_EVENTS)
    for feed in FEEDS:
        platform_folders = [
            folder
            for folder in folders
            if partition_of(folder).split("_")[0] == feed.platform
        ]
        draft.assign(feed.cleaned, platform_folders)
    draft.when_published.add(refresh_report_view)


def get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return each event's latest incoming version, materialized for reuse during a merge."""
    latest_df = first_per_group(versions_df, EVENT_KEY, latest_version_order())
    return materialize(
        with_version_hash(latest_df.select(*EVENT_VERSIONS.columns)), "arrivals"
    )


def _break_ties(
    stored_df: DataFrame, arrivals: DataFrame, tied_df: DataFrame
) -> DataFrame:
    """Set ``beaten`` on each tied stored version by comparing the full stored and incoming rows."""
    candidates_df = semi_join_keys(
        union_by_name([stored_df, arrivals]), tied_df.select(*EVENT_KEY)
    )
    is_incoming = col("write_id").isNull()
    rank = row_number().over(
        Window.partitionBy(*EVENT_KEY).orderBy(*latest_version_order(), is_incoming)
    )
    return candidates_df.withColumn("beaten", rank > 1).where(~is_incoming)


def match_stored_versions(tables: Snapshot, arrivals: DataFrame) -> DataFrame:
    """Return the stored versions matching ``arrivals``, flagging superseded ones as ``beaten``.

    ``arrivals`` is the output of :func:`get_latest_versions`. The history scan reads only the keys,
    timestamps, version hash and the few columns that enabled summaries need for retractions. Full
    rows are read only to break timestamp ties.
    """
    summary_columns = [
        name for summary in get_enabled_summaries(tables) for name in summary.reads
    ]
    required_columns = list(dict.fromkeys([*REPLACED_EVENTS.columns, *summary_columns]))
    history_df = tables.read(STORED_EVENTS).select(*required_columns, "version_hash")
    if not tables.folders(STORED_EVENTS):
        return history_df.withColumn("beaten", lit(False))

    incoming_df = arrivals.selectExpr(
        *EVENT_KEY, "event_timestamp new_time", "version_hash new_hash"
    )
    joined_df = null_safe_join(
        prefilter_by_sort_key(history_df, arrivals, "event_id"),
        incoming_df,
        EVENT_KEY,
        "inner",
    )
    is_tied = expr("new_time <=> event_timestamp and new_hash != version_hash")
    is_newer = expr("coalesce(new_time > event_timestamp, new_time is not null)")
    matched_df = materialize(
        joined_df.select(*required_columns, when(~is_tied, is_newer).alias("beaten")),
        "rivals",
    )

    tied_df = matched_df.where("beaten is null")
    if tied_partitions := partitions_in(tied_df, _platform_month_partition()):
        resolved_df = _break_ties(
            tables.read(STORED_EVENTS, tied_partitions), arrivals, tied_df
        )
        resolved_df = materialize(resolved_df.select(matched_df.columns), "ties")
        return union_by_name([matched_df.where("beaten is not null"), resolved_df])
    return matched_df


def store_winners(draft: Draft, arrivals: DataFrame, rivals: DataFrame) -> DataFrame:
    """Upsert incoming events that are new or supersede a stored version, and return the changes."""
    unchanged_keys_df = rivals.where("not beaten").select(*EVENT_KEY)
    upserts_df = anti_join_keys(arrivals, unchanged_keys_df)
    retractions_df = rivals.where("beaten").drop("beaten").withColumn("weight", lit(-1))
    changes_df = union_by_name(
        [upserts_df.withColumn("weight", lit(1)), retractions_df]
    )
    # Summaries read the pre-merge snapshot, so all tables can be written concurrently.
    snapshot = draft.snapshot()
    write_events = partial(
        apply_changes,
        draft,
        STORED_EVENTS,
        changes_df,
        _platform_month_partition(),
        _FILE_SORT_COLUMNS,
    )
    summary_updates = [
        partial(summary.follow, draft, snapshot, changes_df)
        for summary in get_enabled_summaries(draft)
    ]
    run_concurrently(draft.spark, [write_events, *summary_updates])
    _sync_table_locations(draft)
    return changes_df


def merge_events(draft: Draft, arrivals: DataFrame) -> DataFrame:
    """Merge :func:`get_latest_versions` output into the stored events and return the changes.

    The resulting table is equivalent to a full rebuild. Stale versions and duplicates are ignored,
    so the merge is idempotent.
    """
    draft.create_if_absent(STORED_EVENTS)
    return store_winners(draft, arrivals, match_stored_versions(draft, arrivals))


def compact_cleaned_layer(draft: Draft) -> None:
    """Compact the inserts and updates from merges to speed up reads without changing results."""
    compact(draft, STORED_EVENTS, _platform_month_partition(), _FILE_SORT_COLUMNS)
    compact_accounts(draft)
    _sync_table_locations(draft)
