"""Clean and deduplicate the raw events of both platforms.

Each feed is renamed to a common schema, deduplicated to the latest version of each event, and only
then normalized to the shared vocabulary. Ties between versions are broken on the raw values, so
the result does not depend on row order.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    expr,
    lit,
    lower,
    upper,
)

from subtally import schemas
from subtally.functions import vocabulary as words
from subtally.functions.money import finite
from subtally.operators.reshaping import first_per_group, union_by_name
from subtally.schemas import EVENT_VERSIONS, UNIFIED_EVENTS, Table

# Versions with the same timestamp are sorted by these columns, ascending with nulls last, and the
# first is kept. This matches the column order of both feeds; each has only a subset of the columns.
TIE_BREAK_COLUMNS = (
    "affiliate_id",
    "sent_event_type",
    "customer_uuid",
    "customer_email",
    "customer_created_at",
    "sent_country",
    "region",
    "city",
    "postal_code",
    "sent_plan",
    "sent_period",
    "sent_currency",
    "amount",
    "tax_amount",
    "discount_code",
    "vat_id",
    "campaign_src",
    "utm_medium",
    "utm_campaign",
    "device_type",
    "app_version",
    "session_id",
    "internal_ref",
)

# Maps each normalized column to the last tie-break column it can depend on.
_NORMALIZATION_INPUTS = {
    "event_type": "sent_event_type",
    "country_code": "sent_country",
    "subscription_type": "sent_plan",
    "renewal_period": "sent_period",
    "currency": "sent_currency",
}


@dataclass(frozen=True)
class Feed:
    """Mapping from one platform's raw table to the shared event schema.

    ``renames`` maps raw column names to common ones, ``counts`` returns the filter for rows to
    include, and ``translations`` derives the remaining shared columns from the renamed ones.
    """

    platform: str
    raw: Table
    cleaned: Table
    renames: Mapping[str, str]
    counts: Callable[[], Column]
    translations: Callable[[], dict[str, Column]]

    @property
    def id_column(self) -> str:
        """The name of the raw column that maps to ``event_id``."""
        return {common: raw for raw, common in self.renames.items()}.get(
            "event_id", "event_id"
        )


def _normalize_feed_a() -> dict[str, Column]:
    return {
        "event_type": upper("sent_event_type"),
        "country_code": words.default_country(col("sent_country")),
        "subscription_type": lower("sent_plan"),
        "renewal_period": lower("sent_period"),
        "currency": words.normalize_currency(
            col("sent_currency"), words.FEED_A_CURRENCY_ALIASES
        ),
        "processing_status": lit(words.COMPLETED),
    }


def _normalize_feed_b() -> dict[str, Column]:
    return {
        "event_type": words.map_event_type(
            col("sent_event_type"), words.FEED_B_EVENT_TYPES
        ),
        "country_code": words.default_country(col("sent_country")),
        "subscription_type": words.extract_plan_keyword(col("sent_plan"), words.TIERS),
        "renewal_period": words.extract_plan_keyword(col("sent_plan"), words.PERIODS),
        "currency": upper("sent_currency"),
        "processing_status": lit(words.COMPLETED.lower()),
    }


JSON_FEED = Feed(
    platform=words.PLATFORM_A,
    raw=schemas.RAW_A_EVENTS,
    cleaned=schemas.CLEAN_FEED_A,
    renames={
        "event_type": "sent_event_type",
        "country_code": "sent_country",
        "subscription_type": "sent_plan",
        "renewal_period": "sent_period",
        "currency": "sent_currency",
    },
    counts=lambda: words.has_status(words.COMPLETED),
    translations=_normalize_feed_a,
)

CSV_FEED = Feed(
    platform=words.PLATFORM_B,
    raw=schemas.RAW_B_EVENTS,
    cleaned=schemas.CLEAN_FEED_B,
    renames={
        "id": "event_id",
        "ts": "event_timestamp",
        "type": "sent_event_type",
        "cid": "customer_uuid",
        "mail": "customer_email",
        "signup_ts": "customer_created_at",
        "ctry": "sent_country",
        "state": "region",
        "zip": "postal_code",
        "plan": "sent_plan",
        "ccy": "sent_currency",
        "price": "amount",
        "tax": "tax_amount",
        "browser": "device_type",
    },
    counts=lambda: lit(True),
    translations=_normalize_feed_b,
)

FEEDS = (JSON_FEED, CSV_FEED)


def _to_common_schema(raw_df: DataFrame, feed: Feed) -> DataFrame:
    renamed = raw_df.where(feed.counts()).withColumnsRenamed(dict(feed.renames))
    return renamed.withColumns(
        {name: finite(col(name)) for name in ("amount", "tax_amount")}
    )


def _normalize_columns(df: DataFrame, feed: Feed, columns: Sequence[str]) -> DataFrame:
    derived = feed.translations() | {"platform": lit(feed.platform)}
    available = {*df.columns, *derived}
    missing = dict.fromkeys(sorted(set(columns) - available), lit(None).cast("string"))
    return df.withColumns(derived | missing).select(*columns)


def latest_version_order(tie_break: Sequence[str] = TIE_BREAK_COLUMNS) -> list[Column]:
    """Return the sort order that puts the latest version of an event first."""
    return [desc_nulls_last("event_timestamp"), *map(asc_nulls_last, tie_break)]


def with_version_hash(versions: DataFrame) -> DataFrame:
    """Add ``version_hash``, which is equal for versions that match on all tie-break columns."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(f"{name}, {name} is null" for name in TIE_BREAK_COLUMNS)
    return versions.withColumn("version_hash", expr(f"xxhash64({hash_inputs})"))


def required_tie_break_columns(columns: Sequence[str]) -> Sequence[str]:
    """Return the prefix of the tie-break columns needed to make ``columns`` deterministic.

    Versions that tie on this prefix have the same values for ``columns``. Pruning the rest keeps
    the long free-text columns out of the scan and the shuffle.
    """
    required = {_NORMALIZATION_INPUTS.get(name, name) for name in columns}
    positions = [
        pos for pos, name in enumerate(TIE_BREAK_COLUMNS, start=1) if name in required
    ]
    return TIE_BREAK_COLUMNS[: max(positions, default=0)]


def union_event_versions(raw_a: DataFrame, raw_b: DataFrame) -> DataFrame:
    """Filter both feeds and union them in the stored event schema. Supports streaming inputs."""
    return union_by_name(
        _normalize_columns(
            _to_common_schema(raw_df, feed), feed, EVENT_VERSIONS.columns
        )
        for raw_df, feed in zip((raw_a, raw_b), FEEDS)
    )


def clean_feed(
    raw_df: DataFrame,
    feed: Feed,
    columns: Sequence[str] = tuple(UNIFIED_EVENTS.columns),
    per: Sequence[str] = (),
    pick: Callable[
        [DataFrame, Sequence[str], Sequence[Column]], DataFrame
    ] = first_per_group,
) -> DataFrame:
    """Return the latest version of each event in a feed, treating null IDs as a single event.

    The feed's filter runs before deduplication, so a newer failed payment does not hide an older
    completed one. Request only the ``columns`` you need to reduce the size of the single shuffle.
    ``per`` adds columns to the deduplication key.
    ``pick`` must return the same rows as :func:`first_per_group`, but may use a different layout.
    """
    df = _to_common_schema(raw_df, feed)
    tie_break = [
        name for name in required_tie_break_columns(columns) if name in df.columns
    ]
    latest = pick(df, ["event_id", *per], latest_version_order(tie_break))
    return _normalize_columns(latest, feed, columns)


def get_latest_raw_records(
    raw_df: DataFrame,
    feed: Feed,
    columns: Sequence[str],
    per: Sequence[str] = (),
    then: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate like :func:`clean_feed`, breaking ties on all raw columns, then on ``then``."""
    source_columns = [feed.renames.get(name, name) for name in feed.raw.columns]
    order = [*latest_version_order(source_columns), *then]
    latest = first_per_group(_to_common_schema(raw_df, feed), ["event_id", *per], order)
    return _normalize_columns(latest, feed, columns)


def unify_feeds(
    raw_a: DataFrame,
    raw_b: DataFrame,
    columns: Sequence[str] = tuple(UNIFIED_EVENTS.columns),
) -> DataFrame:
    """Clean and union both feeds. Event IDs are not deduplicated across platforms."""
    return union_by_name(
        [clean_feed(raw_a, JSON_FEED, columns), clean_feed(raw_b, CSV_FEED, columns)]
    )
