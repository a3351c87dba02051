"""Canonical values and normalization helpers for platforms, event types, plans and currencies."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, upper, when

# Values of the platform column for the JSON platform and the CSV platform.
PLATFORM_A = "apfel"
PLATFORM_B = "fenster"

# Subscription lifecycle event types, and the mapping from the CSV platform's event types.
STARTED = "SUBSCRIPTION_STARTED"
RENEWED = "SUBSCRIPTION_RENEWED"
CANCELLED = "SUBSCRIPTION_CANCELLED"
LIFECYCLE_TYPES = (STARTED, RENEWED, CANCELLED)
FEED_B_EVENT_TYPES = {"NEW": STARTED, "RENEW": RENEWED, "CANCEL": CANCELLED}

# Payment statuses of the JSON platform, upper-cased.
COMPLETED = "COMPLETED"
FAILED = "FAILED"

# Tiers and billing periods; the first of each takes precedence if a plan name contains both.
TIERS = ("premium", "standard")
MONTHLY = "monthly"
YEARLY = "yearly"
PERIODS = (MONTHLY, YEARLY)

# The reporting currency, and the JSON platform's alias for it.
EUR = "EUR"
FEED_A_CURRENCY_ALIASES = {"Euro": EUR}

UNKNOWN = "unknown"


def translate(column: Column, mapping: Mapping[str, str]) -> Column:
    """Look up each value in ``mapping`` by exact match, returning null if it is not found."""
    matches = [when(column == key, value) for key, value in mapping.items()]
    return coalesce(*matches, lit(None).cast("string"))


def default_country(country: Column) -> Column:
    """Replace a null or empty country with ``unknown``."""
    return when(country != "", country).otherwise(UNKNOWN)


def normalize_currency(currency: Column, aliases: Mapping[str, str]) -> Column:
    """Map case-sensitive aliases to currency codes and upper-case all other values."""
    return coalesce(translate(currency, aliases), upper(currency))


def map_event_type(event_type: Column, mapping: Mapping[str, str]) -> Column:
    """Upper-case an event type, then map it to its canonical name if it has one."""
    upper_type = upper(event_type)
    return coalesce(translate(upper_type, mapping), upper_type)


def extract_plan_keyword(plan: Column, keywords: Sequence[str]) -> Column:
    """Return the first of ``keywords`` found in a plan name (case-sensitive), else ``unknown``."""
    return coalesce(
        *[when(plan.contains(keyword), keyword) for keyword in keywords], lit(UNKNOWN)
    )


def has_status(status: str) -> Column:
    """Check whether the upper-cased ``processing_status`` equals ``status``; false for null."""
    return upper("processing_status").eqNullSafe(status)


def is_type(event_type: str) -> Column:
    """Check whether a cleaned event has the given type; false for a null type."""
    return col("event_type").eqNullSafe(event_type)


def is_payment() -> Column:
    """Check whether a cleaned event is a subscription start or renewal."""
    return is_type(STARTED) | is_type(RENEWED)


def is_yearly() -> Column:
    """Check whether a cleaned event is billed yearly; any other period is treated as monthly."""
    return col("renewal_period").eqNullSafe(YEARLY)


def months_paid() -> Column:
    """Return the length of a cleaned event's billing period in months."""
    return when(is_yearly(), 12).otherwise(1)
