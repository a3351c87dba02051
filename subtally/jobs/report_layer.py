"""The report layer: a SQL view over the cleaned tables, and an audit of the events it drops.

The view is registered in Spark's catalog, so it is visible to every session of the application and,
with a metastore, to other applications. If several warehouses share a view name, the view points to
the one whose cleaned tables were published last.
"""

import logging
import re
from collections.abc import Sequence
from importlib.resources import files
from os.path import commonprefix
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from subtally.functions import money
from subtally.operators import report
from subtally.schemas import CLEAN_RATES, REPLACED_EVENTS, UNIFIED_EVENTS, Table
from subtally.storage.folders import Folder
from subtally.storage.scratch import materialize
from subtally.storage.store import Snapshot, TableStore

logger = logging.getLogger(__name__)

REPORT_VIEW = "monthly_report"

_VIEW_NAME_FILE = "_report_view"
_view_lock = Lock()


def _build_glob_pattern(locations: Sequence[str]) -> str:
    """Build a glob pattern that matches exactly these folders."""
    parent = commonprefix(locations).rpartition("/")[0]

    def escape(text: str) -> str:
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", text).replace("`", "``")

    relative_paths = ",".join(
        escape(location[len(parent) + 1 :]) for location in locations
    )
    return f"{escape(parent)}/{{{relative_paths}}}"


def _build_relation_sql(snapshot: Snapshot, table: Table) -> str:
    """Build a SQL relation over a table's folders, or an empty relation if it has none."""
    if locations := snapshot.locations(table):
        return f"parquet.`{_build_glob_pattern(locations)}`"
    nulls = [
        f"cast(NULL AS {dtype.simpleString()}) AS {name}"
        for name, dtype in table.types.items()
    ]
    return f"(SELECT {', '.join(nulls)} WHERE false)"


def _build_view_sql(warehouse: Snapshot) -> str:
    events_sql = _build_relation_sql(warehouse, UNIFIED_EVENTS)
    if warehouse.has(REPLACED_EVENTS) and warehouse.folders(REPLACED_EVENTS):
        join_condition = " AND ".join(
            f"kept.{name} <=> gone.{name}" for name in REPLACED_EVENTS.columns
        )
        events_sql += f" kept ANTI JOIN {_build_relation_sql(warehouse, REPLACED_EVENTS)} gone ON {join_condition}"
    products = [
        f"try_cast(annual AS {annual_type.simpleString()}) * try_cast(rate AS {rate_type.simpleString()})"
        for annual_type, rate_type in money.FACTOR_TYPES
    ]
    template = (files(__package__) / "sql" / "report_view.sql").read_text(
        encoding="utf-8"
    )
    return template.format(
        events=events_sql,
        rates=_build_relation_sql(warehouse, CLEAN_RATES),
        products=", ".join(products),
        exact_amounts=f"{money.MAX_EXACT_AMOUNT:e}",
        exact_products=f"{money.MAX_EXACT_PRODUCT:e}",
        amount=money.AMOUNT_TYPE.simpleString(),
        dividend=money.DIVIDEND_TYPE.simpleString(),
    )


def set_report_view_name(warehouse: TableStore, name: str) -> None:
    """Set the view name that all jobs use for this warehouse, overriding ``REPORT_VIEW``."""
    Folder(warehouse.spark, warehouse.location).create_text(_VIEW_NAME_FILE, name)
    refresh_report_view(warehouse)


def get_report_view_name(warehouse: TableStore) -> str:
    """Return the name of a warehouse's report view, quoted for SQL."""
    root = Folder(warehouse.spark, warehouse.location)
    name = (
        root.read_text(_VIEW_NAME_FILE) if root.exists(_VIEW_NAME_FILE) else REPORT_VIEW
    )
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def refresh_report_view(warehouse: TableStore) -> None:
    """Point the view at a warehouse's cleaned tables, if it has both events and rates.

    This runs automatically whenever they are published. Only an application that has no metastore,
    and did not write the warehouse, needs to call it.
    """
    if warehouse.has(UNIFIED_EVENTS) and warehouse.has(CLEAN_RATES):
        spark = warehouse.spark
        view = get_report_view_name(warehouse)
        with _view_lock:
            # Alter the view rather than replace it, so it is never temporarily missing.
            command = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
            spark.sql(f"{command} VIEW {view} AS\n{_build_view_sql(warehouse)}")


def read_report(warehouse: Snapshot) -> DataFrame:
    """Return the sorted report for the cleaned tables in a warehouse snapshot."""
    events = warehouse.read(UNIFIED_EVENTS)
    rates = warehouse.read(CLEAN_RATES)
    return report.sort_report(report.monthly_report(events, rates))


def warn_of_dropped_events(audit: DataFrame) -> None:
    """Warn if ``dropped_count`` is positive. Missing rates are routine, so the run does not fail."""
    if dropped_count := audit.first().dropped_count:
        logger.warning(
            "The report leaves out %d events that have no exchange rate", dropped_count
        )


def read_audited_report(warehouse: Snapshot) -> DataFrame:
    """Like :func:`read_report`, but also warn about dropped events, scanning the events once."""
    rates = warehouse.read(CLEAN_RATES)
    totals = materialize(
        report.currency_totals(warehouse.read(UNIFIED_EVENTS)), "totals"
    )
    warn_of_dropped_events(report.count_dropped(totals, rates))
    return report.sort_report(report.report_from_totals(totals, rates))


def query_report(
    spark: SparkSession,
    limit: int = report.DEFAULT_PREVIEW_ROWS,
    view: str = REPORT_VIEW,
) -> DataFrame:
    """Return the first rows of the published report view, numbered in report order."""
    return report.preview_report(spark.table(view), limit)
