"""Restate a published report to backfill late-arriving rates or roll back bad input."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from subtally.jobs.cleaned_layer import rebuild_cleaned_layer, store_clean_rates
from subtally.jobs.raw_layer import LoadMode, load_raw
from subtally.jobs.report_layer import read_audited_report
from subtally.jobs.summaries import REPORT
from subtally.operators.dashboards import report_differences
from subtally.operators.report import currency_totals, report_from_totals
from subtally.schemas import (
    CLEAN_RATES,
    RAW_A_EVENTS,
    RAW_B_EVENTS,
    RAW_RATES,
    UNIFIED_EVENTS,
)
from subtally.storage.scratch import materialize
from subtally.storage.store import Snapshot, TableStore


def backfill_rates(warehouse: TableStore, landing: Snapshot) -> DataFrame:
    """Append landed rates, republish the report, and return the report rows that changed.

    The cleaned events are not rebuilt, and are read once for both versions of the report.
    """
    old_rates = warehouse.read(CLEAN_RATES)
    with warehouse.update() as draft:
        load_raw(draft, landing, LoadMode.APPEND, [RAW_RATES])
        store_clean_rates(draft, draft.read(RAW_RATES))
        if draft.has(REPORT.table):
            REPORT.rebuild(draft)

    totals = materialize(currency_totals(warehouse.read(UNIFIED_EVENTS)), "totals")
    new_report = report_from_totals(totals, warehouse.read(CLEAN_RATES))
    return report_differences(report_from_totals(totals, old_rates), new_report)


def roll_back(
    warehouse: TableStore,
    faulty_release: str | None = None,
    last_good_batch: str | None = None,
) -> DataFrame:
    """Rebuild the cleaned layer without the given bad input, and return the new report.

    Excludes the JSON platform's rows from ``faulty_release`` and the CSV platform's batches after
    ``last_good_batch``. An event falls back to its latest remaining version. The raw tables are
    unchanged, so a regular rebuild undoes the rollback.
    """
    from_faulty_release = col("app_version") == lit(faulty_release)
    from_later_batch = col("batch_id") > lit(last_good_batch)
    with warehouse.update() as draft:
        rebuild_cleaned_layer(
            draft,
            draft.read(RAW_A_EVENTS).where(~from_faulty_release.eqNullSafe(True)),
            draft.read(RAW_B_EVENTS).where(~from_later_batch.eqNullSafe(True)),
            draft.read(RAW_RATES),
        )
    return read_audited_report(warehouse)
