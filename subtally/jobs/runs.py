"""Batch entry points that build the monthly report from deliveries or landing tables.

Each layer is published atomically, in order. A failed run leaves the previous cleaned tables and
report readable, and because cleaning deduplicates rows, a rerun does not double-count.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json

from subtally.errors import AmbiguousRatesError, RunStoppedError
from subtally.functions.calendar import month_label
from subtally.jobs.cleaned_layer import rebuild_cleaned_layer
from subtally.jobs.ingest import ingest
from subtally.jobs.raw_layer import LoadMode, load_raw
from subtally.jobs.report_layer import REPORT_VIEW, read_audited_report
from subtally.operators.rates import RATE_KEY, clean_rates, monthly_rates
from subtally.operators.reshaping import union_by_name
from subtally.schemas import CLEANED_TABLES, RAW_RATES, RAW_TABLES
from subtally.session import run_concurrently
from subtally.storage.store import Snapshot, TableStore

logger = logging.getLogger(__name__)

LOGGED_REPORT_ROWS = 5


@dataclass(frozen=True)
class RunResult:
    """The report after a run, and the ``row_count`` of each ``layer`` and ``table_name``."""

    report: DataFrame
    row_counts: DataFrame


def count_layer_rows(warehouse: Snapshot, report: DataFrame) -> DataFrame:
    """Count the rows in each raw and cleaned table, and in the report."""
    layers = {
        "raw": {table.name: warehouse.read(table) for table in RAW_TABLES},
        "cleaned": {table.name: warehouse.read(table) for table in CLEANED_TABLES},
        "report": {REPORT_VIEW: report},
    }
    return union_by_name(
        df.agg(
            lit(layer).alias("layer"),
            lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
        )
        for layer, tables in layers.items()
        for name, df in tables.items()
    )


def _require_one_rate_per_month(rates: DataFrame) -> None:
    keyed_rates = monthly_rates(rates).dropna(subset=RATE_KEY)
    ambiguous = keyed_rates.where(col("quotes") > 1).select(
        "currency", month_label("report_month")
    )
    if example := ambiguous.first():
        currency, month = example
        raise AmbiguousRatesError(f"{currency} is quoted twice in {month}")


def finish_run(
    spark: SparkSession, warehouse_location: str, strict: bool = False
) -> RunResult:
    """Rebuild the cleaned layer and the report from the stored raw tables.

    This is the second half of every run, and also resumes a run stopped after its raw load.
    If ``strict``, multiple rates for a currency in one month fail the run.
    """
    warehouse = TableStore(spark, warehouse_location)
    if strict:
        _require_one_rate_per_month(clean_rates(warehouse.read(RAW_RATES)))
    with warehouse.update() as draft:
        rebuild_cleaned_layer(draft, *map(draft.read, RAW_TABLES))
    report = read_audited_report(warehouse)

    row_counts = count_layer_rows(warehouse, report)
    preview = report.limit(LOGGED_REPORT_ROWS).select(to_json(struct("*")))
    counts, rows = run_concurrently(spark, [row_counts.collect, preview.collect])
    for layer, name, count in counts:
        logger.info("%s (%s layer) has %d rows", name, layer, count)
    for (row,) in rows:
        logger.info("Report row: %s", row)
    return RunResult(report, row_counts)


def run_transformations(
    spark: SparkSession,
    landing_location: str,
    warehouse_location: str,
    mode: LoadMode = LoadMode.REFRESH,
    strict: bool = False,
    stop_requested: Callable[[], bool] = lambda: False,
) -> RunResult:
    """Load the landing tables, rebuild the cleaned layer and publish the report.

    ``stop_requested`` is checked between the raw load and the long rebuild, so that a scheduler can
    stop a run at a point that :func:`finish_run` can resume from.
    """
    with TableStore(spark, warehouse_location).update() as draft:
        load_raw(draft, TableStore(spark, landing_location), mode)
    if stop_requested():
        logger.error(
            "Run failed: stopped after the raw load; the previous report still stands"
        )
        raise RunStoppedError(
            f"The run on {warehouse_location} was stopped after its raw load"
        )
    return finish_run(spark, warehouse_location, strict)


def run_from_deliveries(
    spark: SparkSession,
    input_location: str,
    landing_location: str,
    warehouse_location: str,
    mode: LoadMode = LoadMode.REFRESH,
    strict: bool = False,
) -> RunResult:
    """The main entry point: validate and land the three sources, then run the transformations."""
    ingest(spark, input_location, landing_location, strict=strict)
    return run_transformations(
        spark, landing_location, warehouse_location, mode, strict
    )
