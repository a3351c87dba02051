"""The monthly finance report and related queries."""

from pyspark.sql import DataFrame, SparkSession

from subtally.jobs.report_layer import (
    read_audited_report,
    query_report,
    get_report_view_name,
    warn_of_dropped_events,
)
from subtally.operators import accounting, dashboards, rates, report
from subtally.operators.report import REPORT_INPUT_COLUMNS
from subtally.plans.dataset import Dataset, report_tables
from subtally.schemas import EVENT_KEY
from subtally.storage.scratch import materialize


def _build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return report.monthly_report(dataset.events(*REPORT_INPUT_COLUMNS), dataset.rates())


def monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report acquisitions, renewals, cancellations and MRR by month, platform, tier and country."""
    return read_audited_report(report_tables(spark, data_dir))


def report_preview(
    spark: SparkSession, data_dir: str, limit: int = report.DEFAULT_PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``limit`` rows of the published report."""
    return query_report(
        spark,
        limit,
        get_report_view_name(report_tables(spark, data_dir, own_view=True)),
    )


def dropped_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and warn about events dropped from the report due to missing exchange rates."""
    dataset = Dataset(spark, data_dir)
    events = dataset.events("event_timestamp", "currency")
    audit = materialize(report.dropped_record_count(events, dataset.rates()), "audit")
    warn_of_dropped_events(audit)
    return audit


def events_missing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the events that cannot be converted to EUR, so that their rates can be backfilled."""
    dataset = Dataset(spark, data_dir)
    id_columns = (*EVENT_KEY, "event_timestamp")
    detail_columns = ("event_type", "currency", "amount")
    unmatched_events = rates.events_missing_rate(
        dataset.events(*id_columns, *detail_columns), dataset.rates()
    )
    return unmatched_events.select(*id_columns, "report_month", *detail_columns)


def report_with_rate_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly report, forward-filling missing exchange rates."""
    dataset = Dataset(spark, data_dir)
    return report.report_with_rate_fallback(
        dataset.events(*REPORT_INPUT_COLUMNS), dataset.rates()
    )


def report_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all monthly report subtotals across platform, tier and country."""
    return dashboards.report_rollup(_build_report(spark, data_dir))


def report_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth and YTD revenue per market."""
    return dashboards.report_growth(_build_report(spark, data_dir))


def platform_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two platforms by month and country."""
    return dashboards.platform_comparison(_build_report(spark, data_dir))


def revenue_recognition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute billed, recognised and deferred revenue per month, amortising annual payments."""
    dataset = Dataset(spark, data_dir)
    return accounting.revenue_recognition(
        dataset.events(*REPORT_INPUT_COLUMNS), dataset.rates()
    )


def tax_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate billed amounts and tax in EUR by quarter, platform and country."""
    dataset = Dataset(spark, data_dir)
    return accounting.tax_by_country(
        dataset.events(*REPORT_INPUT_COLUMNS, "tax_amount"), dataset.rates()
    )
