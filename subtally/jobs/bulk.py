"""Bulk load a platform's full history from a directory of export files.

Both jobs overwrite the source's landing table and record every rejected file, with its cause, in
the ``<source>_rejected_files`` table. In ``strict`` mode, invalid input fails the job instead and
leaves the landing tables unchanged.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count

from subtally.errors import RejectedDeliveriesError
from subtally.jobs.ingest import delivery_log_table, store_deliveries
from subtally.jobs.quarantine import store_valid_rows
from subtally.schemas import STRING, Table
from subtally.sources.csv_files import read_csv_files
from subtally.sources.files import read_delivery_files
from subtally.sources.records import FEED_A, FEED_B, Source
from subtally.storage.store import Draft, TableStore

logger = logging.getLogger(__name__)


def rejected_files_table(source: Source) -> Table:
    """Return the table definition for files rejected by the latest bulk load."""
    return Table.of(f"{source.name}_rejected_files", file=STRING, cause=STRING)


def _warn_or_raise(message: str, strict: bool) -> None:
    if strict:
        raise RejectedDeliveriesError(message)
    logger.warning(message)


def _report_rejected_files(
    txn: Draft, source: Source, rejected_df: DataFrame, strict: bool
) -> None:
    txn.replace(rejected_files_table(source), rejected_df)
    example = F.min(concat_ws(": ", "file", "cause"))
    rejected_count, example = (
        txn.read(rejected_files_table(source)).agg(count("*"), example).first()
    )
    if rejected_count:
        _warn_or_raise(
            f"Rejected {rejected_count} files of {source.name}, such as {example}",
            strict,
        )


def load_json_documents(
    spark: SparkSession,
    input_location: str,
    landing_location: str,
    strict: bool = False,
) -> DataFrame:
    """Ingest and return the events from files that each contain one ``{"events": [...]}`` document.

    As with deliveries, a missing field or an invalid timestamp or number rejects the entire file.
    Each file is parsed by a single task, so it must fit in memory.
    """
    documents_df = read_delivery_files(spark, input_location)
    landing = TableStore(spark, landing_location)
    with landing.update() as txn:
        store_deliveries(txn, documents_df, FEED_A)
        errors_df = txn.read(delivery_log_table(FEED_A)).where("not accepted")
        errors_df = errors_df.select("delivery_id", col("error").alias("cause"))
        _report_rejected_files(
            txn, FEED_A, documents_df.join(errors_df, "delivery_id"), strict
        )
    return landing.read(FEED_A.raw)


def load_csv_exports(
    spark: SparkSession,
    input_location: str,
    landing_location: str,
    strict: bool = False,
) -> DataFrame:
    """Ingest and return the records from CSV files of any size, using each file's own header.

    Records with an invalid time zone, timestamp or number are quarantined with their original
    fields. A file is rejected only if it is malformed or is missing a column.
    """
    records_df, rejected_df = read_csv_files(spark, input_location, FEED_B.raw.columns)
    landing = TableStore(spark, landing_location)
    with landing.update() as txn:
        _report_rejected_files(txn, FEED_B, rejected_df, strict)
        if invalid_count := store_valid_rows(txn, records_df, FEED_B).count():
            _warn_or_raise(
                f"{invalid_count} records of {FEED_B.name} are invalid", strict
            )
    return landing.read(FEED_B.raw)
