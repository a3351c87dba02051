"""Ingest deliveries into typed Parquet landing tables and log the outcome of each delivery."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    concat,
    count,
    lit,
    posexplode,
    size,
)

from subtally.errors import RejectedDeliveriesError
from subtally.functions.money import total
from subtally.operators.reshaping import union_by_name
from subtally.schemas import BOOLEAN, TIMESTAMP, LONG, STRING, Table
from subtally.session import run_concurrently
from subtally.sources.deliveries import validate_deliveries, repartition_if_small
from subtally.sources.files import read_delivery_files
from subtally.sources.records import SOURCES, Source
from subtally.storage.folders import Folder
from subtally.storage.store import Draft, TableStore

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """The outcome of :func:`ingest`.

    ``locations`` maps each source to its Parquet folder; ``deliveries`` has one row per delivery.
    """

    tables: TableStore
    locations: dict[str, str]
    deliveries: DataFrame


def delivery_log_table(source: Source) -> Table:
    """Return the table that records each delivery's outcome and the bodies of rejected ones."""
    return Table.of(
        f"{source.name}_delivery_log",
        delivery_id=LONG,
        received_at=TIMESTAMP,
        accepted=BOOLEAN,
        rows_landed=LONG,
        error=STRING,
        rejected_body=STRING,
    )


def read_deliveries(inputs: TableStore, source: Source) -> DataFrame:
    """Read a source's deliveries table, falling back to the files in a folder of the same name."""
    root = Folder(inputs.spark, inputs.location)
    if not inputs.has(source.deliveries) and root.exists(source.deliveries.name):
        return read_delivery_files(inputs.spark, root.locate(source.deliveries.name))
    return repartition_if_small(inputs.read(source.deliveries))


def store_deliveries(
    draft: Draft, deliveries: DataFrame, source: Source, append: bool = False
) -> DataFrame:
    """Store the accepted records and the delivery log, and return those records.

    Each delivery's log entry is emitted as its record 0, so bodies are parsed only once.
    """
    log_entry_and_records = array_prepend("records", lit(None))
    is_record = col("record_no") > 0
    rows = (
        validate_deliveries(deliveries, source)
        .withColumn("accepted", col("error").isNull())
        .withColumn("rows_landed", size("records").cast("long"))
        .select(
            *delivery_log_table(source).columns,
            posexplode(log_entry_and_records).alias("record_no", "record"),
        )
        .select("*", "record.*")
        .drop("record")
    )
    return draft.split(
        rows, is_record, source.landing, delivery_log_table(source), append
    )


def _ingest_source(
    draft: Draft, inputs: TableStore, source: Source, strict: bool
) -> None:
    store_deliveries(draft, read_deliveries(inputs, source), source)

    error_detail = concat(lit("delivery "), "delivery_id", lit(": "), "error")
    delivery_log = draft.read(delivery_log_table(source))
    summary = delivery_log.agg(
        total("rows_landed"), count("error"), F.min(error_detail)
    )
    row_count, rejected_count, sample_error = summary.first()
    logger.info("Wrote %d rows of %s", row_count, source.name)
    if rejected_count:
        (log_location,) = draft.locations(delivery_log_table(source))
        message = (
            f"Rejected {rejected_count} deliveries of {source.name}, such as {sample_error}. "
            f"All causes are in {log_location}"
        )
        if strict:
            raise RejectedDeliveriesError(message)
        logger.warning(message)


def ingest(
    spark: SparkSession,
    input_location: str,
    landing_location: str,
    sources: Sequence[Source] = SOURCES,
    strict: bool = False,
) -> IngestResult:
    """Cast and validate each source's deliveries, and overwrite its landing table with them.

    A delivery with any error is rejected in full, without affecting the others. If ``strict``, it
    fails the run instead, leaving the existing landing tables unchanged.
    """
    inputs = TableStore(spark, input_location)
    landing = TableStore(spark, landing_location)
    with landing.update() as draft:
        run_concurrently(
            spark,
            [
                partial(_ingest_source, draft, inputs, source, strict)
                for source in sources
            ],
        )
    deliveries = union_by_name(
        landing.read(delivery_log_table(source)).select(
            lit(source.name).alias("source"), "*"
        )
        for source in sources
    )
    locations = {
        source.name: landing.locations(source.landing)[0] for source in sources
    }
    return IngestResult(landing, locations, deliveries)
