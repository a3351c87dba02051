"""Command-line interface: ``python -m subtally <command>``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from subtally.errors import SubtallyError
from subtally.jobs import bulk, increments, restatements, runs, summaries
from subtally.jobs.cleaned_layer import compact_cleaned_layer
from subtally.jobs.ingest import ingest
from subtally.jobs.quarantine import land_bulk_files
from subtally.jobs.raw_layer import LoadMode, attach_history
from subtally.jobs.report_layer import refresh_report_view
from subtally.jobs.star_layer import build_star_schema
from subtally.plans.catalog import QUERIES
from subtally.schemas import CLEAN_RATES, CLEANED_TABLES, RAW_TABLES, UNIFIED_EVENTS
from subtally.session import build_session
from subtally.sources.records import SOURCES
from subtally.storage.store import TableStore
from subtally.streaming.deliveries import start_ingest
from subtally.streaming.events import start_event_merge
from subtally.streaming.payment_failures import start_payment_failures
from subtally.streaming.rate_alerts import start_missing_rate_alerts
from subtally.streaming.runner import StreamJob

Options = argparse.Namespace

_SOURCES = {source.name: source for source in SOURCES}

_BULK_LOADS = {"json": bulk.load_json_documents, "csv": bulk.load_csv_exports}

_SUMMARIES = {"report": summaries.REPORT, "accounts": summaries.ACCOUNTS}

_STREAMS = {
    "ingest": start_ingest,
    "events": start_event_merge,
    "report": partial(start_event_merge, summaries=[summaries.REPORT]),
    "accounts": partial(start_event_merge, summaries=[summaries.ACCOUNTS]),
    "rate-alerts": start_missing_rate_alerts,
    "payment-failures": start_payment_failures,
}

_ARGUMENTS = {
    "--input": {"required": True, "help": "location of the input tables"},
    "--landing": {"required": True, "help": "location of the typed landing tables"},
    "--warehouse": {"required": True, "help": "location of the raw and cleaned tables"},
    "--mode": {
        "choices": [mode.value for mode in LoadMode],
        "default": LoadMode.REFRESH.value,
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a rejected delivery or a doubled rate",
    },
    "--source": {"required": True, "choices": _SOURCES},
    "--files": {"required": True, "help": "location of JSON or CSV files"},
    "--multi-line": {
        "action": argparse.BooleanOptionalAction,
        "help": "whether a record can span lines; saying so saves a pass over the files",
    },
    "--after-watermark": {"action": "store_true", "help": "set late events aside"},
    "--faulty-release": {"help": "app version whose events are left out"},
    "--last-good-batch": {"help": "batch id after which events are left out"},
    "--interval": {
        "help": "keep running, with a batch this often, such as '10 minutes'"
    },
    "--output": {"help": "write the whole result to this new Parquet folder"},
    "--rows": {
        "type": int,
        "default": 20,
        "help": "rows to show where there is no --output",
    },
    "format": {"choices": _BULK_LOADS},
    "summary": {"choices": _SUMMARIES},
    "stream": {"choices": _STREAMS},
    "name": {"choices": QUERIES, "metavar": "name", "help": "see the command 'list'"},
    "statement": {"help": "Spark SQL"},
}


def _output_result(result_df: DataFrame, options: Options) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)


def _run(spark: SparkSession, options: Options) -> None:
    """Run the full pipeline, from the deliveries to the monthly report."""
    locations = options.input, options.landing, options.warehouse
    runs.run_from_deliveries(spark, *locations, LoadMode(options.mode), options.strict)


def _ingest(spark: SparkSession, options: Options) -> None:
    """Validate the deliveries and write them to typed landing tables."""
    landing = ingest(spark, options.input, options.landing, strict=options.strict)
    for source, location in landing.locations.items():
        print(source, location)


def _ingest_files(spark: SparkSession, options: Options) -> None:
    """Ingest one source from large files, quarantining invalid rows."""
    landing = TableStore(spark, options.landing)
    land_bulk_files(
        landing, options.files, _SOURCES[options.source], options.multi_line
    )


def _bulk_load(spark: SparkSession, options: Options) -> None:
    """Bulk load a platform's history from a directory of exports, recording rejected files."""
    _BULK_LOADS[options.format](spark, options.files, options.landing, options.strict)


def _attach(spark: SparkSession, options: Options) -> None:
    """Add existing raw history to a warehouse without copying it."""
    with TableStore(spark, options.warehouse).update() as txn:
        attach_history(txn, TableStore(spark, options.input))


def _transform(spark: SparkSession, options: Options) -> None:
    """Load the landing tables and rebuild the cleaned layer and the report."""
    mode = LoadMode(options.mode)
    runs.run_transformations(
        spark, options.landing, options.warehouse, mode, options.strict
    )


def _rebuild(spark: SparkSession, options: Options) -> None:
    """Rebuild the cleaned layer from the raw tables to finish a stopped run or undo a rollback."""
    runs.finish_run(spark, options.warehouse, options.strict)


def _merge(spark: SparkSession, options: Options) -> None:
    """Merge the landed events into the warehouse without rebuilding it."""
    job = increments.merge_landed_events
    if options.after_watermark:
        job = increments.load_after_watermark
    job(TableStore(spark, options.warehouse), TableStore(spark, options.landing))


def _admit_late(spark: SparkSession, options: Options) -> None:
    """Merge the deferred late-arriving events."""
    increments.merge_late_events(TableStore(spark, options.warehouse))


def _compact(spark: SparkSession, options: Options) -> None:
    """Compact the monthly partitions modified by merges to speed up reads."""
    with TableStore(spark, options.warehouse).update() as txn:
        compact_cleaned_layer(txn)


def _enable_summary(spark: SparkSession, options: Options) -> None:
    """Materialize the report or the account states, and keep them up to date in later jobs."""
    with TableStore(spark, options.warehouse).update() as txn:
        summaries.enable_summary(txn, _SUMMARIES[options.summary])


def _backfill_rates(spark: SparkSession, options: Options) -> None:
    """Backfill the landed exchange rates and show the report rows that change."""
    warehouse = TableStore(spark, options.warehouse)
    landing = TableStore(spark, options.landing)
    _output_result(restatements.backfill_rates(warehouse, landing), options)


def _roll_back(spark: SparkSession, options: Options) -> None:
    """Rebuild the cleaned layer, excluding a faulty app release or the latest batches."""
    warehouse = TableStore(spark, options.warehouse)
    restatements.roll_back(warehouse, options.faulty_release, options.last_good_batch)


def _build_star_schema(spark: SparkSession, options: Options) -> None:
    """Write the star schema into the warehouse."""
    warehouse = TableStore(spark, options.warehouse)
    build_star_schema(
        warehouse, warehouse.read(UNIFIED_EVENTS), warehouse.read(CLEAN_RATES)
    )


def _stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job that updates warehouse tables as input files arrive."""
    job = StreamJob(spark, options.input, options.warehouse, interval=options.interval)
    _STREAMS[options.stream](job).awaitTermination()


def _sql(spark: SparkSession, options: Options) -> None:
    """Query the monthly_report view and the warehouse tables."""
    warehouse = TableStore(spark, options.warehouse)
    warehouse.register_views([*RAW_TABLES, *CLEANED_TABLES, summaries.ACCOUNT_STATES])
    refresh_report_view(warehouse)
    _output_result(spark.sql(options.statement), options)


def _query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query on input tables or on a warehouse."""
    _output_result(QUERIES[options.name](spark, options.input), options)


def _list_unused_folders(spark: SparkSession, options: Options) -> None:
    """Print the warehouse directories that are no longer referenced by any table."""
    for location in TableStore(spark, options.warehouse).unused_locations():
        print(location)


_COMMANDS: dict[str, tuple[Callable[[SparkSession, Options], None], Sequence[str]]] = {
    "run": (_run, ["--input", "--landing", "--warehouse", "--mode", "--strict"]),
    "ingest": (_ingest, ["--input", "--landing", "--strict"]),
    "ingest-files": (
        _ingest_files,
        ["--source", "--files", "--landing", "--multi-line"],
    ),
    "bulk-load": (_bulk_load, ["format", "--files", "--landing", "--strict"]),
    "attach": (_attach, ["--input", "--warehouse"]),
    "transform": (_transform, ["--landing", "--warehouse", "--mode", "--strict"]),
    "rebuild": (_rebuild, ["--warehouse", "--strict"]),
    "merge": (_merge, ["--landing", "--warehouse", "--after-watermark"]),
    "admit-late": (_admit_late, ["--warehouse"]),
    "compact": (_compact, ["--warehouse"]),
    "keep": (_enable_summary, ["summary", "--warehouse"]),
    "backfill-rates": (
        _backfill_rates,
        ["--landing", "--warehouse", "--output", "--rows"],
    ),
    "roll-back": (_roll_back, ["--warehouse", "--faulty-release", "--last-good-batch"]),
    "star": (_build_star_schema, ["--warehouse"]),
    "stream": (_stream, ["stream", "--input", "--warehouse", "--interval"]),
    "sql": (_sql, ["statement", "--warehouse", "--output", "--rows"]),
    "query": (_query, ["name", "--input", "--output", "--rows"]),
    "unused": (_list_unused_folders, ["--warehouse"]),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Options:
    """Parse the command line into the selected ``command`` and its options."""
    parser = argparse.ArgumentParser(
        prog="subtally", description="Subscription analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser.parse_args(argv)


def execute(spark: SparkSession, options: Options) -> None:
    """Run a parsed command in the given Spark session."""
    handler, _ = _COMMANDS[options.command]
    handler(spark, options)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session."""
    options = parse_arguments(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with build_session() as spark:
        try:
            execute(spark, options)
        except SubtallyError as error:
            raise SystemExit(f"subtally: {error}") from error
